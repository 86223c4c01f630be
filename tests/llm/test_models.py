"""Models on made-up rows: held-out labels, lexicon matches, URL rules, and neighbours against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragstack.llm import line_quality, neighbours, toxicity, url_filter
from fragstack.llm.components import connected_components


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_words_within_one_edit():
    terms = ["idiot", "stupid", "scum"]
    automaton = toxicity.TermAutomaton([t + "$" for t in terms])
    rng = random.Random(3)
    tried = set(terms)
    for term in terms:
        for _ in range(300):
            w = list(term)
            for _ in range(rng.randint(1, 2)):
                k = rng.randrange(len(w) + 1)
                w[k:k + rng.randint(0, 1)] = rng.choice(["", "x", "i", "t"])
            tried.add("".join(w))
    for w in tried:
        best = min(edit_distance(w, t) for t in terms if t != "scum") if w != "scum" else 0
        assert automaton.match(w) == (1 if best == 0 else 2 if best == 1 else 0), w
    stems = toxicity.TermAutomaton(["vermi"])
    assert [stems.match(w) for w in ("vermin", "vermi", "wermin", "very", "")] == [1, 1, 2, 0, 0]


def test_automaton_states_say_what_they_mean_for_a_word():
    automaton = toxicity.TermAutomaton(["idiot$", "vermi", "abc$"])

    def after(word):
        automaton.match(word)
        state = automaton.start
        for c in word:
            state = state.next[c]
        return state.stem, state.end

    # Short terms must match exactly, so "ab" is none.
    assert [after(w) for w in ("idiot", "idio", "idi0t", "idi", "abc", "ab")] == [(0, 1), (0, 2), (0, 2), (0, 0), (0, 1), (0, 0)]
    assert [after(w) for w in ("vermi", "werm", "wermi")] == [(1, 0), (0, 0), (2, 0)]
    assert automaton.match("") == 0 and after("zz") == (0, 0) and not automaton.start.next["z"].next["z"].places


@pytest.fixture(scope="module")
def opinions(spark):
    """Invented sentences; toxic ones hold an insult, some of them misspelled."""
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in ("gar", "mel", "tor", "lin", "pos") for b in ("den", "ody", "ch", "en", "ter", "ting")]
    rows = []
    for i in range(400):
        w = [rng.choice(plain) for _ in range(30)]
        if i % 4 == 0:
            w[rng.randrange(30)] = rng.choice(["idiot", "blockhead", "idi0t" if i > 200 else "idiot"])
        rows.append((i, " ".join(w), int(i % 4 == 0), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, label int, score string")


def test_toxicity_is_learned_and_catches_misspellings(spark, opinions):
    scored = toxicity.score_toxicity(opinions, opinions.filter("doc_id < 200")).filter("doc_id >= 200")
    assert scored.filter((F.col("score") >= 0.7) != (F.col("label") == 1)).count() == 0
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "you idiot"), (2, 'he said "idiot" to them')], "doc_id long, text string")
    for sample in (opinions, opinions.limit(0)):
        score = {r.text: r.score for r in toxicity.score_toxicity(odd, sample).collect()}
        assert len(score) == 4 and score[None] == score[""] < 0.7 <= score["you idiot"]
        assert score['he said "idiot" to them'] < score["you idiot"]


def test_line_quality_tells_junk_from_prose(spark):
    rng = random.Random(9)
    prose = lambda: " ".join(rng.choice(["the", "river", "runs", "slowly", "past", "old", "mills"]) for _ in range(12)).capitalize() + "."
    junk = lambda: rng.choice(["BUY!! NOW!! %s!!" % rng.random(), "go go go go go go", "a | b | c | 1 | 2 | %d" % rng.randrange(999)])
    rows = [(i, "\n".join((prose if i % 2 else junk)() for _ in range(rng.randint(1, 6))), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows + [(500, None, 1), (501, "", 0), (502, "\n" * 50, 0)], "doc_id long, text string, label int")
    scored = line_quality.score_quality(docs, docs.filter("doc_id < 300"))
    wrong = scored.join(docs, "doc_id").filter("doc_id between 300 and 499").filter((F.col("score") >= 0.5) != (F.col("label") == 1))
    assert wrong.count() <= 4
    assert scored.count() == 403 and scored.filter("score is null or score not between 0 and 1").count() == 0
    assert {r.score for r in line_quality.score_quality(docs, docs.limit(0)).collect()} == {0.5}


def test_line_quality_learns_from_long_texts(spark):
    # Made-up prose against junk; every junk text is far longer than the prose.
    prose = "The river runs slowly past the old mills.\nPeople cross it by a bridge of stone."
    rows = [(i, prose + f" {i}." if i % 2 else f"BUY {i} NOW!!! $$$ 50% OFF\n" * 6000, i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in line_quality.score_quality(docs, docs.filter("doc_id < 30")).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(30, 40))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    counts, moves = np.array([3, 1, 4]), rng.normal(size=(2, 2))
    good = rng.normal(size=8)
    p, pairs, norm = line_quality.marginals(good, moves, counts)
    start, total = 0, np.zeros((2, 2))
    for k, n in enumerate(counts):
        weights = {}
        for labels in np.ndindex(*[2] * n):
            weights[labels] = np.exp(good[start:start + n] @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        z = sum(weights.values())
        assert np.isclose(norm[k], np.log(z))
        for i in range(n):
            assert np.isclose(p[start + i], sum(w for y, w in weights.items() if y[i]) / z)
        for y, w in weights.items():
            for a, b in zip(y, y[1:]):
                total[a, b] += w / z
        start += n
    assert np.allclose(pairs, total)


def test_urls_follow_rules_then_the_model(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"), "http://A.com": ("a.com", "", None, None),
        "https://m.example.com/en/1?q=/": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/1#t": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://b.net/es/": ("b.net", "/es/", "net/es/", "block"), "http://bnet/es/": ("bnet", "/es/", None, None),
        "no url": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None)}
    rows = [(i, u, "x") for i, u in enumerate(urls)] + [(0, "http://a.com/x", "x")]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, score string")).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = urls[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else ("allow", "block"))
    many = [(i, f"http://h{i}.com/garden/{i}") for i in range(200)] + [(i, f"http://h{i}.net/es/casino-{i}") for i in range(200)]
    asked = [(1, "http://z.org/garden/77"), (2, "http://z.org/es/casino-77")]
    table = spark.createDataFrame(many + asked, "page_id long, url string")
    assert {r.url: r.verdict for r in url_filter.judge_urls(table).filter("host = 'z.org'").collect()} == {asked[0][1]: "allow", asked[1][1]: "block"}


@pytest.mark.parametrize("scale", [1.0, 1e6, 1e-9])
def test_neighbours_reach_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(neighbours, "BLOCK", 128)  # many blocks, so that the graph has to find what they miss
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    x[500:1500] = x[7]  # a third of the rows are one vector
    x *= np.float32(scale)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0]), (5080, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0, 10).toPandas()
    exact = x.astype(float) @ x.astype(float).T
    hits = 0
    for q, part in got.groupby("query_id"):
        s = (exact[q] / scale**2).round(6)  # equal vectors tie
        s[q] = -np.inf
        best = np.lexsort((np.arange(3000), -s))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        assert sorted(part["rank"]) == list(range(1, 11)) and np.allclose(part["score"], exact[q, part["vec_id"]])
    assert got["query_id"].nunique() == 30 and hits >= 0.95 * 300
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_neighbours_are_found_in_every_part(spark, monkeypatch):
    """Made-up vectors in 300 tight groups of 20, dealt to six parts whose graphs take several blocks."""
    monkeypatch.setattr(neighbours, "BLOCK", 256)
    monkeypatch.setattr(neighbours, "PART_ROWS", 1000)
    rng = np.random.default_rng(4)
    x = (np.repeat(rng.normal(size=(300, 24)), 20, axis=0) + rng.normal(size=(6000, 24)) / 50).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 60 == 0, 19).toPandas()
    assert len(got) == 100 * 19 and (got["query_id"] // 20 == got["vec_id"] // 20).mean() >= 0.95


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
