"""Text operators against plain versions, on small made-up documents with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fragstack.llm import decontaminate, line_dedup, mixing, near_dedup, repeats, sharding
from fragstack.llm.text import words as text_words

LAST = 2**63 - 1
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, source string, size int"  # "size" clashes with names the operators add


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def words(text):
    return WORD.findall(lower(text or ""))


def made_up_rows():
    """Invented texts: copies, near copies, shared lines and passages, and nulls, ties and repeated rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, passage = text(8), text(30)
    rows = []
    for i in range(60):
        body = text(rng.randint(1, 80))
        if i % 5 == 0:
            body += "\n  " + shared.upper() + "\t\n" + text(5)
        if i % 7 == 0:
            body += " " + passage + " " + text(4)
        rows.append((i, body, f"s{i % 3}", 1))
    long = rows[3][1] + " " + text(200)
    changed = long.split(" ")
    changed[50] = "changed"
    rows += [(100, long, "s0", 1), (101, " ".join(changed), "s1", 1), (102, long, None, 1), (102, long, None, 1), (102, "other text", None, 1),
             (None, long, "s2", 1), (103, None, "s2", 1), (104, "", None, None), (105, "\n\n", "s0", 1), (106, "a" * 500, "s0", 1),
             (107, text(3000), "s1", 1)]
    return rows, [(1, passage), (2, text(20)), (3, "Word1 word2"), (4, None), (4, passage), (5, "...")]


@pytest.fixture(scope="module")
def corpus(spark):
    rows, bench = made_up_rows()
    return rows, bench, spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(bench, "item_id long, text string")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_are_ascii_digits_and_letters_and_all_beyond_ascii(spark):
    texts = ["".join(f"a{chr(i)}b {chr(i)} " for i in range(start, start + 64)) for start in (*range(0, 1024, 64), 0x20AC, 0xFFC0, 0x1F600, 0x10FFC0)]
    texts += [None, "", "  ", "İstanbul ÉTÉ Kelvin", "ends here"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_words(F.col("text")).alias("w")).collect()
    assert {r.text: r.w for r in got} == {t: words(t) for t in texts}


def order(doc_id):
    return LAST if doc_id is None else doc_id


@pytest.mark.parametrize("broadcast_windows", [decontaminate.BROADCAST_WINDOWS, 0])
def test_contamination_equals_a_plain_scan(corpus, empty, monkeypatch, broadcast_windows):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", broadcast_windows)
    rows, bench, docs, items = corpus
    windows = defaultdict(set)
    for item, text in bench:
        w = words(text)
        n = min(13, len(w))
        for p in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[p:p + n])].add(item)
    want = Counter()
    for doc_id, text, _, _ in rows:
        w, hit, found = words(text), set(), set()
        for key, ids in windows.items():
            for p in range(len(w) - len(key) + 1):
                if tuple(w[p:p + len(key)]) == key:
                    hit.update(range(p, p + len(key)))
                    found |= ids
        want[doc_id, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    got = decontaminate.find_contamination(docs, items)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"])), r.contaminated) for r in got.collect()) == want
    bad = sum(n for k, n in want.items() if k[4])
    clean = decontaminate.drop_contaminated(docs, items)
    assert 0 < bad and clean.count() == len(rows) - bad and clean.columns == docs.columns
    assert decontaminate.find_contamination(empty, items).count() == 0
    assert decontaminate.find_contamination(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_passages_are_cut_from_the_text(spark):
    docs = spark.createDataFrame([(1, "Say: ONE two, three! End"), (2, "clean"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    assert {r.doc_id: r.text for r in decontaminate.remove_passages(docs, items).collect()} == {1: "Say:  , ! End", 2: "clean", 3: None}


def test_shared_lines_stay_in_the_first_document_only(corpus, empty):
    rows, _, docs, _ = corpus
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for doc_id, text, _, _ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(order(doc_id))
    want = Counter()
    for doc_id, text, _, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < 2 or min(holders[key(x)]) == order(doc_id)]
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    got = line_dedup.drop_shared_lines(docs)
    assert Counter((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got.collect()) == want
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_repeated_bytes_are_removed(corpus, empty):
    rows, _, docs, _ = corpus
    first = {}
    texts = [(order(i), (t or "").encode()) for i, t, _, _ in rows]
    for i, b in texts:
        for p in range(len(b) - 99):
            first[b[p:p + 100]] = min(first.get(b[p:p + 100], (i, p)), (i, p))
    want = Counter()
    for i, b in texts:
        gone = bytearray(len(b))
        for p in range(len(b) - 99):
            if first[b[p:p + 100]] < (i, p):
                gone[p:p + 100] = b"\1" * 100
        want[i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(x for x, g in zip(b, gone) if not g)] += 1
    got = repeats.remove_repeats(docs)
    assert Counter((order(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_are_cut_in_small_blocks_of_texts():
    # Invented texts and repeats: whole phrases, single stretches, none at all, and empty texts between them.
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "count", "some", "more")]))
    row = lambda start, count, some=None, more=None: {"start": start, "count": count, "some": some, "more": more}
    text = bytes(range(250))
    cases = [(text, None, 0, 0, text), (b"", None, 0, 0, b""), (text, [row(0, 151)], 250, 1, b""),
             (text, [row(10, 1), row(140, 0, 0b101, 0)], 202, 2, text[:10] + text[110:140] + text[242:]),
             (text, [row(20, 0, 0, 0b1)], 100, 1, text[:80] + text[180:]), (b"short", None, 0, 0, b"short")] * 200
    texts, found, *want = zip(*cases)
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(cases)), "text": pa.array(texts, pa.binary()),
                                        "size": [len(t) for t in texts], "found": pa.array(found, kind)})
    parts = list(repeats.cut([batch]))
    assert len(parts) > 2 and max(sum(p["n_bytes"].to_pylist()) for p in parts) <= repeats.BLOCK_BYTES + len(text)
    got = pa.Table.from_batches(parts)
    assert got["doc_id"].to_pylist() == list(range(len(cases)))
    assert [got[n].to_pylist() for n in ("n_removed", "n_spans", "kept")] == [list(w) for w in want]


def test_phrases_seen_earlier_are_dealt_apart():
    # Two rows of one place are equal rows of the table, so neither came before the other.
    rows = [(7, 1, 5, 0), (7, 1, 3, 0), (7, 1, 3, 0), (7, 2, 4, 0), (7, 1, 3, 9)]
    names = ("trigger", "phrase", "place", "start")
    batches = [pa.RecordBatch.from_pylist([dict(zip(names, r))]) for r in rows]
    got = [r for b in repeats.deal_phrases(batches) for r in b.to_pylist()]
    assert [r["seen"] for r in got] == [True, False, False, False, True]
    assert all((r["trigger"], r["deal"]) == (7, 7) for r in got if not r["seen"])
    assert len({r["deal"] for r in got if r["seen"]} - {7}) == 2


def shingles(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else {text or ""}


def test_near_duplicate_classes_equal_all_pairs(corpus, empty):
    rows, _, docs, _ = corpus
    sets, root = [shingles(t) for _, t, _, _ in rows], list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    smallest = defaultdict(lambda: LAST)
    for k, row in enumerate(rows):
        smallest[find(k)] = min(smallest[find(k)], order(row[0]))
    want = Counter((order(row[0]), smallest[find(k)]) for k, row in enumerate(rows))
    assert Counter((r.place, r.class_id) for r in near_dedup.near_duplicate_classes(docs).collect()) == want
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({find(k) for k in range(len(rows))})
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_shingles_need_the_words_of_a_text_once(spark):
    texts = ["one two three four five six", "ONE", "é", "?!", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    nodes = docs.select(F.xxhash64(text_words(F.col("text"))).alias("node")).distinct()
    sets = near_dedup.shingle_sets(docs, nodes)
    assert sorted(len(r.shingles) for r in sets.collect()) == [1, 1, 2]  # texts without words have none
    single = near_dedup.shingle_sets(docs, spark.range(1).toDF("node"))
    assert single._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1


def test_a_much_repeated_line_keeps_copies_together(spark):
    # Invented texts: each has a copy in which one ten-word line stands 150 times.
    rng = random.Random(3)
    rows = []
    for i in range(40):
        body = [f"w{rng.randrange(5000)}" for _ in range(500)]
        rows += [(2 * i, " ".join(body)), (2 * i + 1, " ".join(body[:300] + body[290:300] * 149 + body[300:]))]
    classes = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.place: r.class_id for r in classes.collect()} == {k: k - k % 2 for k in range(80)}


def test_near_copies_on_one_template_are_found(spark):
    # Invented pages: 300 share most of their text; every fifth has a near copy that resembles no other page.
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    template, rows = text(440), []
    for i in range(300):
        body = text(60)
        rows.append((i, " ".join(template + body)))
        if i % 5 == 0:
            rows.append((1000 + i, " ".join(template + body[:10] + text(50))))
    sets = {k: shingles(t) for k, t in rows}
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert [(a, b) for a in sets for b in sets if a < b and alike(a, b)] == [(i, 1000 + i) for i in range(0, 300, 5)]
    classes = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.place: r.class_id for r in classes.collect()} == {k: k % 1000 for k in sets}


def test_mix_reaches_its_targets(spark, corpus, empty):
    rows = [(i, "word " * (1 + i % 7), "abc"[min(i % 10, 2)], 1) for i in range(3000)] + [(None, None, None, 1), (1, "x y", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs).toPandas()
    assert len(plan) == len(rows) and plan["copies"].between(0, 3).all()
    total = plan["size"].sum()
    for _, part in plan.groupby("source", dropna=False):
        assert part["target"].iloc[0] <= 3 * part["size"].sum() + 1e-6
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= part["size"].max()
    assert abs(plan.groupby("source", dropna=False)["target"].first().sum() - total) < 1e-6 * total
    again = mixing.plan_mix(docs.repartition(5)).toPandas()
    assert Counter(zip(plan["source"].fillna(""), plan["size"], plan["copies"])) == Counter(zip(again["source"].fillna(""), again["size"], again["copies"]))
    assert mixing.mix(corpus[2]).columns == corpus[2].columns
    assert mixing.mix(empty).count() == 0


@pytest.mark.parametrize("limit", [10**9, 2000, 300])
def test_shards_fit_their_limit(corpus, limit):
    rows, _, docs, _ = corpus
    got = sharding.shard(docs, limit).toPandas()
    assert Counter(map(order, got["doc_id"].astype(object).where(got["doc_id"].notna(), None))) == Counter(order(r[0]) for r in rows)
    got["n"] = [len((t or "").encode()) for t in got["text"]]
    sizes = got.groupby("shard").agg(n=("n", "sum"), stated=("shard_bytes", "first"), rows=("n", "size"))
    assert (sizes["n"] == sizes["stated"]).all()
    assert ((sizes["n"] <= limit) | (sizes["rows"] == 1)).all()


def test_equal_rows_are_dealt_to_shards_that_fit(spark, empty):
    docs = spark.createDataFrame([(1, "x" * 100, "s", 1)] * 50 + [(2, "y", "s", 1)], SCHEMA)
    got = sharding.shard(docs, 450).toPandas()
    assert len(got) == 51 and got.groupby("shard")["text"].apply(lambda t: t.str.len().sum()).max() <= 450
    assert sharding.shard(empty).count() == 0
