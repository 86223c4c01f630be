"""Score documents for abuse with a lexicon that also catches misspelled terms.

The lexicon is learned from a bounded sample of labelled documents: words, and stems
shared by several words, that occur almost only in toxic ones. Occurrences count once for
each word before them, so copies of a passage don't make its words suspicious. A short list
of common insults is added unless clean documents use them too.

The terms form a trie. Running a Levenshtein automaton along it gives the words within one
edit of a term; both are combined into one automaton whose states are built when a text
first needs them, so most words end after a few letters. Near misses that clean documents
contain are words of their own and don't count. A hit weighs less when the words around it
show that it is quoted or reported, and a logistic model turns the weights into a
probability. Null and empty texts have no hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragstack.llm.labelled import fit_logistic, probability
from fragstack.llm.text import stored, words

#: Common English insults, used where labels say nothing about them.
INSULTS = ("asshole", "bastard", "bitch", "disgusting", "dumbass", "idiot", "imbecile", "loser", "moron", "pathetic",
           "scumbag", "stupid", "worthless")
REPORTING = frozenset(("called", "calling", "calls", "cited", "quote", "quoted", "reported", "said", "says", "term", "word", "wrote"))
QUOTES = "\"'“”„«»‘’"
MAX_LABELLED = 20_000
MIN_SUPPORT, MIN_RATIO = 5, 20.0
#: Terms shorter than this must match exactly.
FUZZY_LENGTH = 5
WINDOW = 5
END = "$"
TOKEN = re.compile(r"[^\W_]+")
MEASURES = ("exact", "near")
#: Weights used without labels of both kinds: one plain insult scores 0.76.
UNTRAINED = np.array([6.0, 3.0, -3.0])


class State:
    """Where a word may stand in the trie after some letters, and what this says about it (0, 1 and 2 as in ``match``)."""

    __slots__ = ("places", "next", "stem", "end")

    def __init__(self, places: frozenset, stem: int, end: int):
        self.places, self.stem, self.end = places, stem, end
        self.next: dict[str, State] = {}


class TermAutomaton:
    """All words within one edit of a term. A term ending in ``END`` is a whole word, any other a stem."""

    def __init__(self, terms: list[str]):
        self.next: list[dict[str, int]] = [{}]
        self.whole, self.stem = set(), set()
        roots = set()
        for strict in (True, False):
            root = len(self.next)
            self.next.append({})
            roots.add((root, int(strict)))  # an edit already spent leaves none
            for term in terms:
                text = term.removesuffix(END)
                if (len(text) < FUZZY_LENGTH) == strict:
                    at = root
                    for c in text:
                        if c not in self.next[at]:
                            self.next[at][c] = len(self.next)
                            self.next.append({})
                        at = self.next[at][c]
                    (self.whole if term.endswith(END) else self.stem).add(at)
        self.exact_only = self._below(min(r for r, _ in roots))
        self.states: dict[frozenset, State] = {}
        self.start = self._state(frozenset(roots))

    def _below(self, root: int) -> set[int]:
        found, open_ = set(), [root]
        while open_:
            found.add(at := open_.pop())
            open_ += self.next[at].values()
        return found

    def _state(self, places: frozenset) -> State:
        if places not in self.states:
            exact = {node for node, edits in places if not edits or node in self.exact_only}
            nodes = {node for node, _ in places}
            # The word may lack the last letter of a whole term.
            short = any(child in self.whole for node, edits in places if not edits for child in self.next[node].values())
            stem = 1 if exact & self.stem else 2 if nodes & self.stem else 0
            end = 1 if exact & self.whole else 2 if nodes & self.whole or short else 0
            self.states[places] = State(places, stem, end)
        return self.states[places]

    def _step(self, state: State, c: str) -> State:
        out: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            out[node] = min(edits, out.get(node, 2))

        for node, edits in state.places:
            children = self.next[node]
            if c in children:
                reach(children[c], edits)
            if not edits:
                reach(node, 1)  # c is extra
                for child in children.values():
                    reach(child, 1)  # c replaces a letter
                    if c in self.next[child]:
                        reach(self.next[child][c], 1)  # a letter is missing before c
        state.next[c] = self._state(frozenset(out.items()))
        return state.next[c]

    def match(self, word: str) -> int:
        """0: no term; 1: a term; 2: within one edit of a term."""
        state, near = self.start, False
        for c in word:
            state = state.next.get(c) or self._step(state, c)
            if state.stem == 1:
                return 1
            if state.stem:
                near = True
            elif not state.places:
                break
        return state.end if state.end == 1 or not near else 2


def learn_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Terms that mark toxic texts, and near misses of them that clean texts contain.

    ``sample`` holds ``text`` and ``label`` (1: toxic) of a bounded number of documents."""
    w = sample.select("label", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    pairs = F.transform(F.sequence(F.lit(0), F.size("w") - 1), lambda i: F.struct(
        F.when(i > 0, F.get("w", i - 1)).alias("before"), F.get("w", i).alias("word")))
    seen = w.select("label", F.explode(pairs).alias("p")).select("label", "p.before", "p.word").distinct()
    counts = stored(seen.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")), "word-labels")
    toxic, clean = (x or 0 for x in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic:
        return [t + END for t in INSULTS], []
    forms = F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(10))), lambda n: F.substring("word", F.lit(1), n))
    forms = F.when(F.length("word") >= 4, F.concat(forms, F.array(F.concat("word", F.lit(END)))))
    ratio = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / (clean + 0.5))
    # A form needs its own toxic contexts, so the sample's size bounds how many there are.
    marked = counts.select(F.explode(forms).alias("form"), "toxic", "clean").groupBy("form").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter((F.col("toxic") >= MIN_SUPPORT) & (ratio >= MIN_RATIO))
    support = {r["form"]: r["toxic"] for r in marked.select("form", "toxic").collect()}
    best: dict[str, int] = {}  # the support of a form's strongest longer form
    for form, n in support.items():
        shorter = form[:-1]
        best[shorter] = max(n, best.get(shorter, 0))
    specific = {f for f, n in support.items() if best.get(f, 0) < 0.9 * n}
    terms = sorted(f for f in specific if not any(f[:k] in specific for k in range(4, len(f))))
    used = {r["word"] for r in counts.filter(F.col("word").isin(*INSULTS) & (F.col("clean") > 0)).select("word").collect()}
    terms += [t + END for t in INSULTS if t not in used and t + END not in terms]

    def near_misses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(terms)
        for batch in batches:
            yield batch[np.array([automaton.match(word) == 2 for word in batch["word"]], bool)]

    known = counts.filter("clean > 0").select("word").mapInPandas(near_misses, "word string")
    return terms, sorted(r["word"] for r in known.collect())


def hit_weight(text: str, tokens: list[re.Match], i: int) -> float:
    """How much a hit counts: a quarter if the words around it quote or report it."""
    around = tokens[max(0, i - WINDOW): i + WINDOW + 1]
    if any(t[0] in REPORTING for t in around):
        return 0.25
    before, after = text[around[0].start(): tokens[i].start()], text[tokens[i].end(): around[-1].end() + 1]
    # An apostrophe inside a word is no quotation mark.
    opened = any(c in QUOTES and not (before[k - 1: k].isalpha() and before[k + 1: k + 2].isalpha()) for k, c in enumerate(before))
    closed = any(c in QUOTES and not (after[k - 1: k].isalpha() and after[k + 1: k + 2].isalpha()) for k, c in enumerate(after))
    return 0.25 if opened and closed else 1.0


def measure(docs: DataFrame, terms: list[str], exceptions: list[str]) -> DataFrame:
    """``docs`` with ``_hits``: the weights of exact and near hits in each text (``MEASURES``), as log(1 + sum)."""

    @F.pandas_udf("exact double, near double")
    def hit_sums(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton, known = TermAutomaton(terms), set(exceptions)
        for texts in batches:
            sums = np.zeros((len(texts), 2))
            for row, text in enumerate(texts):
                text = (text or "").lower()
                hits = {w: kind for w in set(TOKEN.findall(text)) if (kind := automaton.match(w)) and w not in known}
                if hits:
                    tokens = list(TOKEN.finditer(text))
                    for i, token in enumerate(tokens):
                        if kind := hits.get(token[0]):
                            sums[row, kind - 1] += hit_weight(text, tokens, i)
            yield pd.DataFrame(np.log1p(sums), columns=list(MEASURES))

    return docs.withColumn("_hits", hit_sums("text"))


def score_toxicity(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``docs`` with ``score``, the probability that a document is toxic.

    ``sample`` holds ``doc_id``, ``text`` and ``label`` of a bounded number of labelled documents."""
    part = F.pmod(F.xxhash64("text"), F.lit(4))
    sample = stored(sample.select("text", "label", part.alias("part")), "toxicity-sample")
    # Terms come from three quarters; the last shows what hits mean in texts that had no say in them.
    terms, exceptions = learn_terms(sample.filter("part > 0"))
    rows = measure(sample.filter("part = 0"), terms, exceptions).select("label", "_hits.*").toPandas()
    weights = UNTRAINED
    if rows["label"].nunique() == 2:
        weights = fit_logistic(rows[list(MEASURES)].to_numpy(float), rows["label"].to_numpy(float), penalty=0.1)
        weights[:-1] = np.maximum(weights[:-1], 0)  # a hit never makes a text less toxic
        if not rows.loc[rows["label"] == 0, "near"].any():
            weights[1] = max(weights[:2])  # no clean text speaks against misspelled terms
    score = probability([F.col(f"_hits.{m}") for m in MEASURES], weights)
    return measure(docs, terms, exceptions).withColumn("score", score).drop("_hits")
