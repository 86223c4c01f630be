"""Find secrets in texts: by their known forms, and by how random a run of characters looks.

Assignments to names such as ``password``, access keys and long hexadecimal numbers are found by
their form. Other runs of letters, digits and ``+/_-`` are tested for randomness. The characters of
a run show its encoding (hexadecimal, base 32, letters of one case with digits, or base 64), and three
tests ask whether its digits in that encoding could have been drawn at random:

* chi-squared: all digits are about equally frequent;
* runs: lower and upper half of the digits alternate as often as coins do;
* serial correlation: a digit says nothing about the next one.

Fisher's method joins the three into one probability p. It is spread evenly for random runs and close to
0 for words, so among runs of one encoding and similar length, those with p above a half show how many are
random at every p. Runs count as secrets from the p on at which at most ``FALSE_SHARE`` of them are words.
The counts come from the whole table: one number per encoding, length class and hundredth.

A null or empty text has no secrets. Places are in code points, ends exclusive.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragstack.llm.text import stored

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: An assignment needs one of these, which a plain search finds faster.
ASSIGNED_NAMES = ("passw", "secret", "token", "apikey", "api_key")
SHORTEST_VALUE = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
#: Kinds of secrets in the order in which they are listed when they start together.
KINDS = ("assign", "access", "hex", "random")
#: Digits of each encoding; the first that has all characters of a run is taken.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "lower case": string.digits + string.ascii_lowercase,
    "upper case": string.digits + string.ascii_uppercase,
    "base64": "+/" + string.digits + string.ascii_letters,
    "url base64": "-_" + string.digits + string.ascii_letters,
}
FALSE_SHARE = 0.05
STEPS = 100
FOUND = "doc_id long, known array<struct<kind: int, start: int, end: int>>, tested array<struct<start: int, end: int, class: int, step: int>>"


def normal_tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(digits: np.ndarray, base: int) -> float:
    """The probability that digits drawn at random look less random than these."""
    n = len(digits)
    counts = np.bincount(digits, minlength=base).astype(float)
    chi = base / n * (counts @ counts) - n
    # Wilson and Hilferty: the cube root of chi-squared is nearly normal.
    spread = 2 / (9 * (base - 1))
    uniform = normal_tail(((max(chi, 0.0) / (base - 1)) ** (1 / 3) - (1 - spread)) / math.sqrt(spread))
    upper = digits >= base // 2
    changes = int(np.count_nonzero(upper[1:] != upper[:-1]))
    runs = min(1.0, 2 * normal_tail((abs(changes - (n - 1) / 2) - 0.5) / (math.sqrt(n - 1) / 2)))
    x = digits - (base - 1) / 2
    correlation = float(x[1:] @ x[:-1]) / ((base * base - 1) / 12)
    serial = 2 * normal_tail(abs(correlation) / math.sqrt(n - 1))
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return math.exp(-half) * (1 + half + half * half / 2)  # the tail of chi-squared with six degrees of freedom


DIGITS = {name: np.array([alphabet.find(chr(c)) for c in range(128)]) for name, alphabet in ENCODINGS.items()}


def judge(run: str) -> tuple[int, int] | None:
    """The class of a run (encoding and power of two of its length) and its probability in steps; none for numbers."""
    codes = np.frombuffer(run.encode(), np.uint8)
    for k, (name, alphabet) in enumerate(ENCODINGS.items()):
        digits = DIGITS[name][codes]
        if digits.min() >= 0:
            return None if name == "decimal" else (64 * k + len(run).bit_length(), min(STEPS - 1, int(STEPS * randomness(digits, len(alphabet)))))
    return None


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of the secrets known by their form."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGNED_NAMES):
        found += [(0, *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(1, *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [(2, *m.span()) for m in HEXADECIMAL.finditer(text)]


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known, tested = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            known.append([dict(zip(("kind", "start", "end"), span)) for span in known_secrets(text)])
            runs = [(*m.span(), judge(m[0])) for m in CANDIDATE.finditer(text)]
            tested.append([{"start": a, "end": b, "class": of[0], "step": of[1]} for a, b, of in runs if of])
        span = {"start": pa.int32(), "end": pa.int32()}
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(known, pa.list_(pa.struct({"kind": pa.int32()} | span))),
            pa.array(tested, pa.list_(pa.struct(span | {"class": pa.int32(), "step": pa.int32()})))], ["doc_id", "known", "tested"])


def accepted_from(counts: list[tuple[int, int, int]], false_share: float) -> dict[int, int]:
    """For each class the lowest step from which at most ``false_share`` of the runs are words.

    ``counts`` holds class, step and number of runs, sorted."""
    found = {}
    for kind, rows in groupby(counts, key=lambda r: r[0]):
        at = np.zeros(STEPS)
        for _, step, n in rows:
            at[step] = n
        random = min(at.sum(), 2 * at[STEPS // 2:].sum())
        above = np.cumsum(at[::-1])[::-1]
        words = above - random * (1 - np.arange(STEPS) / STEPS)
        good = np.flatnonzero((above > 0) & (words <= false_share * above))
        if len(good):
            found[kind] = int(good[0])
    return found


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document: structs of ``start``, ``kind`` (its number in ``KINDS``) and ``end``, sorted.

    A random run that lies within a secret of known form isn't listed again."""
    found = stored(docs.select("doc_id", "text").mapInArrow(scan, FOUND), "secrets")
    counts = found.select(F.explode("tested").alias("t")).groupBy("t.class", "t.step").count().collect()
    limits = accepted_from(sorted(map(tuple, counts)), false_share)

    def is_random(t: Column) -> Column:
        passes = F.lit(False)
        for kind, step in limits.items():
            passes = passes | ((t["class"] == kind) & (t["step"] >= step))
        return passes & ~F.exists("known", lambda k: (k["start"] <= t["start"]) & (t["end"] <= k["end"]))

    span = lambda s, kind: F.struct(s["start"].alias("start"), kind.alias("kind"), s["end"].alias("end"))
    known = F.transform("known", lambda s: span(s, s["kind"]))
    random = F.transform(F.filter("tested", is_random), lambda s: span(s, F.lit(KINDS.index("random"))))
    return found.select("doc_id", F.array_sort(F.concat(known, random)).alias("secrets"))
