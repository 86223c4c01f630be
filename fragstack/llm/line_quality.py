"""Judge documents by their lines with a linear-chain conditional random field.

Every line has measures (length, capitals, digits, symbols, punctuation, repeated words)
and those of its neighbours. The field labels each line good or bad; forward-backward
gives the probability of "good" for every line given the whole document, and their mean,
weighted by length, is the document's quality. A logistic model then maps it to the
probability of the document's label.

The field is fitted on a bounded sample of labelled documents, whose lines take the
document's label. Measures are computed for a whole batch of texts at once from its UTF-8
bytes. A null or empty text is one empty line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragstack.llm.labelled import fit_logistic, probability

MAX_LABELLED = 4_000
#: Bytes of text of each label that the fit reads: whole documents, and at least one however long it is.
MAX_FIT_BYTES = 32_000_000
CHUNK_BYTES = 4_000_000
STEPS, RATE, PENALTY = 150, 0.1, 1e-3


def byte_classes() -> np.ndarray:
    """1 blank, 2 capital, 3 digit, 4 sentence punctuation, 5 other ASCII symbol, 0 anything else."""
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = 5
    kinds[np.r_[97:123]] = 0
    kinds[[9, 10, 11, 12, 13, 32]] = 1
    kinds[65:91] = 2
    kinds[48:58] = 3
    kinds[np.frombuffer(b".,;:?'", np.uint8)] = 4
    return kinds


def line_measures(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all lines of texts laid end to end, lines per text, and bytes per line."""
    begins = np.concatenate([[0], ends[:-1]])
    breaks = np.flatnonzero(data == 10)
    counts = np.bincount(np.searchsorted(ends, breaks, side="right"), minlength=len(ends)) + 1
    last = np.cumsum(counts) - 1
    first = last - counts + 1
    n = counts.sum()
    start, stop = np.empty(n, np.int64), np.empty(n, np.int64)
    inner = np.ones(n, bool)
    inner[first] = False
    start[first], start[inner] = begins, breaks + 1
    inner[:] = True
    inner[last] = False
    stop[last], stop[inner] = ends, breaks
    kinds = byte_classes()[data]
    size = stop - start

    def per_line(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        return total[stop] - total[start]

    # Words start after a blank or where a text starts; a sum over bytes and places tells them apart.
    solid = kinds != 1
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    heads = begins[(begins < ends)]
    opens[heads] = solid[heads]
    at = np.flatnonzero(opens)
    line = np.repeat(np.arange(n), per_line(opens))
    place = np.arange(len(data)) - (np.repeat(at, np.diff(np.append(at, len(data)))) if not len(at) or at[0] == 0 else
                                    np.concatenate([np.zeros(at[0], np.int64), np.repeat(at, np.diff(np.append(at, len(data))))]))
    sums = np.add.reduceat(np.where(solid, (data.astype(np.int64) + 7) * (place * place + 31), 0), at) if len(at) else np.zeros(0)
    again = np.zeros(len(at), bool)
    again[1:] = (sums[1:] == sums[:-1]) & (line[1:] == line[:-1])
    words = np.maximum(np.bincount(line, minlength=n), 1)
    length = np.maximum(size, 1)
    x = np.stack([
        np.log1p(size), per_line(kinds == 2) / length, per_line(kinds == 3) / length, per_line(kinds == 5) / length,
        per_line(kinds == 4) / words, np.log1p(per_line(solid) / words), np.bincount(line, again, minlength=n) / words,
    ], axis=1)
    return x, counts, size


def with_neighbours(x: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's measures, those of the lines before and after it in its document, and a constant."""
    last = np.cumsum(counts) - 1
    before, after = np.roll(x, 1, axis=0), np.roll(x, -1, axis=0)
    before[last - counts + 1] = 0
    after[last] = 0
    return np.hstack([x, before, after, np.ones((len(x), 1))])


def marginals(good: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward for all documents at once.

    ``good`` is each line's log weight of the label good (bad has 0), ``moves`` the log weights of label
    pairs. Returns the probability of good for each line, the expected label pairs (summed), and the log
    normaliser of each document."""
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    size = counts[order]
    steps = np.exp(moves)
    emit = np.stack([np.zeros_like(good), good], axis=1)
    top = emit.max(axis=1)
    emit = np.exp(emit - top[:, None])
    forward, backward, scale = np.empty_like(emit), np.ones_like(emit), np.ones(len(good))
    active = np.searchsorted(-size, -np.arange(1, size[0] + 1), side="right") if len(size) else []
    for t, k in enumerate(active):
        row = first[:k] + t
        a = emit[row] if t == 0 else (forward[row - 1] @ steps) * emit[row]
        scale[row] = a.sum(axis=1)
        forward[row] = a / scale[row, None]
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        row = first[: active[t]] + t
        ahead = backward[row] * emit[row] / scale[row, None]
        backward[row - 1] = ahead @ steps.T
        pairs += steps * (forward[row - 1].T @ ahead)
    p = forward * backward
    norm = np.add.reduceat(np.log(scale) + top, np.cumsum(counts) - counts) if len(counts) else np.zeros(0)
    return p[:, 1] / p.sum(axis=1), pairs, norm


class LineField:
    """A fitted field: scaling of the measures, weights of the label good, and weights of label pairs."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, weights: np.ndarray, moves: np.ndarray):
        self.mean, self.spread, self.weights, self.moves = mean, spread, weights, moves

    def quality(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of good lines, for each text."""
        x, counts, size = line_measures(data, ends)
        p, _, _ = marginals(with_neighbours((x - self.mean) / self.spread, counts) @ self.weights, self.moves, counts)
        first = np.cumsum(counts) - counts
        return np.add.reduceat(p * (size + 1), first) / np.add.reduceat(size + 1, first)


def utf8(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one array of bytes, and where each ends."""
    raw = [(t or "").encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(r) for r in raw])


def fit_field(texts: list[str], labels: np.ndarray) -> LineField:
    """Maximise the likelihood of every line having its document's label, by gradient steps."""
    x, counts, _ = line_measures(*utf8(texts))
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    features = with_neighbours((x - mean) / spread, counts)
    y = np.repeat(labels.astype(float), counts)
    runs = counts - 1
    seen = np.diag([runs[labels == 0].sum(), runs[labels == 1].sum()]).astype(float)
    w = np.zeros(features.shape[1] + 4)
    speed, mass = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p, pairs, _ = marginals(features @ w[:-4], w[-4:].reshape(2, 2), counts)
        slope = np.concatenate([features.T @ (y - p), (seen - pairs).ravel()]) / len(y) - PENALTY * w
        speed, mass = 0.9 * speed + 0.1 * slope, 0.99 * mass + 0.01 * slope**2
        w = w + RATE * (speed / (1 - 0.9**step)) / (np.sqrt(mass / (1 - 0.99**step)) + 1e-8)
    return LineField(mean, spread, w[:-4], w[-4:].reshape(2, 2))


def log_odds(quality: np.ndarray) -> np.ndarray:
    q = np.clip(quality, 1e-4, 1 - 1e-4)
    return np.log(q / (1 - q))


def score_quality(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document's label is good, for every row of ``docs``.

    ``sample`` holds ``text`` and ``label`` of a bounded number of labelled documents. Without labels of
    both kinds every score is 0.5."""
    # The sample is bounded, so each label's documents can be put in the order of their hashes.
    in_turn = Window.partitionBy("label").orderBy(F.xxhash64("text")).rowsBetween(Window.unboundedPreceding, 0)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    taken = (F.sum(size).over(in_turn) <= MAX_FIT_BYTES) | (F.count(F.lit(1)).over(in_turn) == 1)
    fit = sample.select("text", "label", taken.alias("taken")).filter("taken").select("text", "label").toPandas()
    if fit["label"].nunique() < 2:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    texts, labels = fit["text"].tolist(), fit["label"].to_numpy(int)
    # One half fits the field; the other shows how its results relate to labels.
    half = np.array([zlib.crc32((t or "").encode()) % 2 == 0 for t in texts])
    if len(set(labels[half])) < 2 or len(set(labels[~half])) < 2:
        half[:] = True  # too few labels to keep any back
    pick = lambda mask: [t for t, m in zip(texts, mask) if m]
    field = fit_field(pick(half), labels[half])
    rest = ~half if not half.all() else half
    weights = fit_logistic(log_odds(field.quality(*utf8(pick(rest))))[:, None], labels[rest], penalty=0.1)

    @F.pandas_udf("double")
    def line_quality(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            texts, out = series.tolist(), []
            part, size = [], 0
            for text in [*texts, None]:
                if len(out) + len(part) == len(texts) or size > CHUNK_BYTES:
                    if part:
                        out.extend(log_odds(field.quality(*utf8(part))))
                    part, size = [], 0
                part.append(text)
                size += len(text or "")
            yield pd.Series(out[: len(texts)], dtype=float)

    return docs.select("doc_id", probability([line_quality("text")], weights).alias("score"))
