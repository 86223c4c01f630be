"""Mine hard negatives: rows of other labels that score close to an anchor's positives.

Every anchor meets all rows, block by block, by a vertical scan (BOND). A block holds its
vectors by dimension. The anchor's dimensions are read from the largest to the smallest; after
some of them, the least and the most that the others can still add bound each row's score, and
rows that can't enter the result leave the block's candidates. The few that remain are scored
exactly. What a task has found so far raises the bar for its later blocks.

A first scan finds the anchors' positives, their best rows of the same label. Each positive's
score then sets a window of scores, and a second scan finds the best rows of other labels in
it. Anchors travel to the tasks in parts of a fixed size, so any number of them will do.

Rows with a null id, label or vector, or with a null or non-finite component, take no part;
nor do vectors of another length than the most frequent one or too large for their scores to
fit 63 bits. Of rows that repeat an id, the one with the least label, then the least vector, counts.
An anchor without positives gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragstack.llm.text import stored

#: Dimensions read between two looks at the candidates, and rows in a block.
STEP, BLOCK = 8, 4096
#: Bytes of anchors that are sent to the tasks at once.
ANCHOR_BYTES = 32_000_000
#: Two vectors of at most this squared length have a score below 2**63.
MOST_SQUARES = 9.2e18


def whole_components(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the components times ``scale`` rounded down, of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", "label", "embedding").dropna().filter(finite)
    scaled = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + (scale * F.abs(x.cast("double")) + 1) ** 2)
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter((F.size("embedding") == (length["n"] if length else 0)) & (squares < MOST_SQUARES)) \
        .groupBy("vec_id").agg(F.min(F.struct("label", scaled.alias("v"))).alias("row")).select("vec_id", "row.*")


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


class Block:
    """Some rows by dimension, with the least and greatest value of each."""

    def __init__(self, batch: pa.RecordBatch):
        self.ids, self.labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        self.rows = matrix(batch.column("v"))
        self.columns = np.ascontiguousarray(self.rows.T, dtype=np.float64)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, left: np.ndarray, floor_of, ceiling: float = math.inf) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the rows ``left`` that may score from ``floor_of(least)`` up to ``ceiling``.

        ``least`` are the scores that the candidates reach at least."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        a = anchor[order].astype(np.float64)
        ends = np.stack([a * self.low[order], a * self.high[order]])
        # What the dimensions from each one on can add; sums of large numbers get some room for rounding.
        least, most = (np.append(np.cumsum(side[::-1])[::-1], 0.0) for side in (ends.min(axis=0), ends.max(axis=0)))
        room = 1e-9 * np.abs(ends).max(axis=0).sum()
        so_far = np.zeros(len(left))
        for at in range(0, len(a), STEP):
            if not len(left):
                break
            dims, end = order[at: at + STEP], min(at + STEP, len(a))
            so_far = so_far + a[at:end] @ (self.columns[dims] if len(left) == len(self.ids) else self.columns[np.ix_(dims, left)])
            stay = (so_far + most[end] + room >= floor_of(so_far + least[end] - room)) & (so_far + least[end] - room <= ceiling)
            left, so_far = left[stay], so_far[stay]
        return self.ids[left], self.rows[left] @ anchor


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield Block(batch.slice(start, BLOCK))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


NONE = np.zeros(0, np.int64), np.zeros(0, np.int64)


def emit(found: dict, *names: str) -> Iterator[pa.RecordBatch]:
    """One row for each id and score of ``found``, whose keys are the values of ``names``."""
    if found:
        sizes = [len(ids) for ids, _ in found.values()]
        keys = {name: np.repeat(np.array([key[i] for key in found], np.int64), sizes) for i, name in enumerate(names)}
        ids, scores = (np.concatenate(part) for part in zip(*found.values()))
        yield pa.RecordBatch.from_pydict(keys | {"id": ids, "score": scores})


def find_positives(rows: DataFrame, anchors: pa.Table, k: int) -> DataFrame:
    """Each task's ``k`` best rows of every anchor's own label: ``anchor_id``, ``id`` and ``score``."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = (sent.value.column(c).to_numpy() for c in ("vec_id", "label"))
        vectors = matrix(sent.value.column("v").combine_chunks())
        found: dict = {}
        for block in blocks(batches):
            of_label = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels)}
            for anchor_id, label, vector in zip(ids, labels, vectors):
                left = of_label.get(label, np.zeros(0, int))
                held = found.get((anchor_id,), NONE)
                bar = held[1][-1] if len(held[1]) == k else -math.inf
                enough = lambda least: max(bar, np.partition(least, -k)[-k]) if len(least) > k else bar
                new_ids, scores = block.scan(vector, left[block.ids[left] != anchor_id], enough)
                if len(new_ids):
                    found[anchor_id,] = best(np.append(held[0], new_ids), np.append(held[1], scores), k)
        yield from emit(found, "anchor_id")

    return rows.mapInArrow(scan, "anchor_id long, id long, score long")


def find_negatives(rows: DataFrame, anchors: pa.Table, k: int, low: int, high: int) -> DataFrame:
    """Each task's ``k`` best rows of other labels in every window: ``anchor_id``, ``positive_id``, ``id`` and ``score``."""
    sent = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels = (sent.value.column(c).to_numpy() for c in ("vec_id", "label"))
        vectors = matrix(sent.value.column("v").combine_chunks())
        # Whole scores from low to high percent of the positive's; none if that is negative.
        windows = [[(p["id"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in positives]
                   for positives in sent.value.column("positives").to_pylist()]
        found: dict = {}
        for block in blocks(batches):
            others = {label: np.flatnonzero(block.labels != label) for label in np.unique(labels)}
            for anchor_id, label, vector, wanted in zip(ids, labels, vectors, windows):
                open_windows = [w for w in wanted if w[1] <= w[2]]
                if not open_windows:
                    continue
                held = [found.get((anchor_id, w[0]), NONE) for w in open_windows]
                # A row must reach the lowest bar of all windows: the window's own or its k-th best so far.
                bar = min(h[1][-1] if len(h[1]) == k else w[1] for w, h in zip(open_windows, held))
                new_ids, scores = block.scan(vector, others[label], lambda least: bar, max(w[2] for w in open_windows))
                for (positive, lowest, highest), (old_ids, old_scores) in zip(open_windows, held):
                    inside = (scores >= lowest) & (scores <= highest)
                    if inside.any():
                        found[anchor_id, positive] = best(np.append(old_ids, new_ids[inside]), np.append(old_scores, scores[inside]), k)
        yield from emit(found, "anchor_id", "positive_id")

    return rows.mapInArrow(scan, "anchor_id long, positive_id long, id long, score long")


def ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` rows of other labels.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``. Components are multiplied by ``scale`` and rounded
    down; scores are inner products of the results, the highest first, ties to the smaller id. A negative scores
    from ``low`` to ``high`` percent of its positive. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``."""
    rows = stored(whole_components(vectors, scale), "whole-vectors")
    anchors = rows.filter(is_anchor)
    size = anchors.agg(F.sum(8 * F.size("v") + 200)).first()[0] or 0
    parts = math.ceil(size / ANCHOR_BYTES)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts)))
    out = None
    for i in range(parts):
        some = anchors.filter(part == i)
        best_rows = stored(ranked(find_positives(rows, some.toArrow(), positives), positives, "anchor_id"), "positives")
        lists = best_rows.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
        found = ranked(find_negatives(rows, some.join(lists, "vec_id").toArrow(), negatives, low, high), negatives, "anchor_id", "positive_id")
        scores = best_rows.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        result = stored(found.join(scores, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives")
        out = result if out is None else out.unionByName(result)
    return out if out is not None else rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
