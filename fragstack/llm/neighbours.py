"""Approximate nearest neighbours by inner product: neighbour graphs built by NN-descent and searched greedily.

The vectors are dealt evenly to parts, and each part gets a graph of its own. Its rows are sorted
several times by the sides of random hyperplanes on which they lie, and compared within blocks of
the sorted order; this gives first lists of neighbours. Each round then gathers every vector's
neighbours, and the vectors that name it as one, compares them with each other and keeps the best:
a neighbour's neighbour is likely a neighbour. Rounds end when few entries still change. Reverse
lists are cut to the graph's degree, as the method has it.

A query searches the graph of every part. It starts from the best of every 8th vector and looks
at the neighbours of its best candidates until the best ones have all been visited. Each pair is
scored once. The parts' best candidates are then scored in double precision on the original vectors.

The number of parts stops growing at ``PARTS`` until a part would hold more than ``PART_BYTES``,
so a larger table makes the graphs larger rather than the searches more.

Equal vectors form one node with its smallest ids as members, so copies cost nothing and crowd
out nobody. Vectors that are null, zero, of an unusual length or hold null or non-finite
components take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragstack.llm.text import stored

DEGREE = 32
ORDERS, BLOCK, PLANES = 3, 8192, 24
#: The graph is finished when a round changes at most this share of its entries.
SETTLED = 0.05
#: Best candidates that a search keeps, those it visits at a time, and every which vector it may start from.
BEAM, VISITS, STARTS = 96, 16, 8
#: Vectors of a part at least, parts up to which this holds, and bytes of a part's vectors and links at most.
PART_ROWS, PARTS, PART_BYTES = 8192, 24, 64_000_000
#: Hubs compared, and queries searched, at once.
CHUNK = 128


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has finite components, not all zero, and the table's most frequent length."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    length = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size("embedding") == (length["n"] if length else 0))


def halves(column: pa.Array) -> np.ndarray:
    """Stored vectors as rows of a matrix."""
    size = len(column[0].as_py()) if len(column) else 4
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, size)
    length = raw[:, :4].copy().view(np.float32)
    return raw[:, 4:].copy().view(np.float16).astype(np.float32) * length


def pack(vectors: DataFrame) -> DataFrame:
    """``node`` and ``v``: the vector's length as a share of the longest one, then its direction in half precision.

    So the vectors' scale doesn't matter, and short vectors keep their direction."""
    largest = F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))
    top = vectors.agg(F.max(largest)).first()[0] or 1.0

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1).astype(np.float64) / top
                length = np.abs(x).max(axis=1, keepdims=True)  # first by the largest component, so squares don't vanish
                direction = x / length
                norm = np.sqrt((direction**2).sum(axis=1, keepdims=True))
                rows = np.hstack([(length * norm).astype(np.float32).view(np.uint8), (direction / norm).astype(np.float16).view(np.uint8)])
                yield pa.RecordBatch.from_pydict({"node": batch.column("node"), "v": pa.array([r.tobytes() for r in rows], pa.binary())})

    return vectors.mapInArrow(packed, "node long, v binary")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best entries of each row, in no order."""
    if ids.shape[1] > k:
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        ids, scores = np.take_along_axis(ids, top, axis=1), np.take_along_axis(scores, top, axis=1)
    return ids, scores


def by_owner(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Lists of the ``k`` best ``ids`` of each of ``n`` owners; free places hold -1 and minus infinity."""
    order = np.lexsort((ids, -scores, owner))
    owner, ids, scores = owner[order], ids[order], scores[order]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    kept = rank < k
    lists, values = np.full((n, k), -1), np.full((n, k), -np.inf, np.float32)
    lists[owner[kept], rank[kept]], values[owner[kept], rank[kept]] = ids[kept], scores[kept]
    return lists, values


def merged(near: np.ndarray, scores: np.ndarray, more: np.ndarray, more_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best distinct entries of two lists for each row, as many as the first has."""
    ids, values = np.hstack([near, more]), np.hstack([scores, more_scores])
    order = np.argsort(ids, axis=1, kind="stable")
    ids, values = np.take_along_axis(ids, order, axis=1), np.take_along_axis(values, order, axis=1)
    values[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    ids[values == -np.inf] = -1
    return best_of(ids, values, near.shape[1])


def first_lists(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest vectors of each row within blocks of rows sorted by sides of random hyperplanes."""
    n, k = len(x), min(DEGREE, len(x) - 1)
    near, scores = np.full((n, k), -1), np.full((n, k), -np.inf, np.float32)
    blocks = max(1, n // BLOCK)
    for turn in range(ORDERS if blocks > 1 else 1):
        planes = np.random.default_rng(turn).standard_normal((x.shape[1], PLANES)).astype(np.float32)
        order = np.argsort((x @ planes > 0) @ (1 << np.arange(PLANES)[::-1]), kind="stable")
        for rows in np.array_split(order, blocks):
            for some in np.array_split(rows, -(-len(rows) // CHUNK)):
                s = x[some] @ x[rows].T
                s[some[:, None] == rows] = -np.inf
                near[some], scores[some] = merged(near[some], scores[some], *best_of(np.broadcast_to(rows, s.shape), s, k))
    return near, scores


def reverse_lists(near: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """For each row, the best rows that name it as a neighbour."""
    owner, place = np.nonzero(near >= 0)
    return by_owner(near[owner, place], owner, scores[owner, place], *near.shape)[0]


def neighbour_graph(x: np.ndarray) -> np.ndarray:
    """Links of each row of ``x``: its neighbours and those that name it as one; free places hold the row itself."""
    n = len(x)
    near, scores = first_lists(x)
    settled = n < 2 * BLOCK  # then all rows were compared with each other
    while not settled:
        hubs = np.hstack([near, reverse_lists(near, scores)])
        worst, found = scores.min(axis=1), []
        for start in range(0, n, CHUNK):
            at = hubs[start:start + CHUNK]
            v = x[at]
            s = v @ v.transpose(0, 2, 1)
            hub, a, b = np.nonzero((s > worst[at][:, :, None]) & (at >= 0)[:, :, None] & (at >= 0)[:, None, :])
            one, other = at[hub, a], at[hub, b]
            pair, first = np.unique(one * n + other, return_index=True)
            apart = one[first] != other[first]
            found.append((pair[apart], s[hub, a, b][first][apart]))
        pair, first = np.unique(np.concatenate([p for p, _ in found]), return_index=True)
        before = near
        near, scores = merged(near, scores, *by_owner(pair // n, pair % n, np.concatenate([s for _, s in found])[first], *near.shape))
        rows = np.arange(n)[:, None] * n
        settled = np.isin(near + rows, before + rows, invert=True).sum() <= SETTLED * near.size
    links = np.hstack([near, reverse_lists(near, scores)])
    return np.where(links < 0, np.arange(n)[:, None], links)


def search(x: np.ndarray, links: np.ndarray, q: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` found nearest to each row of ``q``, with their scores; free places hold -1."""
    starts = np.arange(0, len(x), STARTS if len(x) > STARTS * beam else 1)
    each = np.arange(len(q))[:, None]
    ids, scores = best_of(np.broadcast_to(starts, (len(q), len(starts))), q @ x[starts].T, beam)
    seen = np.full(len(q) * len(x), -1, np.int32)
    seen[each * len(x) + ids] = 0
    fresh = np.ones(ids.shape, bool)
    while fresh.any():
        turn = np.argsort(np.where(fresh, -scores, np.inf), axis=1)[:, :VISITS]
        row, place = np.nonzero(np.take_along_axis(fresh, turn, axis=1))
        place = turn[row, place]
        fresh[row, place] = False
        pair = (row[:, None] * len(x) + links[ids[row, place]]).ravel()
        pair = pair[seen[pair] < 0]
        turns = np.arange(len(pair), dtype=np.int32)
        seen[pair] = turns  # of several equal pairs the last one stays
        row, reached = np.divmod(pair[seen[pair] == turns], len(x))
        s = np.einsum("ij,ij->i", q[row], x[reached])
        better = s > scores.min(axis=1)[row]
        row, reached, s = row[better], reached[better], s[better]
        if not len(row):
            continue
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        more, more_scores = np.full((len(q), rank.max() + 1), -1), np.full((len(q), rank.max() + 1), -np.inf, np.float32)
        more[row, rank], more_scores[row, rank] = reached, s
        ids, scores, fresh = np.hstack([ids, more]), np.hstack([scores, more_scores]), np.hstack([fresh, more >= 0])
        top = np.argpartition(-scores, beam - 1, axis=1)[:, :beam] if ids.shape[1] > beam else np.argsort(-scores, axis=1)
        ids, scores, fresh = (np.take_along_axis(a, top, axis=1) for a in (ids, scores, fresh))
    return ids, scores


def search_part(k: int):
    """Builds the graph of a part's vectors, which come first, and searches it for the queries that follow."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, x = [], None
        for batch in batches:
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            if len(nodes := batch.filter(pa.array(~asked))):
                held.append((nodes.column("node").to_numpy(), halves(nodes.column("v"))))
            queries = batch.filter(pa.array(asked))
            if not len(queries) or not held:
                continue
            if x is None:
                names, x = np.concatenate([a for a, _ in held]), np.concatenate([b for _, b in held])
                links = neighbour_graph(x)
            for start in range(0, len(queries), CHUNK):
                some = queries.slice(start, CHUNK)
                ids, scores = best_of(*search(x, links, halves(some.column("v")), max(BEAM, k)), k)
                row, place = np.nonzero(ids >= 0)
                near = pa.StructArray.from_arrays([pa.array(scores[row, place]), pa.array(names[ids[row, place]])], ["score", "id"])
                ends = np.append(0, np.cumsum((ids >= 0).sum(axis=1))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"query": some.column("node"), "near": pa.ListArray.from_arrays(ends, near)})

    return searched


def candidates(nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Pairs (``query``, ``id``) of each query node and its ``k`` best nodes found. Both tables hold ``node`` and packed ``v``."""
    rows, width = nodes.agg(F.count("*"), F.max(F.octet_length("v"))).first()
    parts = max(1, min(PARTS, rows // PART_ROWS), -(-rows * (2 * (width or 0) + 16 * DEGREE) // PART_BYTES))
    dealt = nodes.select(F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asked"), "node", "v")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asked"), "node", "v")
    spread = dealt.union(asked).repartitionById(parts, "part").sortWithinPartitions("asked", "node")
    found = spread.select("asked", "node", "v").mapInArrow(search_part(k), "query long, near array<struct<score: float, id: long>>")
    best = F.slice(F.sort_array(F.flatten(F.collect_list("near")), asc=False), 1, k)
    return found.groupBy("query").agg(best.alias("near")).select("query", F.explode("near.id").alias("id"))


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each usable row of ``vectors`` (``vec_id``, ``embedding``) with the condition ``is_query``, its ``k``
    nearest other rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id."""
    if k < 1:
        raise ValueError("k must be 1 at least")
    rows = usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    # k + 1 members are enough: a query is no candidate of its own.
    members = stored(rows.distinct().withColumn("r", F.row_number().over(same)).filter(F.col("r") <= k + 1), "vectors")
    first = members.filter("r = 1").select(F.col("vec_id").alias("node"), "embedding")
    named = stored(members.select("vec_id", "embedding").join(first, "embedding").select("node", "vec_id"), "vector-members")
    nodes = stored(pack(first), "vector-nodes")
    asked = stored(rows.filter(is_query).distinct().join(first, "embedding").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    if asked.isEmpty():
        return asked.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0.0).alias("score"))
    queries = asked.select("node").distinct()
    found = candidates(nodes, nodes.join(queries, "node", "left_semi"), 2 * k)
    # The other rows with the query's own vector count too.
    found = found.union(queries.select("node", F.col("node").alias("id"))).distinct()
    x = first.select(F.col("node").alias("query"), F.col("embedding").alias("x"))
    y = first.select(F.col("node").alias("id"), F.col("embedding").alias("y"))
    product = F.aggregate(F.zip_with("x", "y", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda s, p: s + p)
    exact = found.join(x, "query").join(y, "id").select("query", "id", product.alias("score"))
    ranked = asked.join(exact, F.col("node") == F.col("query")).select("query_id", "id", "score") \
        .join(named, F.col("id") == F.col("node")).filter("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
