"""Group near-duplicate documents: five-word shingles with a Jaccard similarity of at least 0.8.

Each distinct shingle of a document sends out arrivals of a Poisson process; an arrival
falls on a random register, and a register keeps the shingle that arrived first. A shingle
stops once its next arrival comes after the last register's. All shingles have the same
rate, however often the document repeats them, so two documents agree on a register with a
probability equal to the Jaccard similarity of their shingle sets, and bands of registers
bring similar documents into one bucket.

Documents with the same words form one node, so exact copies cost nothing further. Within
a bucket, every node is compared with the bucket's leaders, the nodes that share the most
buckets with others: the work grows with the bucket, not with its square, and a text from
which many copies were made leads them all. Compared pairs are verified on their whole
shingle sets; classes are the connected components of the verified links.

Members of larger buckets may resemble each other but no leader, as pages of one template
do. Among all of them, an exact join finds the similar pairs that lie in different classes so
far: such a pair shares one of the rarest shingles of each side (prefix filter).

A text of one to four words is one shingle. Texts without words are copies only if they
are equal. Null counts as the empty text. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragstack.llm.components import connected_components
from fragstack.llm.text import WORD, broadcast_if_small, stored, words

SHINGLE = 5
SIMILARITY = 0.8
#: 16 bands of 4 registers miss 2 in 10,000 pairs at similarity 0.8.
BANDS, ROWS = 16, 4
LEADERS = 3
#: Words handled at once in a task, which bounds its memory.
CHUNK_WORDS = 400_000
LAST = 2**63 - 1


def node_key(tokens: Column, text: Column) -> Column:
    """Equal for documents with the same words in the same order; for word-less ones, with the same text."""
    return F.when(F.size(tokens) > 0, F.xxhash64(tokens)).otherwise(F.xxhash64(F.lit("text"), F.coalesce(text, F.lit(""))))


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct_shingles(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of documents given as word hashes: document number and shingle hash."""
    ends = np.cumsum(sizes)
    n = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(sizes)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends - sizes, n)
    h = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        inside = at + k < ends[doc]
        h = scramble(h + np.where(inside, values[np.minimum(at + k, len(values) - 1)], np.uint64(0)))
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return doc[new], h[new]


def registers(doc: np.ndarray, shingle: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """The shingle that arrives first at each of ``size`` registers of every document."""
    first = np.full(n_docs * size, np.inf)
    held = np.zeros(n_docs * size, np.uint64)
    time, step = np.zeros(len(doc)), 0
    while len(doc):
        step += 1
        random = scramble(shingle + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53)
        going = time < first.reshape(n_docs, size).max(axis=1)[doc]
        doc, shingle, time, random = doc[going], shingle[going], time[going], random[going]
        slot = doc * size + (scramble(random) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        held[slot[won]] = shingle[won]
    return held.reshape(n_docs, size)


def band_keys(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bucket of every document in each band."""
    held = registers(*distinct_shingles(values, sizes), len(sizes), BANDS * ROWS).reshape(-1, BANDS, ROWS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), held.shape[:2])
    for k in range(ROWS):
        key = scramble(key + held[:, :, k])
    return key.astype(np.int64)


def add_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the word hashes of each document by its band keys; word-less documents have none."""
    for batch in batches:
        hashes = batch.column("hashes")
        sizes = np.diff(hashes.offsets.to_numpy())
        chunk = np.cumsum(sizes) // CHUNK_WORDS
        for cut in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk)) + 1):
            if not len(cut):
                continue
            part = batch.slice(cut[0], len(cut))
            values = part.column("hashes").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            full = sizes[cut] > 0
            keys = band_keys(values, sizes[cut][full]) if full.any() else np.zeros((0, BANDS), np.int64)
            offsets = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("place"), part.column("node"), bands], ["place", "node", "bands"])


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The distinct shingles of each of ``nodes``, from one document that has them."""
    # A condition on the words themselves would split every text twice.
    tokens = docs.filter(F.col("text").rlike(f"(?i){WORD}")).select(words(F.col("text")).alias("w")).withColumn("node", F.xxhash64("w"))
    some = tokens.join(broadcast_if_small(nodes, 200_000), "node", "left_semi")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - SHINGLE + 1, F.lit(1)))
    sets = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice("w", i, SHINGLE))))
    one = Window.partitionBy("node").orderBy(F.lit(1))
    return some.withColumn("r", F.row_number().over(one)).filter("r = 1").select("node", sets.alias("shingles"))


def bucket_members(signed: DataFrame) -> DataFrame:
    """``band`` and ``node`` of the buckets with several nodes, and ``n``, how many the bucket has."""
    rows = stored(signed.select("node", F.explode("bands").alias("band")).distinct(), "bands")
    shared = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return stored(rows.join(shared, "band"), "bucket-members")


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs of a node and a leader of one of its buckets."""
    known = members.groupBy("node").agg(F.sum("n").alias("known"))
    rank = F.row_number().over(Window.partitionBy("band").orderBy(F.desc("known"), "node"))
    leaders = (members.join(known, "node").withColumn("r", rank).filter(F.col("r") <= LEADERS)
               .select("band", F.col("node").alias("leader")))
    return (members.join(leaders, "band").filter("node != leader")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"), "leader").distinct())


def verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets are similar enough."""
    # The set of ``a`` joins first: then the large rows are spread by the other node.
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.filter(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b")


def rare_shingles(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The first shingles of each node, of which two similar nodes of different classes share at least one.

    Shingles are ordered by how many nodes have them, after those that only one class has. The latter
    can't link classes, so they count for the ``place`` of the others but are left out."""
    rows = sets.join(classes, "node").select("node", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    across = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("low"), F.max("root").alias("high")) \
        .filter("low < high").select("shingle", "n")
    own = rows.join(across, "shingle").groupBy("node", "root", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    # The small margin keeps rounding from shortening a prefix.
    prefix = F.col("size") - F.ceil(similarity * F.col("size") - 1e-6) + 1
    skipped = F.col("size") - F.size("found")
    placed = own.filter(skipped < prefix).select("node", "root", "size", skipped.alias("skipped"), prefix.alias("prefix"),
                                                 F.posexplode("found.shingle").alias("at", "shingle"))
    return placed.withColumn("place", F.col("skipped") + F.col("at")).filter("place < prefix").select("shingle", "node", "root", "size", "place")


def pairs_across_classes(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """All pairs of nodes in different classes that may be similar enough."""
    rare = stored(rare_shingles(sets, classes, similarity), "rare-shingles")
    # Each pair has a side outside the shingle's largest class, so that class isn't paired with itself.
    largest = rare.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max_by("root", F.struct("n", "root")).alias("largest"), F.count(F.lit(1)).alias("classes")).filter("classes > 1")
    outside = rare.join(largest, "shingle").filter("root != largest").select(
        "shingle", F.col("node").alias("a"), F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("place").alias("place_a"))
    # What follows the first common shingle bounds how many a pair can share.
    most = F.least(F.col("size_a") - F.col("place_a"), F.col("size") - F.col("place"))
    enough = (1 + similarity) * most >= similarity * (F.col("size_a") + F.col("size")) - 1e-6
    met = outside.join(rare, (outside["shingle"] == rare["shingle"]) & (F.col("root_a") != F.col("root")) & enough)
    return met.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def linked_nodes(docs: DataFrame, signed: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``root``, equal within a class, of all nodes similar to another."""
    members = bucket_members(signed)
    pairs = stored(candidate_pairs(members).groupBy("a", "b").agg(F.min("leader").alias("leader")), "pairs")
    pairs = pairs.select(F.col("leader").alias("a"), F.when(F.col("a") == F.col("leader"), F.col("b")).otherwise(F.col("a")).alias("b"))
    nodes = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "pair-nodes")
    sets = stored(shingle_sets(docs, nodes), "shingles")
    links = stored(verified(pairs, sets, similarity), "links")
    roots = connected_components(links)
    # In smaller buckets, all members have been compared with each other.
    crowded = members.filter(F.col("n") > LEADERS + 1).select("node").distinct()
    classes = stored(crowded.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root")), "crowded-nodes")
    more = stored(verified(pairs_across_classes(sets, classes, similarity), sets, similarity), "links")
    return roots if more.isEmpty() else connected_components(links.union(more))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``place`` (its id, null last), ``node`` and ``class_id``, the smallest id of its class."""
    tokens = words(F.col("text"))
    hashed = docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("place"), tokens.alias("w"), "text").select(
        "place", node_key(F.col("w"), F.col("text")).alias("node"), F.transform("w", lambda w: F.xxhash64(w)).alias("hashes"))
    signed = stored(hashed.mapInArrow(add_bands, "place long, node long, bands array<long>"), "signatures")
    roots = linked_nodes(docs, signed, similarity)
    nodes = signed.groupBy("node").agg(F.min("place").alias("first")).join(roots, "node", "left") \
        .select("node", F.coalesce("root", "node").alias("root"), "first")
    classes = nodes.groupBy("root").agg(F.min("first").alias("class_id"))
    named = stored(nodes.join(classes, "root").select("node", "class_id"), "classes")
    return signed.select("place", "node").join(named, "node")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the smallest id of each class only; of rows that repeat it, one stays."""
    heads = near_duplicate_classes(docs, similarity).filter("place = class_id").select("node", "place").distinct()
    # Rows of one id but different texts may both hold a class's smallest id; each keeps its own class.
    keyed = docs.withColumn("_place", F.coalesce("doc_id", F.lit(LAST))).withColumn("_w", words(F.col("text"))) \
        .withColumn("_node", node_key(F.col("_w"), F.col("text"))).drop("_w")
    kept = keyed.join(heads.toDF("_head", "_head_place"),
                      (F.col("_node") == F.col("_head")) & (F.col("_place") == F.col("_head_place")), "left_semi")
    first = F.row_number().over(Window.partitionBy("_node", "_place").orderBy(F.lit(1)))
    return kept.withColumn("_r", first).filter("_r = 1").select(*docs.columns)
