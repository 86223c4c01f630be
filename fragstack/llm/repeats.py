"""Remove passages that an earlier text, or an earlier place of the same text, already holds.

The method is prefix-free parsing. A rolling hash over 24 bytes sets triggers: in every
stretch of ``LENGTH`` bytes, the 24 bytes with the smallest hash. Triggers cut the texts into
overlapping phrases that depend on content alone, about one for each 40 bytes, and every
stretch lies inside exactly one phrase. The parse (which phrase stands where) and the
dictionary (the distinct phrases) then replace the text:

* A phrase that occurred before is a repeat as a whole; the parse tells which.
* Where phrases share a trigger but differ, as at the edges of a copied passage, the suffixes
  of the dictionary's phrases are compared by their first ``LENGTH`` bytes. Only their equality and
  first place matter, so they are ranked by hash rather than in alphabetical order.

Most text is unique. A bit table of fixed size marks the hashes that occur again, and each
further pass over the texts emits only marked phrases. A mark set by chance adds a row to compare,
never a wrong result, so the table may fill up without losing repeats.

Texts are UTF-8 bytes; null is empty. Repeats never cross texts. Texts come in the order of their
ids, null last; rows of one id count as one text, so equal rows leave each other whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragstack.llm.text import stored, text_hash

LENGTH = 100
TRIGGER = 24
PLACES = LENGTH - TRIGGER + 1
#: Bits of the table of marks: 2**27 are 16 MB.
MARK_BITS = 27
#: Bytes of text handled at once, so that the arrays made from them stay in the processor's cache.
BLOCK_BYTES = 50_000
#: Phrases searched at once for ones that came before.
GATHERED_ROWS = 50_000
LAST = 2**63 - 1
U = np.uint64
ODD = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64) * U(2) + U(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the left pieces of text followed by the right ones."""
    out = left[: len(right)] * U(ODD)
    out += right[: len(out)]
    out ^= out >> U(32)
    return out


class Phrases:
    """The phrases of texts laid end to end: text number, start, number of stretches in it, trigger hash."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        self.text = self.start = self.count = np.zeros(0, np.int64)
        self.trigger = np.zeros(0, np.uint64)
        #: Hashes of the 1, 2, 4, ... bytes from each position.
        self.powers = [BYTE_CODES[data]]
        if len(data) < LENGTH:
            return
        h = mix(join_hashes(self.power(3), self.power(4)[8:]))  # 8 and 16 bytes make a trigger
        # The smallest hash wins, the first of equals: its place is kept in the low bits.
        low = U((1 << int(len(data)).bit_length()) - 1)
        least, step = (h & ~low) | np.arange(len(h), dtype=np.uint64), 1
        while step * 2 <= PLACES:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
        rest = PLACES - step
        least = np.minimum(least[: len(least) - rest], least[rest:])
        at = (least & low).astype(np.int64)
        # A phrase starts with each text and wherever the trigger changes, and ends with the text's last stretch.
        begin, last = np.concatenate([[0], ends[:-1]]), ends - LENGTH
        new = np.concatenate([[True], at[1:] != at[:-1]])
        new[begin[begin <= last]] = True
        start = np.flatnonzero(new)
        text, stop = np.searchsorted(ends, start, side="right"), np.append(start[1:], len(at))
        inside = start <= last[text]
        self.start, self.text = start[inside], text[inside]
        self.count = np.minimum(stop[inside], last[self.text] + 1) - self.start
        self.trigger = mix(h[at[self.start]])

    def power(self, k: int) -> np.ndarray:
        """Hashes of the 2**k bytes from each position."""
        while len(self.powers) <= k:
            step = 1 << (len(self.powers) - 1)
            self.powers.append(join_hashes(self.powers[-1], self.powers[-1][step:]))
        return self.powers[k]

    def stretches(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the stretches that start at the places ``at``: 4, 32 and 64 bytes make one."""
        if not len(at):
            return np.zeros(0, np.uint64)
        return mix(join_hashes(join_hashes(self.power(2)[at], self.power(5)[at + 4]), self.power(6)[at + 36]))

    def keys(self, which: np.ndarray) -> np.ndarray:
        """Hash of each phrase's content: its first and last stretch, and the number of stretches, cover it."""
        start, count = self.start[which], self.count[which]
        return mix(mix(self.stretches(start) + count.astype(np.uint64)) + self.stretches(start + count - 1))


def marked(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> U(64 - MARK_BITS)
    return (table[(slot >> U(3)).astype(np.int64)] >> (slot & U(7)).astype(np.uint8)) & 1 == 1


def mark_table(keys: DataFrame) -> np.ndarray:
    """The bit table with the slot of every ``key`` set; at most 16 MB reach the driver."""
    slot = F.shiftrightunsigned("key", 64 - MARK_BITS)
    words = keys.select(slot.alias("s")).groupBy(F.shiftright("s", 6).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(s & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(2 ** (MARK_BITS - 6), np.int64)
    table[words["w"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def occurrence(trigger: np.ndarray, place: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(trigger + place.view(np.uint64)) + start.astype(np.uint64))


def blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows of whole texts, about ``BLOCK_BYTES`` at a time, with the bytes of these texts and where each text ends."""
    for batch in rows:
        block = np.cumsum(batch.column("size").to_numpy()) // BLOCK_BYTES
        for cut in np.split(np.arange(len(block)), np.flatnonzero(np.diff(block)) + 1):
            if len(cut):
                part = batch.slice(cut[0], len(cut))
                data = np.frombuffer(b"".join(part.column("text").to_pylist()), np.uint8)
                yield part, data, np.cumsum(part.column("size").to_numpy())


def parse(docs: DataFrame, emit: Callable, schema: str, then: Callable = iter) -> DataFrame:
    """Run ``emit(phrases, place, text_key, offset)`` over all texts; ``then`` turns its batches into those of ``schema``."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in blocks(rows):
            begin = np.concatenate([[0], ends[:-1]])
            yield pa.RecordBatch.from_pydict(emit(Phrases(data, ends), part.column("place").to_numpy(), part.column("text_key").to_numpy(), begin))

    return docs.mapInArrow(lambda rows: then(batches(rows)), schema)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Small batches joined to tables of about ``GATHERED_ROWS`` rows."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= GATHERED_ROWS:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


def deal_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``seen``, whether the task held the phrase earlier, and ``deal``, which brings the others together by trigger.

    A phrase seen earlier is a repeat already; only the first goes on to be compared, so a passage found everywhere
    doesn't end up in one task."""
    for table in gathered(batches):
        phrase, trigger, place, start = (table[n].to_numpy() for n in ("phrase", "trigger", "place", "start"))
        order = np.lexsort((start, place, phrase))
        seen = np.zeros(len(order), bool)
        seen[order[1:]] = (phrase[order][1:] == phrase[order][:-1]) & (
            (place[order][1:] != place[order][:-1]) | (start[order][1:] != start[order][:-1]))
        spread = mix(phrase.view(np.uint64) + np.arange(len(order), dtype=np.uint64)).view(np.int64)
        yield from table.set_column(table.column_names.index("trigger"), "trigger", pa.array(np.where(seen, 0, trigger))) \
            .append_column("deal", pa.array(np.where(seen, spread, trigger))).append_column("seen", pa.array(seen)).to_batches()


def find_repeats(docs: DataFrame) -> DataFrame:
    """Repeated stretches of each text, by phrase: ``place``, ``text_key``, ``start``, and either ``count`` (that many
    stretches from there are repeats) or the bits of ``some`` and ``more`` (which of the first 60 are, and of the others)."""
    spark = docs.sparkSession
    triggers = parse(docs, lambda p, place, key, begin: {"key": p.trigger.view(np.int64)}, "key long")
    again = spark.sparkContext.broadcast(mark_table(triggers.groupBy("key").count().filter("count > 1")))

    def known_phrases(p, place, key, begin):
        keep = np.flatnonzero(marked(again.value, p.trigger))
        text = p.text[keep]
        return {"trigger": p.trigger[keep].view(np.int64), "phrase": p.keys(keep).view(np.int64), "place": place[text],
                "text_key": key[text], "start": p.start[keep] - begin[text], "count": p.count[keep]}

    found = parse(docs, known_phrases, "trigger long, phrase long, place long, text_key long, start long, count long, deal long, seen boolean", deal_phrases)
    group, content = Window.partitionBy("deal"), Window.partitionBy("deal", "phrase").orderBy("place", "start")
    found = found.repartition("deal").withColumn("later", F.col("seen") | (F.rank().over(content) > 1)) \
        .withColumn("differ", F.min("phrase").over(group) != F.max("phrase").over(group))
    found = stored(found.filter("later or differ").select("trigger", "place", "text_key", "start", "count", "later"), "phrases")
    whole = found.filter("later").select("place", "text_key", "start", "count", F.lit(None).cast("long").alias("some"), F.lit(None).cast("long").alias("more"))
    differ = found.filter("not later")

    @F.pandas_udf("long")
    def occurrence_key(trigger, place, start):
        import pandas as pd
        return pd.Series(occurrence(trigger.to_numpy().view(np.uint64), place.to_numpy(), start.to_numpy()).view(np.int64))

    edges = spark.sparkContext.broadcast(mark_table(differ.select(occurrence_key("trigger", "place", "start").alias("key"))))

    def edge_stretches(p, place, key, begin):
        keep = np.flatnonzero(marked(edges.value, occurrence(p.trigger, place[p.text], p.start - begin[p.text])))
        count, text = p.count[keep], p.text[keep]
        at = np.repeat(p.start[keep], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hashes = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(count)]).astype(np.int32), pa.array(p.stretches(at).view(np.int64)))
        return {"trigger": p.trigger[keep].view(np.int64), "place": place[text], "text_key": key[text],
                "start": p.start[keep] - begin[text], "stretches": hashes}

    # Dealt by trigger once; what follows groups by trigger and more, so it needs no further shuffle.
    suffixes = parse(docs, edge_stretches, "trigger long, place long, text_key long, start long, stretches array<long>") \
        .repartition("trigger").select("trigger", "place", "text_key", "start", F.posexplode("stretches").alias("i", "stretch"))
    ranked = Window.partitionBy("trigger", "stretch").orderBy("place", F.col("start") + F.col("i"))
    later = suffixes.withColumn("r", F.rank().over(ranked)).filter(F.col("r") > 1)
    bit = lambda shift: F.expr(f"shiftleft(1L, i - {shift})")
    partly = later.groupBy("trigger", "place", "text_key", "start").agg(
        F.bit_or(F.when(F.col("i") < 60, bit(0)).otherwise(F.lit(0).cast("long"))).alias("some"),
        F.bit_or(F.when(F.col("i") >= 60, bit(60)).otherwise(F.lit(0).cast("long"))).alias("more"))
    return whole.unionByName(partly.select("place", "text_key", "start", F.lit(0).cast("long").alias("count"), "some", "more"))


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each text's repeated stretches."""
    for part, data, ends in blocks(batches):
        found, begin = part.column("found"), np.concatenate([[0], ends[:-1]])
        start, count, some, more = (found.flatten().field(n).fill_null(0).to_numpy(zero_copy_only=False) for n in ("start", "count", "some", "more"))
        start = start + np.repeat(begin, found.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        edge = np.zeros(len(data) + 1, np.int64)
        np.add.at(edge, start[count > 0], 1)
        np.add.at(edge, (start + count + LENGTH - 1)[count > 0], -1)
        for bits, base in ((some, 0), (more, 60)):
            row, i = np.nonzero((bits[:, None] >> np.arange(60)) & 1)
            np.add.at(edge, start[row] + i + base, 1)
            np.add.at(edge, start[row] + i + base + LENGTH, -1)
        gone = np.cumsum(edge[:-1]) > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        opens[begin[begin < ends]] = gone[begin[begin < ends]]  # no run crosses texts
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0) for x in (gone, opens))
        kept, stop = data[~gone].tobytes(), np.cumsum(np.diff(ends, prepend=0) - removed)
        yield pa.RecordBatch.from_pydict({
            "doc_id": part.column("doc_id"), "n_bytes": part.column("size"), "n_removed": removed, "n_spans": spans,
            "kept": pa.array([kept[a:b] for a, b in zip([0, *stop], stop)], pa.binary())})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that stay."""
    text: Column = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("place"), F.shiftrightunsigned(text_hash(F.col("text")), 32).alias("text_key"),
                       text.alias("text"), F.octet_length(text).cast("long").alias("size"))
    found = find_repeats(rows.drop("doc_id")).groupBy("place", "text_key").agg(
        F.collect_list(F.struct("start", "count", "some", "more")).alias("found"))
    return rows.join(found, ["place", "text_key"], "left").select("doc_id", "text", "size", "found").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
