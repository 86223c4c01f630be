"""Cut a table into shards of bounded size by extendible hashing.

Each row hashes to 64 bits. The directory starts with one bucket; only a bucket above
the byte limit splits on its next bit, until every bucket fits. Sizes come from one
aggregation over the leading bits; the directory never passes through one task, and a
row finds its shard with one join on those bits.

A row larger than the limit gets a shard of its own. Rows that are equal in id and text
share all bits: if such a group alone is above the limit, it is summed up to one row and
a count, and its copies are dealt to numbered shards that fit. Null texts have no bytes.
An empty table gives no shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fragstack.llm.text import stored, text_hash

SHARD_BYTES = 64 * 1024 * 1024
#: Bits beyond the expected depth in each aggregation; deeper buckets take another one.
SPARE_BITS = 4
BITS = 63


def leading(depth: int) -> Column:
    """The first ``depth`` of a row's 63 hash bits as a number."""
    return F.shiftright("_bits", BITS - depth)


def directory(sized: DataFrame, max_bytes: int) -> list[tuple[int, DataFrame]]:
    """Pairs (depth d, table): the table maps the first d bits, ``_cell``, to ``shard`` (its bits as text),
    ``shard_bytes`` and ``alone`` (all its rows share one hash)."""
    total = sized.agg(F.sum("_bytes")).first()[0] or 0
    top, found, rest = 0, [], sized
    depth = min(BITS, math.ceil(math.log2(max(1, total / max_bytes))) + SPARE_BITS)
    while True:
        cells = stored(rest.groupBy(leading(depth).alias("_cell")).agg(
            F.sum("_bytes").alias("b"), F.min("_bits").alias("lo"), F.max("_bits").alias("hi")), "shard-cells")
        above = cells.withColumn("d", F.explode(F.sequence(F.lit(top), F.lit(depth)))) \
            .withColumn("p", F.expr(f"shiftright(_cell, {depth} - d)"))
        buckets = above.groupBy("d", "p").agg(F.sum("b").alias("shard_bytes"), (F.min("lo") == F.max("hi")).alias("alone"))
        fits = stored(buckets.filter((F.col("shard_bytes") <= max_bytes) | F.col("alone")), "shard-buckets")
        # A bucket is a shard if it fits and the bucket it was split from does not.
        shards = fits.alias("x").join(
            fits.select((F.col("d") + 1).alias("pd"), F.col("p").alias("pp")),
            (F.col("d") == F.col("pd")) & (F.expr("shiftright(p, 1)") == F.col("pp")), "left_anti")
        label = F.when(F.col("d") == 0, F.lit("")).otherwise(F.expr("lpad(bin(p), d, '0')"))
        placed = above.join(shards, ["d", "p"]).select("_cell", label.alias("shard"), "shard_bytes", "alone")
        found.append((depth, placed))
        open_cells = cells.join(placed, "_cell", "left_anti").select("_cell")
        if open_cells.isEmpty():
            return found
        rest = rest.join(open_cells, leading(depth) == F.col("_cell"), "left_semi")
        top, depth = depth + 1, min(BITS, depth + 8)


def shard(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (its hash prefix as text; "" when all rows fit one shard) and ``shard_bytes``."""
    keep = [c for c in docs.columns if c not in ("shard", "shard_bytes")]
    bits = F.shiftrightunsigned(F.xxhash64("doc_id", text_hash(F.col("text"))), 1)
    rows = docs.select(*keep, bits.alias("_bits"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes"))
    levels = directory(rows.select("_bits", "_bytes"), max_bytes)
    out = rows
    for i, (depth, table) in enumerate(levels):
        names = {"_cell": f"_cell{i}", "shard": f"_shard{i}", "shard_bytes": f"_size{i}", "alone": f"_alone{i}"}
        table = table.withColumnsRenamed(names)
        out = out.join(table, leading(depth) == F.col(f"_cell{i}"), "left")
    pick = lambda name: F.coalesce(*[F.col(f"{name}{i}") for i in range(len(levels))])
    out = out.select(*keep, "_bytes", pick("_shard").alias("shard"), pick("_size").alias("shard_bytes"), pick("_alone").alias("_alone"))
    # Only rows that repeat one id and text can still exceed the limit together.
    crowded = F.col("_alone") & (F.col("shard_bytes") > max_bytes) & (F.col("shard_bytes") > F.col("_bytes"))
    tables = [t.filter(F.col("alone") & (F.col("shard_bytes") > max_bytes)) for _, t in levels]
    if all(t.isEmpty() for t in tables):
        return out.drop("_bytes", "_alone")
    per_shard = F.greatest(F.lit(1), F.floor(F.lit(max_bytes) / F.greatest("_bytes", F.lit(1))))
    dealt = (out.filter(crowded).groupBy(*keep, "_bytes", "shard").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / per_shard))))
             .withColumn("_here", F.least(per_shard, F.col("_n") - F.col("_part") * per_shard)))
    dealt = dealt.select(*keep, F.concat_ws("-", "shard", F.col("_part").cast("string")).alias("shard"),
                         (F.col("_here") * F.col("_bytes")).alias("shard_bytes"),
                         F.explode(F.sequence(F.lit(1).cast("long"), F.col("_here"))).alias("_copy")).drop("_copy")
    return out.filter(~crowded).drop("_bytes", "_alone").unionByName(dealt)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write one folder of Parquet files per shard; ``path`` must not exist yet."""
    shard(docs, max_bytes).write.partitionBy("shard").parquet(path)
