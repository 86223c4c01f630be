"""Number rows in the order of integer keys by a distributed radix sort.

The keys are sorted digit by digit, the least significant first. Each pass is a stable
counting sort: rows are counted per block and digit, running sums of those counts say where
each block's rows with a digit begin, and a row's place among its like in the block gives its
exact destination. Destinations cut the rows into the blocks of the next pass, so every block
stays one task's share however the keys are spread. Each pass is written to the shared folder.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fragstack.llm.text import stored

DIGIT_BITS = 12
SIGN = -(2**63)
#: monotonically_increasing_id() keeps the partition's number above these bits.
ROW_BITS = 33


def unsigned(key: str) -> Column:
    """A long whose unsigned bits have the order of the signed ``key``."""
    return F.col(key).bitwiseXOR(F.lit(SIGN))


def changing_bits(rows: DataFrame, keys: list[str]) -> list[int]:
    """For each key the bits that are not the same in all rows."""
    found = rows.agg(*[F.bit_or(k).bitwiseXOR(F.bit_and(k)) for k in keys]).first()
    return [(bits or 0) % 2**64 for bits in found]


def radix_sorted(rows: DataFrame, keys: list[str], digit_bits: int = DIGIT_BITS) -> DataFrame:
    """``rows`` with ``position``, from 1 in ascending order of the long columns ``keys`` (never null).

    Rows equal in all keys follow each other in any order. An empty table stays empty."""
    spark = rows.sparkSession
    numbered = rows.select(*rows.columns, F.monotonically_increasing_id().alias("_at"))
    current = stored(numbered.withColumn("_block", F.shiftright("_at", ROW_BITS)), "radix-rows")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block_rows = max(1, math.ceil(current.count() / blocks))
    passes = [(key, shift) for key, bits in reversed(list(zip(keys, changing_bits(current, keys))))
              for shift in range(0, 64, digit_bits) if (bits >> shift) % 2**digit_bits]
    for key, shift in passes or [(keys[-1], 0)]:
        digit = F.shiftrightunsigned(unsigned(key), shift).bitwiseAND(F.lit(2**digit_bits - 1))
        current = stored(counting_pass(current.withColumn("_digit", digit), rows.columns, block_rows), "radix-rows")
    return current.select(*rows.columns, (F.col("_at") + 1).alias("position"))


def counting_pass(rows: DataFrame, keep: list[str], block_rows: int) -> DataFrame:
    """Send every row to its destination by ``_digit``, keeping the present order among equals."""
    counts = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per value of a digit: a few thousand at most.
    smaller = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.groupBy("_digit").agg(F.sum("n").alias("n")).select(
        "_digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("start"))
    offsets = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(F.broadcast(starts), "_digit") \
        .select("_digit", "_block", (F.col("start") + F.col("before")).alias("first"))
    place = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at")) - 1
    sent = rows.withColumn("_place", place).join(offsets, ["_digit", "_block"]).withColumn("_at", F.col("first") + F.col("_place"))
    return sent.select(*keep, "_at", F.floor(F.col("_at") / block_rows).alias("_block"))
