"""Words, keys and shared storage used by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fragstack.session import new_work_dir

#: A word: a run of ASCII digits, lower-case ASCII letters and characters beyond ASCII.
#: Java takes several times as long to match the same characters by a negated class.
WORD = r"[0-9a-z\x80-\x{10FFFF}]+"
BLANKS = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """Words of a text in order; null has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def text_hash(text: Column) -> Column:
    """Tells rows of one id with different texts apart; rows equal in both get equal results."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Join condition on ``columns`` under which null equals null."""
    condition = F.lit(True)
    for name in columns:
        condition &= left[name].eqNullSafe(right[name])
    return condition


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, which ends its lineage."""
    path = new_work_dir(spark := df.sparkSession, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when a count shows at most ``max_rows`` rows; else leave the join to the planner."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def empty_like(spark: SparkSession, df: DataFrame) -> DataFrame:
    return spark.createDataFrame([], df.schema)
