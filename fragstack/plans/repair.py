"""Mend type-2 histories: one version per key and start, intervals that end where the next begins, one open end."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragstack.plans.history import HISTORY_KEYS


def mended(history: DataFrame, keys: list[str]) -> DataFrame:
    """``history`` with ``_valid_to``, the end that each version should have, and ``_aside``, versions that should go.

    Of a key's versions that start together, the one created last stays, then the one with the greatest id. A
    version ends at the latest where the next one starts. A key that had an open version keeps its last one
    open. Rows with a NULL in the key stay as they are."""
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    together = Window.partitionBy(*keys, "valid_from").orderBy(F.desc("created_at"), F.desc("scd_id"))
    rows = history.withColumn("_aside", known & (F.row_number().over(together) > 1))
    # Versions that go stand before the one that stays, so they never count as its successor.
    in_turn = Window.partitionBy(*keys).orderBy("valid_from", F.desc("_aside"))
    following = F.lead("valid_from").over(in_turn)
    was_open = F.max(F.col("valid_to").isNull()).over(Window.partitionBy(*keys))
    end = F.when(following.isNotNull(), F.least("valid_to", following)).when(~was_open, F.col("valid_to"))
    return rows.withColumn("_valid_to", F.when(known, F.when(~F.col("_aside"), end)).otherwise(F.col("valid_to")))


def write_repaired(histories: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each mended history to ``out_dir/<name>`` and what was set aside to ``out_dir/set_aside/<name>``.

    Returns one row per version that was set aside or got another end."""
    changes = []
    for name, history in histories.items():
        spark, path = history.sparkSession, f"{out_dir}/checked/{name}"
        checked = mended(history, HISTORY_KEYS[name])
        checked.write.parquet(path)
        checked = spark.read.schema(checked.schema).parquet(path)
        end = F.col("_valid_to").alias("valid_to")
        checked.filter("not _aside").select(*[end if c == "valid_to" else c for c in history.columns]).write.parquet(f"{out_dir}/{name}")
        checked.filter("_aside").select(*history.columns).write.parquet(f"{out_dir}/set_aside/{name}")
        changes.append(checked.filter(F.col("_aside") | ~F.col("valid_to").eqNullSafe(F.col("_valid_to"))).select(
            F.lit(name).alias("table_name"), "scd_id", F.col("valid_to").alias("old_valid_to"),
            F.col("_valid_to").alias("new_valid_to"), F.col("_aside").alias("set_aside")))
    return reduce(DataFrame.unionByName, changes)
