"""Named warehouse tables stored as Parquet under one folder.

A table ``name`` lives at ``<folder>/<name>.parquet`` (a file or a folder of
part files). Reading through Spark keeps filters and column pruning at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TABLES = (
    "site_pages", "event_log", "daily_sessions", "ranking_history", "weapon_history",
    "opponent_history", "action_history", "weapon_names", "event_kinds", "action_kinds",
)

# Lookups that do not grow with the data; broadcast after a size check.
LOOKUP_LIMIT_ROWS = 100_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan a named table."""
    return spark.read.parquet(table_path(folder, name))


def small_side(df: DataFrame, limit: int = LOOKUP_LIMIT_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``limit`` rows, otherwise leave the join to the planner."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions of a type-2 history table."""
    return history.filter(F.col("valid_to").isNull())


def latest_versions(history: DataFrame, key: str = "player_id") -> DataFrame:
    """One open version per key: the latest by valid_from, then scd_id, should a key have several."""
    order = Window.partitionBy(key).orderBy(F.desc("valid_from"), F.desc("scd_id"))
    return current_versions(history).withColumn("_n", F.row_number().over(order)).filter("_n = 1").drop("_n")
