"""Streaming jobs over the event log: daily combat totals and activity sessions.

The event log is read as a file stream. Each micro-batch is merged into a
result table that is written as a new version per batch id
(``<out>/batch=<id>``), reading the latest version before it. Re-running a
batch after a failure reads the same earlier version and rewrites the same
output, so a restart from the checkpoint never counts a row twice. No row is
ever dropped as late: late rows simply update their day or merge sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fragstack.functions import text as T
from fragstack.functions.time import wall_micros, wall_time

KILL, DEATH = 5, 2


def event_stream(spark: SparkSession, folder: str, name: str = "event_log",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The table ``<folder>/<name>.parquet`` (a single file or a folder of part files) as a stream."""
    table = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, table):
        return reader.option("recursiveFileLookup", "true").parquet(table)
    # A single file: watch its folder for that file name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def _versions(spark: SparkSession, out: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path, fs = _fs_path(spark, out)
    if not fs.exists(path):
        return []
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def latest_version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version of a streamed result, optionally older than batch ``before``."""
    ids = [i for i in _versions(spark, out) if before is None or i < before]
    return spark.read.parquet(f"{out}/batch={ids[-1]}") if ids else None


def _run(stream: DataFrame, merge, out: str, checkpoint: str, output_mode: str = "append") -> None:
    spark = stream.sparkSession

    def each(batch: DataFrame, batch_id: int) -> None:
        prev = latest_version(spark, out, before=batch_id)
        merge(prev, batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    query = (stream.writeStream.outputMode(output_mode).foreachBatch(each)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------- daily totals

def combat_counts(events: DataFrame) -> list:
    t = F.col("event_type_id")
    hs = F.coalesce(T.tok(F.col("description"), -3) == "headshot", F.lit(False))
    return [
        F.count("*").alias("events"),
        F.sum(F.when(t == KILL, 1).otherwise(0)).cast("bigint").alias("kills"),
        F.sum(F.when(t == DEATH, 1).otherwise(0)).cast("bigint").alias("deaths"),
        F.sum(F.when((t == KILL) & hs, 1).otherwise(0)).cast("bigint").alias("headshot_kills"),
    ]


def daily_totals_update(stream: DataFrame) -> DataFrame:
    """Running totals per player and event day, kept in the streaming state store."""
    return stream.groupBy("player_id", F.to_date("event_timestamp").alias("day")).agg(*combat_counts(stream))


def _replace_by_key(keys: list[str]):
    def merge(prev: DataFrame | None, updated: DataFrame) -> DataFrame:
        if prev is None:
            return updated
        return prev.join(updated.select(*keys), keys, "left_anti").unionByName(updated)
    return merge


def run_daily_combat_totals(spark: SparkSession, folder: str, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available event-log files and return the totals per player and day."""
    stream = event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    _run(daily_totals_update(stream), _replace_by_key(["player_id", "day"]), out, checkpoint, "update")
    result = latest_version(spark, out)
    if result is None:  # nothing has arrived yet
        result = daily_totals_update(spark.read.parquet(f"{folder}/event_log.parquet").limit(0))
    return result.select("player_id", "day", "events", "kills", "deaths", "headshot_kills")


# ---------------------------------------------------------------- gap sessions

def gap_intervals(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions of a set of events as intervals (player, first, last event time) with counts.

    Events are first cut per player and day (small windows), then the day
    pieces are merged by :func:`merge_intervals`."""
    gap_us = gap_seconds * 1_000_000
    ts = wall_micros("event_timestamp")
    w = Window.partitionBy("player_id", "_day").orderBy("_ts")
    t = F.col("event_type_id")
    pieces = (events.select("player_id", "event_type_id", ts.alias("_ts"),
                            F.to_date("event_timestamp").alias("_day"))
              .withColumn("_new", F.coalesce(F.col("_ts") - F.lag("_ts").over(w) > gap_us, F.lit(True)))
              .withColumn("_piece", F.sum(F.col("_new").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("player_id", "_day", "_piece").agg(
                  F.min("_ts").alias("first_us"), F.max("_ts").alias("last_us"),
                  F.count("*").alias("events"),
                  F.sum(F.when(t == KILL, 1).otherwise(0)).cast("bigint").alias("kills"),
                  F.sum(F.when(t == DEATH, 1).otherwise(0)).cast("bigint").alias("deaths")))
    return merge_intervals(pieces.drop("_day", "_piece"), gap_seconds)


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge interval summaries of one player whose events lie within ``gap_seconds`` of each other.

    Two summaries belong together when, in start order, one starts at most the
    gap after the latest end so far. Merging is exact for any split of the
    events, which is what makes the streamed result independent of arrival
    order. The window runs over summaries, not events."""
    gap_us = gap_seconds * 1_000_000
    w = Window.partitionBy("player_id").orderBy("first_us", "last_us")
    reach = F.max("last_us").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (intervals.withColumn("_new", F.coalesce(F.col("first_us") > reach + gap_us, F.lit(True)))
            .withColumn("_g", F.sum(F.col("_new").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("player_id", "_g").agg(
                F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
                F.sum("events").cast("bigint").alias("events"), F.sum("kills").cast("bigint").alias("kills"),
                F.sum("deaths").cast("bigint").alias("deaths"))
            .drop("_g"))


def _merge_sessions(gap_seconds: int):
    def merge(prev: DataFrame | None, batch: DataFrame) -> DataFrame:
        new = gap_intervals(batch, gap_seconds)
        if prev is None:
            return new
        touched = new.select("player_id").distinct()
        untouched = prev.join(touched, "player_id", "left_anti")
        redo = prev.join(touched, "player_id", "left_semi").unionByName(new)
        return untouched.unionByName(merge_intervals(redo, gap_seconds))
    return merge


def sessions_view(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Intervals as reported sessions: start, last event plus the gap, and counts."""
    return intervals.select(
        "player_id",
        wall_time("first_us").alias("session_start"),
        wall_time(F.col("last_us") + gap_seconds * 1_000_000).alias("session_end"),
        "events", "kills", "deaths")


def run_gap_sessions(spark: SparkSession, folder: str, out: str, checkpoint: str, gap_seconds: int = 1800,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available event-log files and return the activity sessions per player."""
    stream = event_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    _run(stream, _merge_sessions(gap_seconds), out, checkpoint, "append")
    result = latest_version(spark, out)
    if result is None:  # nothing has arrived yet
        result = gap_intervals(spark.read.parquet(f"{folder}/event_log.parquet").limit(0), gap_seconds)
    return sessions_view(result, gap_seconds)
