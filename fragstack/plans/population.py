"""How full the server was, hour by hour, from the players' game sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragstack.functions.time import wall_micros, wall_time

HOUR = 3_600_000_000


def stays(sessions: DataFrame) -> DataFrame:
    """``player_id``, ``start`` and ``end`` (microseconds) of unbroken presence: sessions that touch are one stay."""
    times = sessions.select("player_id", wall_micros("session_start").alias("start"), wall_micros("session_end").alias("end"))
    in_turn = Window.partitionBy("player_id").orderBy("start", "end")
    before = F.max("end").over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("start") > before), 1).otherwise(0)
    numbered = times.withColumn("_begins", begins).withColumn("_stay", F.sum("_begins").over(in_turn))
    return numbered.groupBy("player_id", "_stay").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_stay")


def server_population(sessions: DataFrame) -> DataFrame:
    """Per clock hour: distinct players, the most at once and when first, and minutes played; no hour is skipped.

    Both ends of a session count as present. Stays are cut at full hours. Arrivals and departures are summed up
    per moment, and a running sum within the hour gives the number present."""
    hours = F.explode(F.sequence(F.floor(F.col("start") / HOUR), F.floor(F.col("end") / HOUR))).alias("h")
    pieces = stays(sessions).select("player_id", "start", "end", hours).select(
        "player_id", "h", F.greatest("start", F.col("h") * HOUR).alias("from"), "end", F.least("end", (F.col("h") + 1) * HOUR).alias("to"))
    per_hour = pieces.groupBy("h").agg(F.countDistinct("player_id").alias("players"),
                                       (F.sum(F.col("to") - F.col("from")) / 60_000_000).alias("player_minutes"))
    leaves = F.when(F.col("end") < (F.col("h") + 1) * HOUR, F.struct(F.col("end").alias("at"), F.lit(0).alias("come"), F.lit(1).alias("go")))
    arrives = F.struct(F.col("from").alias("at"), F.lit(1).alias("come"), F.lit(0).alias("go"))
    moves = pieces.select("h", F.explode(F.array_compact(F.array(arrives, leaves))).alias("m")).groupBy("h", "m.at").agg(
        F.sum("m.come").alias("come"), F.sum("m.go").alias("go"))
    in_turn = Window.partitionBy("h").orderBy("at")
    # Who leaves at a moment is still there at that moment.
    present = F.sum("come").over(in_turn) - F.coalesce(F.sum("go").over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    peaks = moves.select("h", "at", present.alias("n")).groupBy("h").agg(F.max(F.struct("n", (-F.col("at")).alias("at"))).alias("peak"))
    bounds = F.sequence(F.min("h"), F.max("h"))
    calendar = per_hour.agg(bounds.alias("hours")).select(F.explode("hours").alias("h"))
    return calendar.join(per_hour, "h", "left").join(peaks, "h", "left").select(
        wall_time(F.col("h") * HOUR).alias("hour"), F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("peak.n", F.lit(0)).cast("bigint").alias("peak"), wall_time(-F.col("peak.at")).alias("peak_at"),
        F.coalesce("player_minutes", F.lit(0.0)).alias("player_minutes"))
