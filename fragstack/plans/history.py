"""Reports over the type-2 history tables: current rankings, rank moves, audits, opponents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fragstack.functions.ratios import safe_ratio
from fragstack.operators.positions import positions_within
from fragstack.sources.tables import current_versions, small_side

# Key columns of each history table.
HISTORY_KEYS = {
    "ranking_history": ["player_id"],
    "weapon_history": ["player_id", "weapon_id"],
    "opponent_history": ["player_id", "killed_player_id"],
    "action_history": ["player_id", "action_id"],
}


def current_rankings(ranking_history: DataFrame) -> DataFrame:
    """Open ranking versions with headshot and kill-death ratios."""
    return current_versions(ranking_history).select(
        "scd_id", "player_id", "player_name", "rank", "kills", "deaths", "headshots", "frags_per_minute",
        safe_ratio("headshots", "kills").alias("hs_pct"),
        safe_ratio("kills", "deaths").alias("kdr"),
    )


def rank_changes(ranking_history: DataFrame) -> DataFrame:
    """Every version with the previous version's rank and the move (positive is up).

    A player has one version per rank change, so the per-player window is short."""
    w = Window.partitionBy("player_id").orderBy("valid_from", "scd_id")
    prev = F.lag("rank").over(w)
    return ranking_history.select(
        "scd_id", "player_id", "valid_from", "rank",
        prev.alias("previous_rank"),
        (prev - F.col("rank")).alias("rank_change"),
        F.col("valid_to").isNull().alias("is_open"),
    )


def _key_problems(history: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Open-version count and overlapping version pairs per key, for keys with a problem.

    Overlapping pairs are counted with a sweep over interval ends and starts
    (ends first on equal times, as intervals are half-open), so no pair of
    versions is ever materialised."""
    key_text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    versions = history.select(key_text.alias("key_text"), "valid_from", "valid_to")
    nonempty = versions.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    starts = nonempty.select("key_text", F.col("valid_from").alias("t"), F.lit(1).alias("delta"))
    ends = nonempty.filter(F.col("valid_to").isNotNull()).select(
        "key_text", F.col("valid_to").alias("t"), F.lit(-1).alias("delta"))
    w = Window.partitionBy("key_text").orderBy("t", "delta").rowsBetween(Window.unboundedPreceding, -1)
    sweep = starts.unionByName(ends).withColumn("_active_before", F.coalesce(F.sum("delta").over(w), F.lit(0)))
    overlaps = sweep.filter(F.col("delta") == 1).groupBy("key_text").agg(
        F.sum("_active_before").cast("bigint").alias("overlaps"))
    opens = versions.groupBy("key_text").agg(
        F.sum(F.when(F.col("valid_to").isNull(), 1).otherwise(0)).cast("bigint").alias("open_versions"))
    return (opens.join(overlaps, "key_text", "left")
            .select(F.lit(table).alias("table_name"), "key_text", "open_versions",
                    F.coalesce("overlaps", F.lit(0)).cast("bigint").alias("overlaps"))
            .filter((F.col("open_versions") > 1) | (F.col("overlaps") > 0)))


def history_integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys of the history tables with several open versions or overlapping validity."""
    parts = [_key_problems(df, name, HISTORY_KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def weapon_dimension_conflicts(weapon_names: DataFrame, shown: DataFrame) -> DataFrame:
    """Pairs of a weapon's picture name and displayed name of which one also occurs with another partner.

    ``shown`` holds weapon_name, displayed_name and fetched_at of all runs. Such pairs split one weapon
    over several ids of the dimension, or mix several weapons under one. The windows run over distinct
    pairs, of which there are about as many as weapons."""
    pairs = shown.groupBy("weapon_name", "displayed_name").agg(
        F.countDistinct("fetched_at").alias("runs"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))
    partners = lambda name: F.count("*").over(Window.partitionBy(name))
    pairs = pairs.withColumn("_displayed", partners("weapon_name")).withColumn("_pictures", partners("displayed_name"))
    ids = weapon_names.groupBy("weapon_name").agg(F.min("weapon_id").alias("weapon_id"))
    return pairs.filter("_displayed > 1 or _pictures > 1").join(ids, "weapon_name", "left").select(
        "weapon_name", "displayed_name", "weapon_id", "runs", "first_seen", "last_seen")


def monthly_leaderboards(ranking_history: DataFrame) -> DataFrame:
    """The leaderboard at the end of every month, with the places each player won since the month before.

    A version lists the months it was in force at the end of, so no join with a calendar is needed;
    equal ranks share a place. Places come from range partitions, as a board may hold every player."""
    last = ranking_history.agg(F.trunc(F.max("valid_from"), "month")).first()[0]
    first_month = F.trunc("valid_from", "month")
    closed = F.add_months(F.trunc("valid_to", "month"), -1)
    last_month = F.least(F.coalesce(closed, F.lit(last)), F.lit(last))
    months = F.when(first_month <= last_month, F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    version = F.struct("valid_from", "scd_id", "player_name", "rank")
    boards = ranking_history.select("player_id", version.alias("v"), F.explode(months).alias("month")) \
        .groupBy("month", "player_id").agg(F.max("v").alias("v")).select("month", "player_id", "v.player_name", "v.rank")
    placed = positions_within(boards, ["month"], ["rank", "player_id"])
    placed = placed.withColumn("place", F.min("position").over(Window.partitionBy("month", "rank")))
    before = Window.partitionBy("player_id").orderBy("month")
    previous = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("place").over(before))
    return placed.withColumn("previous_place", previous).select(
        "month", "player_id", "player_name", "rank", "place", "previous_place",
        (F.col("previous_place") - F.col("place")).alias("places_won"))


def opponent_nemesis(opponent_history: DataFrame) -> DataFrame:
    """Per player, the opponent with most deaths against (ties to the smaller id)."""
    pairs = current_versions(opponent_history).groupBy("player_id", "killed_player_id").agg(
        F.sum("deaths").alias("deaths"), F.sum("kills").alias("kills"))
    best = F.max(F.struct(F.col("deaths"), F.negative("killed_player_id").alias("neg_id"), F.col("kills")))
    return pairs.groupBy("player_id").agg(best.alias("_b"), F.count("*").alias("opponents")).select(
        "player_id",
        F.negative("_b.neg_id").alias("nemesis_id"),
        F.col("_b.deaths").cast("bigint").alias("deaths"),
        F.col("_b.kills").cast("bigint").alias("kills"),
        F.col("opponents").cast("bigint"),
    )


def action_totals(action_history: DataFrame, action_kinds: DataFrame) -> DataFrame:
    """Per action id (NULL for unknown actions): total count and distinct players, open versions."""
    totals = current_versions(action_history).groupBy("action_id").agg(
        F.sum("value").cast("bigint").alias("total"),
        F.countDistinct("player_id").alias("players"))
    kinds = action_kinds.select("action_id", "action")
    return totals.join(small_side(kinds), "action_id", "left").select("action_id", "action", "total", "players")


def kill_graph(opponent_history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and weighted edges victim -> killer from open opponent versions."""
    rows = current_versions(opponent_history)
    nodes = rows.select(F.col("player_id").alias("node")).unionByName(
        rows.select(F.col("killed_player_id").alias("node"))).distinct()
    edges = (rows.filter(F.col("kills") > 0)
             .groupBy(F.col("killed_player_id").alias("src"), F.col("player_id").alias("dst"))
             .agg(F.sum("kills").cast("double").alias("weight")))
    return nodes, edges


def rivalry_pairs(opponent_history: DataFrame) -> DataFrame:
    """Pairs of players who are each other's nemesis in open opponent history.

    Each player has one nemesis, so joining the nemesis table with itself on
    (player, nemesis) = (nemesis, player) yields at most one row per player."""
    n = opponent_nemesis(opponent_history)
    a = n.select(F.col("player_id").alias("player_a"), F.col("nemesis_id").alias("player_b"),
                 F.col("deaths").alias("a_deaths_by_b"))
    b = n.select(F.col("player_id").alias("player_b"), F.col("nemesis_id").alias("player_a"),
                 F.col("deaths").alias("b_deaths_by_a"))
    return a.join(b, ["player_a", "player_b"]).filter(F.col("player_a") < F.col("player_b"))
