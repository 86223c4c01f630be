"""Who the opponents in the event log are, and how players fare against each category of opponent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fragstack.functions.ratios import safe_ratio
from fragstack.plans.events import DEATH, KILL, opponent_name
from fragstack.plans.players import player_skill_tiers
from fragstack.sources.tables import current_versions, small_side


def name_bearers(ranking_history: DataFrame) -> DataFrame:
    """Players and every name they have had, without dots, as the event log has them."""
    name = F.replace("player_name", F.lit("."), F.lit(""))
    return ranking_history.select("player_id", name.alias("opponent_name")).dropna().distinct()


def resolve_names(pairs: DataFrame, ranking_history: DataFrame, opponent_history: DataFrame) -> DataFrame:
    """``candidates`` and ``opponent_id`` for each player and ``opponent_name`` the player met.

    The bearers of a name are summed up before the join, so a name that many players have costs no more
    than another. Of several bearers, the only one in the player's opponent history is meant."""
    bearers = name_bearers(ranking_history)
    of_name = bearers.groupBy("opponent_name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("player_id").alias("_low"), F.max("player_id").alias("_high"))
    met = opponent_history.filter("player_id != killed_player_id").select(
        F.col("player_id").alias("_player"), F.col("killed_player_id").alias("player_id")).distinct()
    known = met.join(bearers, "player_id").groupBy(F.col("_player").alias("player_id"), "opponent_name").agg(
        F.count(F.lit(1)).alias("_known"), F.min("player_id").alias("_known_id"))
    joined = (pairs.join(of_name, "opponent_name", "left")
              .join(bearers.withColumn("_own", F.lit(1)), ["player_id", "opponent_name"], "left")
              .join(known, ["player_id", "opponent_name"], "left"))
    candidates = F.coalesce(F.col("_n") - F.coalesce("_own", F.lit(0)), F.lit(0))
    other = F.when(F.col("_low") == F.col("player_id"), F.col("_high")).otherwise(F.col("_low"))
    return joined.select("player_id", "opponent_name", candidates.alias("candidates"),
                         F.when(candidates == 1, other).when((candidates > 1) & (F.col("_known") == 1), F.col("_known_id")).alias("opponent_id"))


def resolve_log_opponents(event_log: DataFrame, ranking_history: DataFrame, opponent_history: DataFrame) -> DataFrame:
    """Every kill and death of the event log with the opponent's name, how many players it fits, and the id if it is clear."""
    fights = event_log.filter(F.col("event_type_id").isin(KILL, DEATH)).select(
        "player_id", "event_timestamp", "event_index", "created_at", "event_type_id",
        opponent_name(F.col("event_type_id"), F.col("description")).alias("opponent_name"))
    pairs = fights.select("player_id", "opponent_name").dropna().distinct()
    resolved = resolve_names(pairs, ranking_history, opponent_history)
    return fights.join(small_side(resolved), ["player_id", "opponent_name"], "left").select(
        "player_id", "event_timestamp", "event_index", "created_at", "event_type_id", "opponent_name",
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), "opponent_id")


def results_by_opponent_category(opponent_history: DataFrame, ranking_history: DataFrame, weapon_history: DataFrame,
                                 weapon_names: DataFrame) -> DataFrame:
    """Each player's results against opponents of every play style and skill tier (NULL: without either), and how
    far the kill-death ratio lies from the player's ratio against everyone."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("kills", "deaths", "headshots")]
    pairs = current_versions(opponent_history).groupBy("player_id", "killed_player_id").agg(*sums)
    category = F.min_by(F.struct("play_style", "player_bucket"), "position")
    tiers = player_skill_tiers(ranking_history, weapon_history, weapon_names).groupBy(
        F.col("player_id").alias("killed_player_id")).agg(category.alias("c"))
    groups = pairs.join(small_side(tiers), "killed_player_id", "left").groupBy("player_id", "c.play_style", "c.player_bucket").agg(
        F.count("killed_player_id").alias("opponents"), *sums)
    # A player has a few groups, so the sum over everyone comes from them.
    everyone = groups.groupBy("player_id").agg(safe_ratio(F.sum("kills"), F.sum("deaths")).alias("_k"))
    kdr = safe_ratio("kills", "deaths")
    return groups.join(everyone, "player_id").select(
        "player_id", "play_style", "player_bucket", "opponents", "kills", "deaths", "headshots", kdr.alias("kdr"),
        safe_ratio("headshots", "kills").alias("hs_pct"), F.try_divide(kdr - F.col("_k"), F.col("_k")).alias("kdr_difference"))
