"""Loading one fetch run into the warehouse: players, leaderboard, dimension, histories, logs.

Every job takes the table of fetched pages and a run (epoch microseconds of
its ``fetched_at``), builds the run's typed batch from the page extraction and
cleaning jobs, and returns the next state of one warehouse table as a lazy
DataFrame. Writers put each state at a new location, so a job never
overwrites a table it is reading and a stopped run can simply be repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from fragstack.operators.scd2 import conflicting_keys, empty_history, scd2_update, unique_batch
from fragstack.plans import clean as C
from fragstack.plans import extract as X
from fragstack.plans import pages as P
from fragstack.plans.event_log import EVENT_LOG_COLUMNS, append_batch, read_event_log, write_event_log_append
from fragstack.sources.files import overwrite_table, write_json_string_array
from fragstack.session import shared_dir
from fragstack.sources.tables import small_side

FOCUS_PLAYER = X.FOCUS_PLAYER

LEADERBOARD_COLUMNS = [
    "player_id", "player_name", "rank", "experience", "deaths", "kills", "headshots", "frags_per_minute",
    "last_30_days_kills", "last_30_days_deaths", "last_30_days_headshots",
    "ct_side_peaks_for_last_30_days", "t_side_peaks_for_last_30_days", "created_at",
]
DAILY_COLUMNS = ["player_id", "date", "collected_experience", "experience", "kills", "deaths", "headshots",
                 "time_played_in_minutes", "created_at"]


class FocusPlayerFailed(RuntimeError):
    """The focus player's pages of a run could not be read; the run is not loaded."""


# ---------------------------------------------------------------- players of a run

def roster(pages: DataFrame, run_us: int, focus: int = FOCUS_PLAYER) -> DataFrame:
    return X.player_roster(X.top_player_links(pages, run_us), focus)


def profiles_checked(pages: DataFrame, run_us: int) -> DataFrame:
    """Typed profiles of the run with ``clean_ok`` telling whether every value could be read."""
    return C.player_profiles(X.profile_rows(pages, run_us), X.side_counts(pages, run_us), strict=False)


def players_kept(pages: DataFrame, run_us: int, focus: int = FOCUS_PLAYER,
                 profiles: DataFrame | None = None) -> DataFrame:
    """Roster players whose profile reads and whose actions, weapons and first kill-statistics pages were fetched.

    ``profiles`` may pass in :func:`profiles_checked` of the run when it is
    already at hand. Raises :class:`FocusPlayerFailed` when the focus player
    is not among them."""
    players = roster(pages, run_us, focus).select("player_id").distinct()
    checks = X.page_checks(pages, run_us)
    profiles = profiles_checked(pages, run_us) if profiles is None else profiles
    clean = profiles.select("player_id", F.col("clean_ok").alias("profile_clean"))
    ok = [F.coalesce(F.col(c), F.lit(False)) for c in
          ("profile_ok", "actions_ok", "weapons_ok", "opponents_ok", "profile_clean")]
    kept = (players.join(checks, "player_id", "left").join(clean, "player_id", "left")
            .filter(reduce(lambda a, b: a & b, ok)).select("player_id"))
    # One narrow row per player: checkpoint it so the focus check and later joins share one computation.
    shared_dir(pages.sparkSession)
    kept = kept.checkpoint(eager=True)
    if kept.filter(F.col("player_id") == focus).isEmpty():
        raise FocusPlayerFailed(f"focus player {focus} failed in run {run_us}")
    return kept


def current_leaderboard(pages: DataFrame, run_us: int, focus: int = FOCUS_PLAYER) -> DataFrame:
    """The leaderboard of a run: kept players with their cleaned profile values, by rank."""
    shared_dir(pages.sparkSession)
    profiles = profiles_checked(pages, run_us).checkpoint(eager=True)  # one narrow row per profile page
    return leaderboard_of(profiles, players_kept(pages, run_us, focus, profiles), run_us)


def leaderboard_of(profiles: DataFrame, kept: DataFrame, run_us: int) -> DataFrame:
    """Leaderboard rows from a run's checked profiles and its kept players."""
    prof = profiles.filter(F.col("clean_ok"))
    return prof.join(kept, "player_id", "left_semi").select(
        "player_id", "player_name", "rank", "experience", "deaths", "kills", "headshots", "frags_per_minute",
        "last_30_days_kills", "last_30_days_deaths", "last_30_days_headshots",
        F.col("CT_side_peaks").alias("ct_side_peaks_for_last_30_days"),
        F.col("T_side_peaks").alias("t_side_peaks_for_last_30_days"),
        P.run_local_time(run_us).alias("created_at"),
    ).orderBy("rank", "player_id")


def load_current_leaderboard(pages: DataFrame, run_us: int, path: str, focus: int = FOCUS_PLAYER) -> int | None:
    """Replace the leaderboard table at ``path``; an empty run keeps the stored table. Returns the row count."""
    return overwrite_table(current_leaderboard(pages, run_us, focus), path, skip_empty=True)


def export_top_player_links(pages: DataFrame, run_us: int, path: str, base_url: str = X.DEFAULT_BASE_URL,
                            page_numbers=(1, 2)) -> None:
    """Write the run's ranked profile links as one indented JSON array of strings."""
    write_json_string_array(X.top_player_links(pages, run_us, base_url, page_numbers), path)


# ---------------------------------------------------------------- dimension

def refresh_weapon_dimension(weapon_names: DataFrame, pages: DataFrame, run_us: int) -> DataFrame:
    """Stored weapon ids unchanged; names new in the run get ids above the maximum, in name order.

    The new names are the few weapons not seen before, so numbering them in
    one ordered window is cheap."""
    return extend_weapon_dimension(weapon_names, X.weapon_rows(pages, run_us))


def extend_weapon_dimension(weapon_names: DataFrame, weapon_rows: DataFrame) -> DataFrame:
    """The dimension plus ids above the maximum for names of ``weapon_rows`` not in it, in name order."""
    names = weapon_rows.select("weapon_name").filter(F.col("weapon_name").isNotNull()).distinct()
    new = names.join(weapon_names.select("weapon_name"), "weapon_name", "left_anti")
    top = weapon_names.agg(F.coalesce(F.max("weapon_id"), F.lit(0)).alias("m")).first()["m"]
    numbered = new.select(
        (F.lit(int(top)) + F.row_number().over(Window.orderBy("weapon_name"))).cast("bigint").alias("weapon_id"),
        "weapon_name")
    return weapon_names.select("weapon_id", "weapon_name").unionByName(numbered)


# ---------------------------------------------------------------- histories

def _run_ts(run_us: int):
    return P.run_local_time(run_us)


def _materialised(batch: DataFrame) -> DataFrame:
    """A run's batch written once to the shared checkpoint folder.

    The merge reads a batch several times (emptiness, its keys, the join); a
    run's batch is small, so storing it once is cheaper than parsing its pages
    again for each read."""
    shared_dir(batch.sparkSession)
    return batch.checkpoint(eager=True)


def ranking_update(ranking_history: DataFrame, leaderboard: DataFrame, run_us: int) -> DataFrame:
    """Next ranking history from a run's leaderboard: a new version only when the rank changes."""
    leaderboard = _materialised(leaderboard)
    if leaderboard.isEmpty():
        return ranking_history
    return scd2_update(ranking_history, leaderboard, ["player_id"], ["rank"], _run_ts(run_us))


def ranking_snapshot(ranking_history: DataFrame, pages: DataFrame, run_us: int,
                     focus: int = FOCUS_PLAYER) -> DataFrame:
    return ranking_update(ranking_history, current_leaderboard(pages, run_us, focus), run_us)


def weapon_counts_kept(pages: DataFrame, run_us: int, kept: DataFrame) -> DataFrame:
    """Typed weapon rows of the run's kept players (weapon names, frags, headshots)."""
    return C.weapon_counts(X.weapon_rows(pages, run_us)).join(kept, "player_id", "left_semi")


def weapon_update(weapon_history: DataFrame, dimension: DataFrame, weapons: DataFrame, run_us: int) -> DataFrame:
    """Next weapon history keyed by (player, weapon), checking kills and headshots.

    ``dimension`` is the refreshed weapon dimension; rows without a known
    weapon are not versioned."""
    keys = ["player_id", "weapon_id"]
    batch = weapons.join(dimension, "weapon_name", "left").select(
        "player_id", "weapon_id", F.col("frags").alias("kills"), "headshots",
        _run_ts(run_us).alias("created_at")).filter(F.col("weapon_id").isNotNull())
    batch = _materialised(unique_batch(batch, keys, "weapon batch"))
    if batch.isEmpty():
        return weapon_history
    return scd2_update(weapon_history, batch, keys, ["kills", "headshots"], _run_ts(run_us))


def weapon_snapshot(weapon_history: DataFrame, weapon_names: DataFrame, pages: DataFrame, run_us: int,
                    focus: int = FOCUS_PLAYER) -> DataFrame:
    weapons = weapon_counts_kept(pages, run_us, players_kept(pages, run_us, focus))
    return weapon_update(weapon_history, refresh_weapon_dimension(weapon_names, pages, run_us), weapons, run_us)


def action_batch(action_kinds: DataFrame, pages: DataFrame, run_us: int, focus: int = FOCUS_PLAYER,
                 kept: DataFrame | None = None) -> DataFrame:
    kept = players_kept(pages, run_us, focus) if kept is None else kept
    rows = C.encode_actions(C.action_counts(X.action_rows(pages, run_us)), action_kinds)
    return rows.join(kept, "player_id", "left_semi").select(
        "player_id", "action_id", "value", _run_ts(run_us).alias("created_at"))


def action_update(action_history: DataFrame, batch: DataFrame, run_us: int) -> DataFrame:
    """Next action history keyed by (player, action); unknown actions are set aside."""
    keys = ["player_id", "action_id"]
    batch = _materialised(unique_batch(batch.filter(F.col("action_id").isNotNull()), keys, "action batch"))
    if batch.isEmpty():
        return action_history
    return scd2_update(action_history, batch, keys, ["value"], _run_ts(run_us))


def action_snapshot(action_history: DataFrame, action_kinds: DataFrame, pages: DataFrame, run_us: int,
                    focus: int = FOCUS_PLAYER) -> DataFrame:
    return action_update(action_history, action_batch(action_kinds, pages, run_us, focus), run_us)


def opponent_batch(pages: DataFrame, run_us: int, focus: int = FOCUS_PLAYER,
                   kept: DataFrame | None = None) -> DataFrame:
    kept = players_kept(pages, run_us, focus) if kept is None else kept
    rows = C.opponent_counts(X.opponent_rows(pages, run_us)).join(kept, "player_id", "left_semi")
    return rows.withColumn("created_at", _run_ts(run_us))


def opponent_update(opponent_history: DataFrame, batch: DataFrame, run_us: int,
                    conflicts: str = "fail") -> DataFrame:
    """Next opponent history keyed by (player, opponent).

    Rows without an opponent's id are set aside. Keys stored with two open versions are left alone. A kill-statistics list
    can name one opponent twice with different counts. Such a key fails the job,
    which names it; with ``conflicts="set_aside"`` its stored versions stay and
    :func:`opponent_conflicts` lists it."""
    keys = ["player_id", "killed_player_id"]
    batch = batch.filter(F.col("killed_player_id").isNotNull())
    batch = _materialised(unique_batch(batch, keys, "opponent batch", conflicts))
    if batch.isEmpty():
        return opponent_history
    return scd2_update(opponent_history, batch, keys, ["kills", "deaths", "headshots"], _run_ts(run_us),
                       skip_keys_with_open_duplicates=True)


def opponent_snapshot(opponent_history: DataFrame, pages: DataFrame, run_us: int,
                      focus: int = FOCUS_PLAYER, conflicts: str = "fail") -> DataFrame:
    return opponent_update(opponent_history, opponent_batch(pages, run_us, focus), run_us, conflicts)


def opponent_conflicts(pages: DataFrame, run_us: int, focus: int = FOCUS_PLAYER) -> DataFrame:
    """(player, opponent) keys of a run given with different counts, which the snapshot sets aside."""
    return conflicting_keys(opponent_batch(pages, run_us, focus), ["player_id", "killed_player_id"])


def rejected_opponents(batch: DataFrame) -> DataFrame:
    """Rows of an opponent batch that :func:`opponent_update` sets aside: without an id, or in conflict."""
    keys = ["player_id", "killed_player_id"]
    return batch.join(conflicting_keys(batch, keys), keys, "left_semi").unionByName(
        batch.filter(F.col("killed_player_id").isNull()))


def write_opponent_snapshot(opponent_history: DataFrame, pages: DataFrame, run_us: int, out_dir: str,
                            focus: int = FOCUS_PLAYER) -> DataFrame:
    """Write the next history to ``out_dir/state`` and the rows set aside to ``out_dir/rejected``, both new
    folders; returns the history as written."""
    batch = _materialised(opponent_batch(pages, run_us, focus))
    rejected_opponents(batch).write.parquet(f"{out_dir}/rejected")
    nxt = opponent_update(opponent_history, batch, run_us, "set_aside")
    nxt.write.parquet(f"{out_dir}/state")
    return pages.sparkSession.read.schema(nxt.schema).parquet(f"{out_dir}/state")


# ---------------------------------------------------------------- event log and daily sessions

def event_batch(event_kinds: DataFrame, pages: DataFrame, run_us: int) -> DataFrame:
    """Cleaned event rows of the run with type ids and the load stamp."""
    return typed_events(X.event_rows(pages, run_us), event_kinds, run_us)


def typed_events(rows: DataFrame, event_kinds: DataFrame, run_us: int) -> DataFrame:
    """Event-log rows from a run's raw event rows."""
    kinds = event_kinds.select("event", "event_type_id")
    return C.events(rows).join(small_side(kinds), "event", "left").select(
        _run_ts(run_us).alias("created_at"), "player_id", "event_timestamp", "event_index",
        "event_type_id", "description")


def events_of_all_runs(pages: DataFrame, event_kinds: DataFrame) -> DataFrame:
    """Event-log columns, without the load stamp, of every run's event histories, with ``fetched_at``."""
    kinds = event_kinds.select("event", "event_type_id")
    return C.events(X.event_rows_by_run(pages), "fetched_at").join(small_side(kinds), "event", "left").select(
        "fetched_at", "player_id", "event_timestamp", "event_index", "event_type_id", "description")


def append_event_log(event_log: DataFrame, event_kinds: DataFrame, pages: DataFrame, run_us: int) -> DataFrame:
    """The run's rows that a per-player high-water append adds to the event log."""
    return append_batch(event_log, event_batch(event_kinds, pages, run_us), _run_ts(run_us))


def append_run_to_event_log(spark: SparkSession, event_log_path: str, event_kinds: DataFrame,
                            pages: DataFrame, run_us: int) -> int:
    """Append a run's new events to the date-partitioned event log at ``event_log_path``.

    Rows are chosen against the marks of the other loads and the rows this run
    already stored: repeating a run completes it after a stop midway and
    appends nothing twice. Returns the number of rows appended."""
    from pyspark.sql import Observation

    stored = read_event_log(spark, event_log_path) if _exists(spark, event_log_path) else \
        spark.createDataFrame([], EVENT_LOG_SCHEMA)
    rows = append_event_log(stored, event_kinds, pages, run_us)
    obs = Observation("appended")
    write_event_log_append(rows.observe(obs, F.count(F.lit(1)).alias("rows")), event_log_path)
    return int(obs.get["rows"])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def session_batch(pages: DataFrame, run_us: int) -> DataFrame:
    return typed_sessions(X.session_rows(pages, run_us), run_us)


def typed_sessions(rows: DataFrame, run_us: int) -> DataFrame:
    """Daily-session rows from a run's raw session rows."""
    return C.daily_sessions(rows).select(
        "player_id", "date", F.col("experience_change").alias("collected_experience"), "experience",
        "kills", "deaths", "headshots", "time_played_in_minutes", _run_ts(run_us).alias("created_at"))


def latest_dates(daily_sessions: DataFrame) -> DataFrame:
    """Each player's latest stored date."""
    return daily_sessions.groupBy("player_id").agg(F.max("date").alias("last_date"))


def sessions_taken(batch: DataFrame, latest: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Rows of ``batch`` dated from ``lookback_days`` before the player's ``last_date`` on; all rows of a new player.

    A batch that holds a player and date twice fails."""
    count = F.count("*").over(Window.partitionBy("player_id", "date"))
    checked = batch.withColumn("_n", count).withColumn(
        "_check", F.when(F.col("_n") > 1, F.raise_error(F.concat(
            F.lit("daily session batch holds a player and date twice: "),
            F.col("player_id").cast("string"), F.lit(" "), F.col("date").cast("string")))))
    return (checked.filter(F.col("_check").isNull()).join(latest, "player_id", "left")
            .filter(F.col("last_date").isNull() | (F.col("date") >= F.date_sub("last_date", lookback_days)))
            .select(*DAILY_COLUMNS))


def replace_sessions(daily_sessions: DataFrame, taken: DataFrame) -> DataFrame:
    """Stored rows with those of ``taken`` in place of the same player and date."""
    keys = ["player_id", "date"]
    return daily_sessions.select(*DAILY_COLUMNS).join(taken.select(*keys), keys, "left_anti").unionByName(taken)


def upsert_sessions(daily_sessions: DataFrame, batch: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Merge a batch into daily sessions: per player, rows from ``lookback_days`` before the
    stored latest date on replace or insert by date; older batch rows are ignored."""
    return replace_sessions(daily_sessions, sessions_taken(batch, latest_dates(daily_sessions), lookback_days))


def upsert_daily_sessions(daily_sessions: DataFrame, pages: DataFrame, run_us: int) -> DataFrame:
    return upsert_sessions(daily_sessions, session_batch(pages, run_us))


# ---------------------------------------------------------------- raw tables and full replay

def extract_raw_tables(pages: DataFrame, run_us: int, focus: int = FOCUS_PLAYER) -> dict[str, DataFrame]:
    """The six raw text tables of one run, each stamped with the run instant."""
    stamp = P.run_instant(run_us).alias("timestamp")
    profiles = X.profile_rows(pages, run_us).join(X.side_counts(pages, run_us), "player_id", "left")
    return {
        "players": profiles.select("*", stamp),
        "actions": X.action_rows(pages, run_us).select("*", stamp),
        "weapons": X.weapon_rows(pages, run_us).select("*", stamp),
        "opponents": X.opponent_rows(pages, run_us).select("*", stamp),
        "sessions": X.session_rows(pages, run_us).select("*", stamp),
        "events": X.event_rows(pages, run_us).select("*", stamp),
    }


def write_raw_tables(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write each raw table as headed UTF-8 CSV under ``out_dir/<name>``; multi-line fields are quoted."""
    from fragstack.sources.files import write_csv
    for name, df in tables.items():
        write_csv(df, f"{out_dir}/{name}")


def raw_tables_as_one(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row of the raw tables in one long table; ``fields`` holds a row's texts as JSON."""
    parts = [df.select(F.lit(name).alias("table_name"), "player_id",
                       F.to_json(F.struct(*[c for c in df.columns if c != "player_id"])).alias("fields"))
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


RANKING_TRACKED = StructType([
    StructField("player_id", LongType()), StructField("player_name", StringType()),
    StructField("rank", LongType()), StructField("experience", LongType()),
    StructField("deaths", LongType()), StructField("kills", LongType()), StructField("headshots", LongType()),
    StructField("frags_per_minute", DoubleType()),
    StructField("last_30_days_kills", LongType()), StructField("last_30_days_deaths", LongType()),
    StructField("last_30_days_headshots", LongType()),
    StructField("ct_side_peaks_for_last_30_days", LongType()),
    StructField("t_side_peaks_for_last_30_days", LongType()),
    StructField("created_at", TimestampNTZType()),
])
WEAPON_TRACKED = StructType([StructField(c, LongType()) for c in ("player_id", "weapon_id", "kills", "headshots")]
                            + [StructField("created_at", TimestampNTZType())])
ACTION_TRACKED = StructType([StructField(c, LongType()) for c in ("player_id", "action_id", "value")]
                            + [StructField("created_at", TimestampNTZType())])
OPPONENT_TRACKED = StructType([StructField(c, LongType()) for c in
                               ("player_id", "killed_player_id", "kills", "deaths", "headshots")]
                              + [StructField("created_at", TimestampNTZType())])
EVENT_LOG_SCHEMA = StructType([
    StructField("created_at", TimestampNTZType()), StructField("player_id", LongType()),
    StructField("event_timestamp", TimestampNTZType()), StructField("event_index", LongType()),
    StructField("event_type_id", LongType()), StructField("description", StringType())])
DAILY_SCHEMA = StructType([StructField("player_id", LongType()), StructField("date", DateType())]
                          + [StructField(c, LongType()) for c in DAILY_COLUMNS[2:-1]]
                          + [StructField("created_at", TimestampNTZType())])
WEAPON_NAMES_SCHEMA = StructType([StructField("weapon_id", LongType()), StructField("weapon_name", StringType())])


def run_batches(pages: DataFrame, run_us: int, event_kinds: DataFrame, action_kinds: DataFrame,
                focus: int = FOCUS_PLAYER) -> dict[str, DataFrame]:
    """Every typed batch of one run, each computed once and checkpointed.

    Loads of the run then read these instead of parsing the pages again. The
    weapon names seen cover all players of the run (the dimension grows from
    them); the other batches belong to the run's kept players. Raises :class:`FocusPlayerFailed` like
    :func:`players_kept`."""
    shared_dir(pages.sparkSession)
    profiles = profiles_checked(pages, run_us).checkpoint(eager=True)
    kept = players_kept(pages, run_us, focus, profiles)
    return {
        "leaderboard": leaderboard_of(profiles, kept, run_us),
        "weapons": weapon_counts_kept(pages, run_us, kept).checkpoint(eager=True),
        "weapon_names_seen": X.weapon_rows(pages, run_us).select("weapon_name").distinct().checkpoint(eager=True),
        "actions": action_batch(action_kinds, pages, run_us, focus, kept).checkpoint(eager=True),
        "opponents": opponent_batch(pages, run_us, focus, kept).checkpoint(eager=True),
        "events": event_batch(event_kinds, pages, run_us).checkpoint(eager=True),
        "sessions": session_batch(pages, run_us).checkpoint(eager=True),
    }


def replay_all_fetch_runs(spark: SparkSession, pages: DataFrame, event_kinds: DataFrame, action_kinds: DataFrame,
                          out_dir: str, focus: int = FOCUS_PLAYER) -> DataFrame:
    """Start from empty warehouse tables and load every fetch run in time order.

    Each run's new table states are written under ``out_dir/run-<i>/`` and the
    next run reads them back, so lineage never spans runs and a stopped replay
    can resume from the last complete run. Opponent rows that a run sets aside go to
    ``out_dir/rejected/<replay>/run-<i>/opponents``, in a new folder for each replay. A run whose
    focus player fails is skipped, as the scheduled load would have been. Returns the final row
    count of every table."""
    state = {
        "ranking_history": empty_history(spark, RANKING_TRACKED),
        "weapon_history": empty_history(spark, WEAPON_TRACKED),
        "action_history": empty_history(spark, ACTION_TRACKED),
        "opponent_history": empty_history(spark, OPPONENT_TRACKED),
        "weapon_names": spark.createDataFrame([], WEAPON_NAMES_SCHEMA),
        "event_log": spark.createDataFrame([], EVENT_LOG_SCHEMA),
        "daily_sessions": spark.createDataFrame([], DAILY_SCHEMA),
    }
    leaderboard_path = f"{out_dir}/leaderboard"
    rejected_path = f"{out_dir}/rejected/{uuid.uuid4().hex}"
    for i, run_us in enumerate(P.fetch_runs(pages)):
        try:
            batch = run_batches(pages, run_us, event_kinds, action_kinds, focus)
        except FocusPlayerFailed:
            continue
        overwrite_table(batch["leaderboard"], leaderboard_path, skip_empty=True)
        dimension = extend_weapon_dimension(state["weapon_names"], batch["weapon_names_seen"])
        nxt = {
            "ranking_history": ranking_update(state["ranking_history"], batch["leaderboard"], run_us),
            "weapon_history": weapon_update(state["weapon_history"], dimension, batch["weapons"], run_us),
            "action_history": action_update(state["action_history"], batch["actions"], run_us),
            "opponent_history": opponent_update(state["opponent_history"], batch["opponents"], run_us, "set_aside"),
            "weapon_names": dimension,
            "event_log": state["event_log"].unionByName(append_batch(state["event_log"], batch["events"], _run_ts(run_us))),
            "daily_sessions": upsert_sessions(state["daily_sessions"], batch["sessions"]),
        }
        rejected_opponents(batch["opponents"]).write.parquet(f"{rejected_path}/run-{i:04d}/opponents")
        run_dir = f"{out_dir}/run-{i:04d}"
        for name, df in nxt.items():
            df.write.mode("overwrite").parquet(f"{run_dir}/{name}")
        state = {name: spark.read.parquet(f"{run_dir}/{name}") for name in nxt}
    counts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, df in state.items()]
    return reduce(DataFrame.unionByName, counts)
