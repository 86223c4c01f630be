"""Ready-made jobs over a warehouse folder: each takes a SparkSession and the folder and returns a DataFrame.

The folder holds the tables as ``<name>.parquet``: ``site_pages`` (fetched
pages), ``event_log``, ``daily_sessions``, the four type-2 histories
``ranking_history``, ``weapon_history``, ``opponent_history`` and
``action_history``, and the lookups ``weapon_names``, ``event_kinds`` and
``action_kinds``. Page jobs read the latest fetch run unless a run is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fragstack.operators.link_rank import link_rank
from fragstack.plans import clean as C
from fragstack.plans import daily as D
from fragstack.plans import event_log as L
from fragstack.plans import events as E
from fragstack.plans import extract as X
from fragstack.plans import history as H
from fragstack.plans import loads as LD
from fragstack.plans import opponents as O
from fragstack.plans import pages as P
from fragstack.plans import players as PL
from fragstack.plans import population as SP
from fragstack.plans import repair as RP
from fragstack.plans import reports as R
from fragstack.plans import warehouse as W
from fragstack.plans import weapon_names as WN
from fragstack.session import new_work_dir
from fragstack.sources.files import read_csv, read_json_string_array, write_csv
from fragstack.sources.tables import read_table, table_path

log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _pages_and_run(spark: SparkSession, folder: str, run_at=None) -> tuple[DataFrame, int]:
    pages = _t(spark, folder, "site_pages")
    return pages, P.resolve_run(pages, run_at)


def _written(df: DataFrame, job: str, table: str) -> DataFrame:
    """Write ``df`` as ``table`` in a new work folder of ``job``; returns the table as written."""
    path = table_path(new_work_dir(df.sparkSession, job), table)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- pages

def page_table_rows(spark, folder):
    return P.page_table_rows(_t(spark, folder, "site_pages"))


def page_fetch_audit(spark, folder):
    return P.page_fetch_audit(_t(spark, folder, "site_pages"))


def contiguous_pages(spark, folder):
    return P.contiguous_pages(_t(spark, folder, "site_pages"))


def export_top_player_links(spark, folder, run_at=None):
    """Write the links as an indented JSON array to a new work folder; returns them as written."""
    pages, run = _pages_and_run(spark, folder, run_at)
    path = f"{new_work_dir(spark, 'player-links')}/links"
    LD.export_top_player_links(pages, run, path)
    return read_json_string_array(spark, path)


def player_roster(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return LD.roster(pages, run)


def extract_profile_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return X.profile_rows(pages, run)


def extract_side_counts(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return X.side_counts(pages, run)


def extract_action_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return X.action_rows(pages, run)


def extract_weapon_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return X.weapon_rows(pages, run)


def extract_opponent_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return X.opponent_rows(pages, run)


def extract_session_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return X.session_rows(pages, run)


def extract_event_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return X.event_rows(pages, run)


def extract_raw_tables_from_pages(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return LD.raw_tables_as_one(LD.extract_raw_tables(pages, run))


def drop_failed_players(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return LD.players_kept(pages, run)


# ---------------------------------------------------------------- cleaning

def clean_player_profiles(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return C.player_profiles(X.profile_rows(pages, run), X.side_counts(pages, run))


def clean_action_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return C.action_counts(X.action_rows(pages, run))


def encode_action_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return C.encode_actions(C.action_counts(X.action_rows(pages, run)), _t(spark, folder, "action_kinds"))


def clean_weapon_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return C.weapon_counts(X.weapon_rows(pages, run))


def clean_opponent_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return C.opponent_counts(X.opponent_rows(pages, run))


def clean_session_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return C.daily_sessions(X.session_rows(pages, run))


def clean_event_rows(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return C.events(X.event_rows(pages, run))


# ---------------------------------------------------------------- loads of a run

def load_current_leaderboard(spark, folder, run_at=None):
    """Store the run's leaderboard in a new work folder and log its row count; returns it as stored."""
    pages, run = _pages_and_run(spark, folder, run_at)
    path = table_path(new_work_dir(spark, "leaderboard"), "leaderboard")
    rows = LD.load_current_leaderboard(pages, run, path)
    log.info("leaderboard: %s rows", rows or 0)
    return spark.read.parquet(path).orderBy("rank", "player_id") if rows else LD.current_leaderboard(pages, run)


def refresh_weapon_dimension(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return _written(LD.refresh_weapon_dimension(_t(spark, folder, "weapon_names"), pages, run), "weapon-dimension", "weapon_names")


def snapshot_ranking_history(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    nxt = LD.ranking_snapshot(_t(spark, folder, "ranking_history"), pages, run)
    nxt = _written(nxt, "ranking-history", "ranking_history")
    return nxt.select("scd_id", "player_id", "player_name", "rank", "kills", "deaths", "headshots",
                      "valid_from", "valid_to")


def snapshot_weapon_history(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    nxt = LD.weapon_snapshot(_t(spark, folder, "weapon_history"), _t(spark, folder, "weapon_names"), pages, run)
    nxt = _written(nxt, "weapon-history", "weapon_history")
    return nxt.select("player_id", "weapon_id", "kills", "headshots", "valid_from", "valid_to")


def snapshot_action_history(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    batch = _written(LD.action_batch(_t(spark, folder, "action_kinds"), pages, run), "action-history", "actions")
    _written(batch.filter("action_id is null"), "action-history", "unknown_actions")
    nxt = _written(LD.action_update(_t(spark, folder, "action_history"), batch, run), "action-history", "action_history")
    return nxt.select("player_id", "action_id", "value", "valid_from", "valid_to")


def snapshot_opponent_history(spark, folder, run_at=None):
    """Write the next opponent history and the rows set aside to a new work folder; returns the history."""
    pages, run = _pages_and_run(spark, folder, run_at)
    out = new_work_dir(spark, "opponent-history")
    nxt = LD.write_opponent_snapshot(_t(spark, folder, "opponent_history"), pages, run, out)
    return nxt.select("player_id", "killed_player_id", "kills", "deaths", "headshots", "valid_from", "valid_to")


def append_event_log(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    rows = LD.append_event_log(_t(spark, folder, "event_log"), _t(spark, folder, "event_kinds"), pages, run)
    path = table_path(new_work_dir(spark, "event-log"), "event_log")
    L.write_event_log_append(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*L.EVENT_LOG_COLUMNS)


def upsert_daily_sessions(spark, folder, run_at=None):
    pages, run = _pages_and_run(spark, folder, run_at)
    return _written(LD.upsert_daily_sessions(_t(spark, folder, "daily_sessions"), pages, run), "daily-sessions", "daily_sessions")


def load_fetch_run(spark, folder, run_at=None):
    """Load a run into a new warehouse that starts with the folder's tables; returns the changes per table."""
    pages, run = _pages_and_run(spark, folder, run_at)
    base = new_work_dir(spark, "warehouse")
    W.publish(spark, base, 0, {name: [table_path(folder, name)] for name in W.TABLES if name != "leaderboard"})
    return W.load_fetch_run(spark, base, pages, _t(spark, folder, "event_kinds"), _t(spark, folder, "action_kinds"), run)


def refresh_reports(spark, folder, run_at=None):
    """Store the reports on the folder's tables, load a run, and refresh them; returns what changed in each."""
    pages, run = _pages_and_run(spark, folder, run_at)
    base = new_work_dir(spark, "warehouse")
    W.publish(spark, base, 0, {name: [table_path(folder, name)] for name in W.TABLES if name != "leaderboard"})
    R.refresh_reports(spark, base)
    W.load_fetch_run(spark, base, pages, _t(spark, folder, "event_kinds"), _t(spark, folder, "action_kinds"), run)
    return R.refresh_reports(spark, base)


def backfill_event_log(spark, folder):
    """Recover lost events into a new warehouse that starts with the folder's event log."""
    base = new_work_dir(spark, "warehouse")
    W.publish(spark, base, 0, {"event_log": [table_path(folder, "event_log")]})
    return W.backfill_event_log(spark, base, _t(spark, folder, "site_pages"), _t(spark, folder, "event_kinds"))


def replay_all_fetch_runs(spark, folder):
    out = new_work_dir(spark, "replay")
    return LD.replay_all_fetch_runs(spark, _t(spark, folder, "site_pages"), _t(spark, folder, "event_kinds"),
                                    _t(spark, folder, "action_kinds"), out)


# ---------------------------------------------------------------- daily reports

def session_quality_report(spark, folder):
    """Write the daily report to a new work folder, newest date first per player; returns it as written."""
    path = table_path(new_work_dir(spark, "session-report"), "session_quality_report")
    report = D.session_quality_report(_t(spark, folder, "daily_sessions"), _t(spark, folder, "ranking_history"))
    D.write_session_report(report, path)
    return spark.read.schema(report.schema).parquet(path).orderBy("player_id", F.desc("date"))


def session_quality_mix(spark, folder):
    return D.session_quality_mix(_t(spark, folder, "daily_sessions"), _t(spark, folder, "ranking_history"))


def longest_streaks(spark, folder):
    return D.longest_streaks(_t(spark, folder, "daily_sessions"), _t(spark, folder, "ranking_history"))


def session_rank_as_of(spark, folder):
    return D.session_rank_as_of(_t(spark, folder, "daily_sessions"), _t(spark, folder, "ranking_history"))


# ---------------------------------------------------------------- players

def _weapons(spark, folder):
    return _t(spark, folder, "weapon_history"), _t(spark, folder, "weapon_names")


def weapon_category_shares(spark, folder):
    return PL.weapon_category_shares(*_weapons(spark, folder))


def weapon_play_style(spark, folder):
    return PL.weapon_play_style(*_weapons(spark, folder))


def leaderboard_play_styles(spark, folder):
    return PL.leaderboard_play_styles(_t(spark, folder, "ranking_history"), *_weapons(spark, folder))


def player_skill_tiers(spark, folder):
    tiers = PL.player_skill_tiers(_t(spark, folder, "ranking_history"), *_weapons(spark, folder))
    return tiers.select("player_id", "play_style", "rank", "position", "tier", "player_bucket")


def player_category_report(spark, folder):
    """Write the category report to a new work folder; returns it as written."""
    path = table_path(new_work_dir(spark, "category-report"), "player_category_report")
    report = PL.player_category_report(_t(spark, folder, "ranking_history"), *_weapons(spark, folder))
    PL.write_category_report(report, path)
    return spark.read.schema(report.schema).parquet(path)


def approx_frags_per_minute_quantiles(spark, folder):
    return PL.approx_frags_per_minute_quantiles(_t(spark, folder, "ranking_history"), *_weapons(spark, folder))


def play_style_clusters(spark, folder):
    return PL.play_style_clusters(*_weapons(spark, folder))


# ---------------------------------------------------------------- histories

def current_rankings(spark, folder):
    return H.current_rankings(_t(spark, folder, "ranking_history"))


def rank_changes(spark, folder):
    return H.rank_changes(_t(spark, folder, "ranking_history"))


def history_integrity_audit(spark, folder):
    return H.history_integrity_audit({name: _t(spark, folder, name) for name in H.HISTORY_KEYS})


def repair_histories(spark, folder):
    """Write the mended histories and the versions set aside to a new work folder; returns what was mended."""
    tables = {name: _t(spark, folder, name) for name in H.HISTORY_KEYS}
    return RP.write_repaired(tables, new_work_dir(spark, "repaired-histories"))


def unify_weapon_names(spark, folder):
    return WN.unified_names(*_weapon_pages(spark, folder), _t(spark, folder, "weapon_names"), _t(spark, folder, "weapon_history"))


def backfill_weapon_history(spark, folder):
    """Write the extended history, the dimension and the rows set aside to a new work folder; returns the history."""
    current, archive = _weapon_pages(spark, folder)
    history = WN.write_backfilled(current, archive, _t(spark, folder, "weapon_names"), _t(spark, folder, "weapon_history"),
                                  new_work_dir(spark, "weapon-backfill"))
    return history.select("player_id", "weapon_id", "kills", "headshots", "valid_from", "valid_to")


def _weapon_pages(spark, folder):
    return _t(spark, folder, "site_pages"), _t(spark, folder, "weapon_page_archive")


def weapon_dimension_conflicts(spark, folder):
    # Page ids are unique within a table only, so each table is read on its own.
    shown = [X.weapon_names_shown(_t(spark, folder, name)) for name in ("site_pages", "weapon_page_archive")]
    return H.weapon_dimension_conflicts(_t(spark, folder, "weapon_names"), shown[0].unionByName(shown[1]))


def monthly_leaderboards(spark, folder):
    return H.monthly_leaderboards(_t(spark, folder, "ranking_history"))


def opponent_nemesis(spark, folder):
    return H.opponent_nemesis(_t(spark, folder, "opponent_history"))


def action_totals(spark, folder):
    return H.action_totals(_t(spark, folder, "action_history"), _t(spark, folder, "action_kinds"))


def results_by_opponent_category(spark, folder):
    return O.results_by_opponent_category(_t(spark, folder, "opponent_history"), _t(spark, folder, "ranking_history"),
                                          *_weapons(spark, folder))


def opponent_strength_rank(spark, folder):
    nodes, edges = H.kill_graph(_t(spark, folder, "opponent_history"))
    return link_rank(nodes, edges)


# ---------------------------------------------------------------- event log

def _log(spark, folder):
    return _t(spark, folder, "event_log")


def _exported(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as headed CSV to a new work folder; returns the rows of the file."""
    path = f"{new_work_dir(df.sparkSession, 'game-sessions')}/{name}"
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def event_timeline(spark, folder):
    return E.event_timeline(_log(spark, folder), _t(spark, folder, "event_kinds"))


def event_combat_flags(spark, folder):
    return E.event_combat_flags(_log(spark, folder))


def game_session_assignment(spark, folder):
    return E.game_session_assignment(_log(spark, folder))


def trim_session_tails(spark, folder):
    return E.trim_session_tails(_log(spark, folder))


def game_session_durations(spark, folder):
    return _exported(E.game_session_durations(_log(spark, folder)), "sessions_duration")


def game_session_team_stats(spark, folder):
    return _exported(E.game_session_team_stats(_log(spark, folder)), "game_sessions")


def team_side_performance(spark, folder):
    return E.team_side_performance(_log(spark, folder))


def weapon_death_impact(spark, folder):
    return E.weapon_death_impact(_log(spark, folder))


def awp_death_effect(spark, folder):
    return E.awp_death_effect(_log(spark, folder))


def resolve_log_opponents(spark, folder):
    return O.resolve_log_opponents(_log(spark, folder), _t(spark, folder, "ranking_history"), _t(spark, folder, "opponent_history"))


def server_population(spark, folder):
    return SP.server_population(E.game_session_durations(_log(spark, folder)))


def reconcile_daily_sessions(spark, folder):
    return D.reconcile_daily_sessions(_t(spark, folder, "daily_sessions"), _log(spark, folder))


def weapon_kills_from_log(spark, folder):
    return E.weapon_kills_from_log(_log(spark, folder))


def approx_distinct_opponents(spark, folder):
    return E.approx_distinct_opponents(_log(spark, folder))


def replay_event_log_high_water(spark, folder):
    return L.replay_event_log_high_water(_log(spark, folder))


def late_event_audit(spark, folder):
    return L.late_event_audit(_log(spark, folder))


def dedupe_event_log(spark, folder):
    return L.dedupe_event_log(_log(spark, folder))


# ---------------------------------------------------------------- streaming

def stream_daily_combat_totals(spark, folder):
    from fragstack.streaming.combat import run_daily_combat_totals
    work = new_work_dir(spark, "daily-combat-totals")
    return run_daily_combat_totals(spark, folder, f"{work}/result", f"{work}/checkpoint")


def stream_gap_sessions(spark, folder):
    from fragstack.streaming.combat import run_gap_sessions
    work = new_work_dir(spark, "gap-sessions")
    return run_gap_sessions(spark, folder, f"{work}/result", f"{work}/checkpoint")


# ---------------------------------------------------------------- further reports

def player_form_trend(spark, folder):
    return D.player_form_trend(_t(spark, folder, "daily_sessions"))


def rivalry_pairs(spark, folder):
    return H.rivalry_pairs(_t(spark, folder, "opponent_history"))
