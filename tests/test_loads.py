"""Load jobs over the given tables: replays change nothing, writes round-trip exactly."""

import datetime
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fragstack import jobs
from fragstack.plans import loads as LD
from fragstack.plans import pages as P


@pytest.fixture(scope="module")
def tables(spark):
    folder = data_dir("sf0.01")
    def read(name):
        return spark.read.parquet(f"{folder}/{name}.parquet")
    pages = read("site_pages")
    return folder, read, pages, P.resolve_run(pages)


def test_upsert_replay_changes_nothing(spark, tables):
    _, read, pages, run = tables
    once = LD.upsert_daily_sessions(read("daily_sessions"), pages, run).cache()
    twice = LD.upsert_daily_sessions(once, pages, run)
    assert once.count() == once.select("player_id", "date").distinct().count()
    assert sorted(twice.collect()) == sorted(once.collect())


def test_append_again_adds_nothing(spark, tables):
    _, read, pages, run = tables
    log = read("event_log")
    added = LD.append_event_log(log, read("event_kinds"), pages, run).cache()
    assert added.count() > 0
    assert LD.append_event_log(log.unionByName(added), read("event_kinds"), pages, run).count() == 0


def test_append_to_partitioned_log_is_idempotent(spark, tables):
    _, read, pages, run = tables
    path = tempfile.mkdtemp(prefix="log-", dir="/tmp") + "/event_log"
    first = LD.append_run_to_event_log(spark, path, read("event_kinds"), pages, run)
    assert first > 0
    assert LD.append_run_to_event_log(spark, path, read("event_kinds"), pages, run) == 0
    assert spark.read.parquet(path).count() == first


@pytest.mark.parametrize("job", ["snapshot_ranking_history", "snapshot_weapon_history",
                                 "snapshot_action_history", "snapshot_opponent_history"])
def test_snapshot_keeps_one_open_version_per_key(spark, tables, job):
    folder = tables[0]
    keys = {"snapshot_ranking_history": ["player_id"], "snapshot_weapon_history": ["player_id", "weapon_id"],
            "snapshot_action_history": ["player_id", "action_id"],
            "snapshot_opponent_history": ["player_id", "killed_player_id"]}[job]
    stored = spark.read.parquet(f"{folder}/{job.replace('snapshot_', '')}.parquet")
    before = stored.filter("valid_to IS NULL").groupBy(*keys).count().filter("count > 1").count()
    nxt = getattr(jobs, job)(spark, folder)
    after = nxt.filter("valid_to IS NULL").groupBy(*keys).count().filter("count > 1").count()
    assert after <= before
    assert nxt.count() >= stored.count()


def test_ranking_snapshot_replay_changes_nothing(spark, tables):
    _, read, pages, run = tables
    once = LD.ranking_snapshot(read("ranking_history"), pages, run).cache()
    twice = LD.ranking_snapshot(once, pages, run)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_weapon_dimension_keeps_ids(spark, tables):
    _, read, pages, run = tables
    stored = read("weapon_names")
    dim = LD.refresh_weapon_dimension(stored, pages, run)
    assert stored.join(dim, ["weapon_id", "weapon_name"], "left_anti").count() == 0
    assert dim.select("weapon_id").distinct().count() == dim.count()


def test_focus_player_failure_stops_the_run(spark, tables):
    _, _, pages, run = tables
    broken = pages.withColumn("status", F.when(
        F.col("url").contains("tab=general_aliases&player=4817"), F.lit(500)).otherwise(F.col("status")))
    with pytest.raises(LD.FocusPlayerFailed):
        LD.players_kept(broken, run)


def test_repeating_a_stopped_append_completes_it(spark, tables):
    """A load of which only each player's last day was stored ends up with the rows of an unbroken load."""
    _, read, pages, run = tables
    log, kinds = read("event_log"), read("event_kinds")
    whole = LD.append_event_log(log, kinds, pages, run).cache()
    last_day = whole.groupBy("player_id").agg(F.max(F.to_date("event_timestamp")).alias("day"))
    part = whole.join(last_day, "player_id").filter(F.to_date("event_timestamp") == F.col("day")).select(*whole.columns).cache()
    rest = LD.append_event_log(log.unionByName(part), kinds, pages, run)
    assert 0 < part.count() < whole.count()
    assert Counter(part.unionByName(rest).collect()) == Counter(whole.collect())


def test_conflicting_opponents_fail_unless_set_aside(spark, tables):
    _, read, pages, run = tables
    assert LD.opponent_conflicts(pages, run).count() > 0
    with pytest.raises(Exception, match="conflicting rows for key"):
        LD.opponent_snapshot(read("opponent_history"), pages, run).count()
    assert LD.opponent_snapshot(read("opponent_history"), pages, run, conflicts="set_aside").count() > 0


def test_opponent_snapshot_job_writes_state_and_rejected_rows(spark, tables):
    import glob

    folder, _, pages, run = tables
    pattern = f"{spark.conf.get('spark.checkpoint.dir')}/fragstack/opponent-history-*"
    before = set(glob.glob(pattern))
    returned = jobs.snapshot_opponent_history(spark, folder)
    (out,) = set(glob.glob(pattern)) - before
    assert spark.read.parquet(f"{out}/state").count() == returned.count() > 0
    keys = lambda df: {(r.player_id, r.killed_player_id) for r in df.collect()}
    assert keys(spark.read.parquet(f"{out}/rejected")) == keys(LD.opponent_conflicts(pages, run)) != set()


def test_each_player_has_one_tier(spark):
    folder = data_dir("odd")
    tiers = jobs.player_skill_tiers(spark, folder)
    assert tiers.count() == tiers.select("player_id").distinct().count()
