"""Mended histories, unified weapon names, archived weapon counts and server hours, on small made-up rows."""

import tempfile
from datetime import datetime

import pytest

from conftest import data_dir
from fragstack.plans import history as H
from fragstack.plans import population, repair
from fragstack.plans import weapon_names as WN


def day(n):
    return None if n is None else datetime(2025, 1, n)


def test_a_repaired_history_passes_its_audit(spark):
    folder, out = data_dir("odd"), tempfile.mkdtemp(prefix="repair-", dir="/tmp")
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in H.HISTORY_KEYS}
    changes = repair.write_repaired(tables, f"{out}/first")
    assert changes.count() > 0
    after = {name: spark.read.parquet(f"{out}/first/{name}") for name in tables}
    found = H.history_integrity_audit(after).collect()
    assert all("" in r.key_text.split("|") for r in found)  # only keys with a null
    aside = {name: spark.read.schema(t.schema).parquet(f"{out}/first/set_aside/{name}") for name, t in tables.items()}
    assert all(after[n].count() + aside[n].count() == t.count() for n, t in tables.items())
    assert repair.write_repaired(after, f"{out}/second").isEmpty()


def test_versions_are_cut_where_the_next_begins(spark):
    rows = [("a", 1, 1, 9, 1), ("b", 1, 5, None, 1), ("c", 1, 5, None, 2), ("d", 1, 7, 8, 1),  # was open: d opens
            ("e", 2, 1, 3, 1), ("f", 2, 2, 4, 1), ("g", 2, 6, 7, 1),  # never open: a gap stays
            ("h", None, 1, None, 1), ("i", None, 1, None, 1)]
    table = spark.createDataFrame([(s, p, day(a), day(b), day(c)) for s, p, a, b, c in rows],
                                  "scd_id string, player_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, created_at timestamp_ntz")
    got = {r.scd_id: (r._valid_to, r._aside) for r in repair.mended(table, ["player_id"]).collect()}
    assert got == {"a": (day(5), False), "b": (None, True), "c": (day(7), False), "d": (None, False), "e": (day(2), False),
                   "f": (day(4), False), "g": (day(7), False), "h": (None, False), "i": (None, False)}


def test_renamed_weapons_share_an_id(spark):
    names = spark.createDataFrame([(1, "ak"), (2, "awp"), (2, "awm")], "weapon_id long, weapon_name string")
    history = spark.createDataFrame([(40,)], "weapon_id long")
    pairs = {("ak", "awp"): (2, False), ("awp", None): (2, False), ("x", "ak"): (1, False),  # a displayed name comes first
             ("x", "rifle"): (1, False), ("y", "rifle"): (1, False),  # by way of a settled pair, and of each other
             ("zz", "new"): (41, True), (None, "new"): (41, True), (None, "other"): (42, True),
             ("both", "b1"): (None, False), ("both", "ak"): (1, False), ("both", "awp"): (2, False)}
    got = WN.unify(spark.createDataFrame(list(pairs), "weapon_name string, displayed_name string"), names, history)
    assert {(r.weapon_name, r.displayed_name): (r.weapon_id, r.is_new) for r in got.collect()} == pairs


def test_archived_counts_extend_the_history(spark):
    stored = [("s1", 1, 1, 10, 2, day(20), day(25)), ("s2", 1, 1, 11, 2, day(25), None), ("s3", 2, 1, 7, 0, day(20), None)]
    history = spark.createDataFrame([(*r, r[5], r[5]) for r in stored],
                                    "scd_id string, player_id long, weapon_id long, kills long, headshots long, valid_from timestamp_ntz,"
                                    " valid_to timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")
    counts = spark.createDataFrame([(1, 1, day(1), 8, 1), (1, 1, day(2), 8, 1), (1, 1, day(3), 10, 2), (1, 1, day(21), 99, 2),
                                    (2, 1, day(4), 5, 0), (3, 1, day(5), 1, 0), (3, 1, day(6), 2, 0)],
                                   "player_id long, weapon_id long, at timestamp_ntz, kills long, headshots long")
    following = WN.backfill(counts, history)
    got = sorted((r.player_id, r.kills, r.valid_from, r.valid_to) for r in following.collect())
    want = [(1, 8, day(1), day(3)), (1, 10, day(3), day(25)), (1, 11, day(25), None),  # equal counts: one version
            (2, 5, day(4), day(20)), (2, 7, day(20), None), (3, 1, day(5), day(6)), (3, 2, day(6), None)]
    assert got == sorted(want, key=lambda r: r[:3])
    again = WN.backfill(counts.filter("at < '2025-01-20'"), following)
    assert again.exceptAll(following).isEmpty() and again.count() == following.count()


def test_hours_count_players_once_and_both_ends(spark):
    at = lambda h, m: datetime(2025, 1, 1, h, m)
    sessions = [(1, at(1, 10), at(1, 30)), (1, at(1, 30), at(1, 40)), (2, at(1, 30), at(4, 0)), (3, at(1, 40), at(1, 41))]
    table = spark.createDataFrame(sessions, "player_id long, session_start timestamp_ntz, session_end timestamp_ntz")
    got = {r.hour.hour: (r.players, r.peak, r.peak_at, r.player_minutes) for r in population.server_population(table).collect()}
    assert got == {1: (3, 3, at(1, 40), 61.0), 2: (1, 1, at(2, 0), 60.0), 3: (1, 1, at(3, 0), 60.0), 4: (1, 1, at(4, 0), 0.0)}
    assert population.server_population(table.limit(0)).count() == 0
