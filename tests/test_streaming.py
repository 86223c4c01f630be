"""Streaming jobs give the batch answer over the whole log, and a restart adds nothing twice."""

import shutil
import tempfile
from pathlib import Path

import pandas as pd

from conftest import data_dir
from fragstack.streaming.combat import run_daily_combat_totals, run_gap_sessions


def _copy_log_as_files(folder: str, parts: int) -> str:
    """Split the event log into several files so the stream sees several micro-batches."""
    import pyarrow.parquet as pq
    table = pq.read_table(f"{folder}/event_log.parquet")
    work = Path(tempfile.mkdtemp(prefix="stream-input-", dir="/tmp"))
    target = work / "event_log.parquet"
    target.mkdir()
    step = (table.num_rows + parts - 1) // parts
    # Later files hold earlier events, so late rows arrive after newer ones.
    for i, start in enumerate(reversed(range(0, table.num_rows, step))):
        pq.write_table(table.slice(start, step), target / f"part-{i:03d}.parquet")
    return str(work)


def gap_sessions_brute(log: pd.DataFrame, gap: int = 1800) -> set:
    out = set()
    for pid, g in log.groupby("player_id"):
        g = g.sort_values("event_timestamp")
        start = prev = None
        ev = k = d = 0
        for r in g.itertuples(index=False):
            if prev is not None and (r.event_timestamp - prev).total_seconds() > gap:
                out.add((pid, start, prev + pd.Timedelta(seconds=gap), ev, k, d))
                start, ev, k, d = None, 0, 0, 0
            if start is None:
                start = r.event_timestamp
            ev += 1
            k += int(r.event_type_id == 5)
            d += int(r.event_type_id == 2)
            prev = r.event_timestamp
        out.add((pid, start, prev + pd.Timedelta(seconds=gap), ev, k, d))
    return out


def test_gap_sessions_over_several_batches(spark):
    folder = _copy_log_as_files(data_dir("sf0.001"), 4)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    got = run_gap_sessions(spark, folder, f"{work}/out", f"{work}/ck", max_files_per_trigger=1).toPandas()
    log = spark.read.parquet(f"{folder}/event_log.parquet").toPandas()
    got_set = {(r.player_id, r.session_start, r.session_end, r.events, r.kills, r.deaths)
               for r in got.itertuples(index=False)}
    assert got_set == gap_sessions_brute(log)
    shutil.rmtree(folder)


def test_daily_totals_restart_does_not_double_count(spark):
    folder = _copy_log_as_files(data_dir("sf0.001"), 3)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = run_daily_combat_totals(spark, folder, f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    first_rows = sorted(first.collect())
    again = sorted(run_daily_combat_totals(spark, folder, f"{work}/out", f"{work}/ck").collect())
    assert again == first_rows
    log = spark.read.parquet(f"{folder}/event_log.parquet").toPandas()
    log["day"] = log.event_timestamp.dt.date
    toks = log.description.fillna("").str.split()
    log["hs"] = (log.event_type_id == 5) & toks.map(lambda t: len(t) >= 3 and t[-3] == "headshot")
    want = log.groupby(["player_id", "day"]).agg(
        events=("player_id", "size"), kills=("event_type_id", lambda s: int((s == 5).sum())),
        deaths=("event_type_id", lambda s: int((s == 2).sum())), headshot_kills=("hs", "sum"))
    assert {(r.player_id, r.day, r.events, r.kills, r.deaths, r.headshot_kills) for r in first_rows} == {
        (p, d, int(r.events), r.kills, r.deaths, int(r.headshot_kills)) for (p, d), r in want.iterrows()}
    shutil.rmtree(folder)


def test_gap_sessions_restart_adds_nothing(spark):
    folder = _copy_log_as_files(data_dir("sf0.001"), 2)
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = sorted(run_gap_sessions(spark, folder, f"{work}/out", f"{work}/ck", max_files_per_trigger=1).collect())
    again = sorted(run_gap_sessions(spark, folder, f"{work}/out", f"{work}/ck").collect())
    assert again == first
    shutil.rmtree(folder)
