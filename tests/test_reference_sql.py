"""Each job that has reference SQL returns exactly the rows DuckDB computes from that SQL."""

import duckdb
import pytest

from compare import assert_same_rows
from conftest import data_dir
from fragstack import jobs
from fragstack.reference_sql import reference_sql

TABLES = ["event_log", "daily_sessions", "ranking_history", "weapon_history", "opponent_history",
          "action_history", "weapon_names", "event_kinds", "action_kinds"]
SQL = reference_sql()


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck(folder, SQL[name])
    assert_same_rows(got, want)
