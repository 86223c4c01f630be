"""Sketch-based and learned jobs against exact computations on the same tables."""

import math

import duckdb
import numpy as np
import pytest

from conftest import data_dir
from fragstack import jobs

EXACT_OPPONENTS = """
SELECT player_id, date_trunc('month', event_timestamp)::DATE AS month, COUNT(DISTINCT name) AS opponents
FROM (
  SELECT player_id, event_timestamp,
         CASE WHEN event_type_id = 5 AND regexp_matches(description, '^I killed .* with ')
                THEN regexp_extract(description, '^I killed (.*) with ', 1)
              WHEN event_type_id = 2 AND regexp_matches(description, '^.* killed me with ')
                THEN regexp_extract(description, '^(.*) killed me with ', 1) END AS name
  FROM read_parquet('{folder}/event_log.parquet')
) WHERE name IS NOT NULL AND name <> ''
GROUP BY ALL
"""


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_opponents_within_five_percent(spark, scale):
    folder = data_dir(scale)
    exact = {(r[0], r[1]): r[2] for r in duckdb.sql(EXACT_OPPONENTS.format(folder=folder)).fetchall()}
    got = {(r.player_id, r.month): r.opponents for r in jobs.approx_distinct_opponents(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_quantiles_lie_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    players = jobs.leaderboard_play_styles(spark, folder).toPandas()
    got = {r.play_style: r for r in jobs.approx_frags_per_minute_quantiles(spark, folder).collect()}
    for style, group in players.groupby(players.play_style.fillna("<none>")):
        values = np.sort(group.frags_per_minute.to_numpy())
        n = len(values)
        row = got[None if style == "<none>" else style]
        assert row.players == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 0), (style, q, v)
