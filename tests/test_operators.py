"""Operators against brute-force versions on small made-up tables, odd rows included."""

import random
from datetime import date, datetime

import numpy as np

from fragstack.operators.link_rank import link_rank
from fragstack.plans.history import _key_problems


HIST = ("scd_id string, player_id long, rank long, name string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")


def test_integrity_counts_overlapping_pairs(spark):
    t = [datetime(2024, 1, d) for d in range(1, 10)]
    hist = spark.createDataFrame([
        ("a", 1, 1, "n", t[0], t[0], t[0], t[3]),
        ("b", 1, 1, "n", t[0], t[0], t[2], t[5]),   # overlaps a
        ("c", 1, 1, "n", t[0], t[0], t[3], None),   # overlaps b, touches a
        ("d", 1, 1, "n", t[0], t[0], t[6], None),   # overlaps c; second open version
        ("e", 2, 1, "n", t[0], t[0], t[0], t[1]),
        ("f", 2, 1, "n", t[0], t[0], t[1], None),   # clean key
    ], HIST)
    out = {r.key_text: (r.open_versions, r.overlaps) for r in _key_problems(hist, "h", ["player_id"]).collect()}
    assert out == {"1": (2, 3)}


def test_link_rank_matches_power_iteration(spark):
    rnd = random.Random(5)
    nodes = list(range(12))
    edges = {}
    for _ in range(30):
        a, b = rnd.sample(nodes[:10], 2)   # nodes 10 and 11 have no out-edges
        edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 5)
    nd = spark.createDataFrame([(n,) for n in nodes], "node long")
    ed = spark.createDataFrame([(a, b, float(w)) for (a, b), w in edges.items()], "src long, dst long, weight double")
    got = {r.player_id: r.score for r in link_rank(nd, ed).collect()}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), w in edges.items():
        m[b, a] += w
    out = m.sum(axis=0)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = m @ np.where(out > 0, s / np.where(out > 0, out, 1), 0)
        s = 0.15 / n + 0.85 * (flow + s[out == 0].sum() / n)
    for i in nodes:
        assert abs(got[i] - s[i]) <= 1e-6 * s[i]
    assert abs(sum(got.values()) - 1) < 1e-9
