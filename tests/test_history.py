"""History audits against a pairwise check in Python."""

from collections import defaultdict
from itertools import combinations

import pytest

from conftest import data_dir
from fragstack import jobs
from fragstack.plans.history import HISTORY_KEYS

FAR = "9999-12-31T00:00:00"


def brute_audit(spark, folder):
    out = {}
    for table, keys in HISTORY_KEYS.items():
        groups = defaultdict(list)
        for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*keys, "valid_from", "valid_to").collect():
            key = "|".join("" if r[k] is None else str(r[k]) for k in keys)
            groups[key].append((r.valid_from.isoformat(), r.valid_to.isoformat() if r.valid_to else FAR))
        for key, versions in groups.items():
            opened = sum(1 for _, end in versions if end == FAR)
            live = [v for v in versions if v[1] > v[0]]
            overlaps = sum(1 for a, b in combinations(live, 2) if a[0] < b[1] and b[0] < a[1])
            if opened > 1 or overlaps > 0:
                out[(table, key)] = (opened, overlaps)
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_integrity_audit_matches_pairwise_check(spark, scale):
    folder = data_dir(scale)
    got = {(r.table_name, r.key_text): (r.open_versions, r.overlaps)
           for r in jobs.history_integrity_audit(spark, folder).collect()}
    assert got == brute_audit(spark, folder)
