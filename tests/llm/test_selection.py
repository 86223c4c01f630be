"""Resampling, radix sort, hard negatives and secrets against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fragstack.llm import hard_negatives, importance, secret_scan
from fragstack.llm.radix_sort import radix_sorted

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("digit_bits", [3, 12])
def test_radix_sort_equals_a_plain_sort(spark, digit_bits):
    rng = random.Random(4)
    keys = [(rng.choice([-5, 0, 7, 2**40, -(2**63), 2**63 - 1, rng.randrange(-900, 900)]), i) for i in range(700)]
    rng.shuffle(keys)
    rows = spark.createDataFrame(keys, "a long, b long").repartition(5)
    got = {(r.a, r.b): r.position for r in radix_sorted(rows, ["a", "b"], digit_bits).collect()}
    assert got == {key: k for k, key in enumerate(sorted(keys), 1)}
    same = spark.createDataFrame([(1, "x")] * 4, "a long, note string")
    assert sorted(r.position for r in radix_sorted(same, ["a"]).collect()) == [1, 2, 3, 4]
    assert radix_sorted(same.limit(0), ["a"]).count() == 0


def resampled(docs, target, longest, buckets, percent, min_words):
    def parts(text):
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = [" ".join(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]
        return len(w), [zlib.crc32(r.encode()) % buckets for r in runs]

    seen = [parts(text) for _, text in docs]
    s, t = Counter(b for _, f in seen for b in f), Counter(b for text in target for b in parts(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = []
    for (doc_id, _), (n, f) in zip(docs, seen):
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append([doc_id, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], importance.LAST if r[0] is None else r[0]))
    rank = {id(r): k for k, r in enumerate(able[:percent * len(able) // 100], 1)}
    return Counter((*r[:4], rank.get(id(r))) for r in rows)


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (2, 50)])
def test_resampling_equals_a_plain_version(spark, longest, buckets):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choice(["Alpha", "beta", "gamma,", "é7", "DELTA", "x"]) + str(rng.randrange(40)) for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(300)] + [(None, text(40)), (400, None), (401, ""), (402, "..."), (403, text(9000))]
    docs += [(404, docs[5][1])] * 2
    target = [text(30), None, "beta1 beta2"]
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, rank string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(table, wanted, percent=30, longest=longest, buckets=buckets)
    assert Counter(map(tuple, got.collect())) == resampled(docs, target, longest, buckets, 30, 20)
    assert importance.resample(table.limit(0), wanted).count() == 0
    untargeted = importance.resample(table, wanted.limit(0), percent=30, longest=longest, buckets=buckets)
    assert Counter(map(tuple, untargeted.collect())) == resampled(docs, [], longest, buckets, 30, 20)


def mined(rows, is_anchor, low, high):
    rows = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, label, v in rows]
    out = set()
    for a, label, v in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:5]:
            near = [(i, -n) for n, i, other in scored if other != label and low * -s <= 100 * -n <= high * -s][:10]
            out |= {(a, p, k, i, -s, n) for k, (i, n) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("low, high, scale", [(30, 90, 1), (100, 100, 1), (30, 90, 2.0**19)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, low, high, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 4000)  # several parts
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    x = (scale * (centres[rng.integers(6, size=600)] + 0.7 * rng.normal(size=(600, 20)))).astype(np.float32)
    x[100:250] = x[3]  # a quarter of the rows are one vector
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(x)] + [(700, 9, x[0].tolist()), (720, 0, [0.0] * 20)]
    odd = [(740, None, x[0].tolist()), (760, 1, None), (780, 1, [None] * 20), (800, 1, [float("nan")] * 20), (820, 1, [1.0]),
           (None, 1, x[0].tolist()), (840, 1, [3e38] * 20), rows[40]]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<float>, rank string")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, low=low, high=high).collect()
    want = mined(rows, lambda i: i % 20 == 0, low, high)
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(table, F.lit(False)).count() == 0


def test_secrets_of_known_form_and_random_runs(spark):
    # Every credential here is invented for the test.
    rng = random.Random(6)
    draw = lambda alphabet, n: "".join(rng.choice(alphabet) for _ in range(n))
    base64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = {i: draw(base64, 40) for i in range(200)}
    joined = {i: "".join(rng.choice(["heit", "keit", "lich", "Ver", "ein", "schen"]) for _ in range(9)) for i in range(200, 600)}
    texts = {i: f"é𝄞 text {run} end" for i, run in (keys | joined).items()}
    access = "AKIA" + draw("ABCDEFGH234567", 16)
    texts |= {1000: f'é "Api_Key": \'abc.def\' password=short token:token:abcdefgh {access}', 1001: "x" + "0123456789abcdef" * 2, 1002: None, 1003: "",
              1004: "4" * 23, 1005: "ſecret=abcdef", 1006: "word " * 200_000 + access}
    table = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "", 1)], "doc_id long, text string, known int")
    got = {r.doc_id: [(secret_scan.KINDS[s.kind], (texts[r.doc_id])[s.start:s.end]) for s in r.secrets]
           for r in secret_scan.find_secrets(table).collect() if r.doc_id is not None}
    assert got[1000] == [("assign", 'Api_Key": \'abc.def'), ("access", access)]
    assert got[1001] == [("hex", "0123456789abcdef" * 2)] and got[1006] == [("access", access)]
    assert got[1002] == got[1003] == got[1004] == got[1005] == []
    assert sum(got[i] == [("random", keys[i])] for i in keys) >= 180
    assert sum(got[i] != [] for i in joined) <= 10
    assert secret_scan.find_secrets(table.limit(0)).count() == 0
