import collections
import math
import os
import random

import pytest

from widerow.operators.sketches import heavy_hitters
from widerow.plans import sketch_jobs
from widerow.plans.play_jobs import typed_play_facts


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    # Made-up keys: one key holds a third of the rows, a few hold 1-3%, many are rare.
    rng = random.Random(3)
    keys = ["hot"] * 3000 + [f"warm{i}" for i in range(4) for _ in range(100 + 60 * i)] + [f"k{rng.randrange(4000)}" for _ in range(5000)] + [""] * 40
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(7)
    n = len(keys)
    exact = collections.Counter(keys)
    got = {r["item"]: r["count_est"] for r in heavy_hitters(df, "k", 0.01, counters=50).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if key in got:
            assert count - n / 51 <= got[key] <= count
            assert got[key] >= 0.01 * n - n / 51


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_reports_within_their_bounds(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    facts = typed_play_facts(spark, tables).select("media_id", "user_id", "device_type", "minutes").collect()
    n = len(facts)

    plays, viewers = collections.Counter(), collections.defaultdict(set)
    for r in facts:
        plays[r["media_id"]] += 1
        viewers[r["media_id"]].add(r["user_id"])
    distinct = {r["media_id"]: r for r in sketch_jobs.approx_distinct_users_per_title(spark, tables).collect()}
    assert set(distinct) == set(plays)
    close = sum(abs(r["users_est"] - len(viewers[k])) <= 0.05 * len(viewers[k]) for k, r in distinct.items())
    assert all(r["plays"] == plays[k] for k, r in distinct.items())
    assert close >= 0.99 * len(distinct)

    minutes = collections.defaultdict(list)
    for r in facts:
        if r["minutes"] is not None:
            minutes[r["device_type"]].append(r["minutes"])
    for r in sketch_jobs.approx_play_length_quantiles(spark, tables).collect():
        values = sorted(minutes[r["device_type"]])
        m = len(values)
        assert r["plays"] == m
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = math.floor(q * m - 0.01 * m)
            hi = math.ceil(q * m + 0.01 * m)
            window = values[max(lo - 1, 0) : min(hi, m)]
            assert got in window

    top = {r["media_id"]: r["plays_est"] for r in sketch_jobs.approx_top_titles(spark, tables).collect()}
    for key, count in plays.items():
        if count >= 0.01 * n:
            assert key in top
        if count < 0.005 * n:
            assert key not in top
    assert all(abs(top[k] - plays[k]) <= 0.001 * n for k in top)
