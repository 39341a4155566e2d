import collections
import datetime
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import lines_frame
from widerow.operators.sequence import previous_row, running_totals, time_bucket
from widerow.plans import play_jobs


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def facts(spark, odd_dir):
    return play_jobs.typed_play_facts(spark, odd_dir).toPandas()


def _timed(facts):
    t = facts[facts["played_at"].notna()].copy()
    return t.sort_values(["user_id", "played_at", "play_line_id"])


def test_sequence_matches_single_window(spark):
    # Made-up events: one hot key over many one-minute buckets, ties in time.
    base = datetime.datetime(2020, 10, 5)
    rows = [("hot", i, base + datetime.timedelta(seconds=17 * (i // 2)), float(i % 5)) for i in range(400)]
    rows += [("cold", 1000 + i, base + datetime.timedelta(minutes=i), None) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, id long, t timestamp, v double")
    bucket = time_bucket("t", 60)
    got = running_totals(df, "k", ["t", "id"], {"s": F.col("v")}, bucket, number_col="n").toPandas().set_index("id")
    prev = previous_row(df, "k", ["t", "id"], ["id", "t"], bucket).toPandas().set_index("id")
    for k, group in pd.DataFrame(rows, columns=["k", "id", "t", "v"]).groupby("k"):
        group = group.sort_values(["t", "id"])
        running = group["v"].fillna(0).cumsum().tolist()
        ids = group["id"].tolist()
        for n, (i, s) in enumerate(zip(ids, running), start=1):
            assert got.loc[i, "n"] == n and math.isclose(got.loc[i, "s"], s)
            expected_prev = ids[n - 2] if n > 1 else None
            actual = prev.loc[i, "prev_id"]
            assert (actual is None or pd.isna(actual)) if expected_prev is None else actual == expected_prev


def test_running_minutes_and_gaps(spark, odd_dir, facts):
    t = _timed(facts)
    t["n"] = t.groupby("user_id").cumcount() + 1
    t["run"] = t["minutes"].fillna(0).groupby(t["user_id"]).cumsum()
    t["prev_at"] = t.groupby("user_id")["played_at"].shift()
    t["prev_media"] = t.groupby("user_id")["media_id"].shift()
    exp = t.set_index("play_line_id")
    run = play_jobs.user_running_minutes(spark, odd_dir).toPandas().set_index("play_line_id")
    gaps = play_jobs.play_gaps_per_user(spark, odd_dir).toPandas().set_index("play_line_id")
    assert set(run.index) == set(exp.index) == set(gaps.index)
    assert (run["play_number"] == exp.loc[run.index, "n"]).all()
    assert ((run["running_minutes"] - exp.loc[run.index, "run"]).abs() < 1e-6).all()
    e = exp.loc[gaps.index]
    expected_gap = ((e["played_at"] - e["prev_at"]).dt.total_seconds() // 1).astype("Int64")
    assert (gaps["gap_seconds"].astype("Int64").fillna(-1) == expected_gap.fillna(-1)).all()
    assert (gaps["prev_media_id"].fillna("<none>") == e["prev_media"].fillna("<none>")).all()


def test_sessions(spark, odd_dir, facts):
    t = _timed(facts)
    t = t[t["user_id"] != ""]
    expected = collections.Counter()
    for user, g in t.groupby("user_id"):
        sessions, last = [], None
        for _, r in g.iterrows():
            if last is None or (r["played_at"] - last).total_seconds() >= 1800:
                sessions.append([])
            sessions[-1].append(r)
            last = r["played_at"]
        for s in sessions:
            minutes = [r["minutes"] for r in s if not pd.isna(r["minutes"])]
            expected[(user, s[0]["played_at"], s[-1]["played_at"], len(s), round(sum(minutes), 6) if minutes else None, len({r["media_id"] for r in s}))] += 1
    got = collections.Counter(
        (r["user_id"], pd.Timestamp(r["session_start"]), pd.Timestamp(r["session_end"]), r["plays"], None if r["minutes"] is None else round(r["minutes"], 6), r["titles"])
        for r in play_jobs.sessionize_plays(spark, odd_dir).collect()
    )
    assert got == expected


def test_concurrent_streams(spark, odd_dir, facts):
    t = facts[facts["played_at"].notna() & (facts["minutes"] > 0) & (facts["user_id"] != "")]
    expected = {}
    for user, g in t.groupby("user_id"):
        events = []
        for _, r in g.iterrows():
            start = pd.Timestamp(r["played_at"]).value // 1000
            events += [(start, 1), (start + round(r["minutes"] * 60_000_000), -1)]
        events.sort()
        best = cur = 0
        for _, d in events:
            cur += d
            best = max(best, cur)
        expected[user] = (len(g), best)
    got = {r["user_id"]: (r["plays"], r["max_concurrent"]) for r in play_jobs.concurrent_streams_per_user(spark, odd_dir).collect()}
    assert got == expected


def test_weekly_cohorts(spark, odd_dir, facts):
    t = facts[facts["played_at"].notna() & (facts["user_id"] != "")].copy()
    t["week"] = (t["played_at"].dt.normalize() - pd.to_timedelta(t["played_at"].dt.weekday, unit="D")).dt.date
    first = t.groupby("user_id")["week"].min()
    sizes = first.value_counts()
    active = t[["user_id", "week"]].drop_duplicates()
    active["cohort"] = active["user_id"].map(first)
    active["offset"] = active.apply(lambda r: (r["week"] - r["cohort"]).days // 7, axis=1)
    exp = active.groupby(["cohort", "offset"]).size()
    got = play_jobs.weekly_cohort_retention(spark, odd_dir).collect()
    assert len(got) == len(exp)
    for r in got:
        assert exp[(r["cohort_week"], r["week_offset"])] == r["active_users"]
        assert sizes[r["cohort_week"]] == r["cohort_users"]


def test_sample_rate(spark, data_root):
    sample = play_jobs.stratified_play_sample(spark, os.path.join(data_root, "sf0.1"), seed=3)
    sizes = {r["device_type"]: r["count"] for r in sample.groupBy("device_type").count().collect()}
    totals = {r["device_type"]: r["count"] for r in play_jobs.typed_play_facts(spark, os.path.join(data_root, "sf0.1")).groupBy("device_type").count().collect()}
    for d, n in totals.items():
        assert abs(sizes.get(d, 0) - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    assert sample.select("play_line_id").distinct().count() == sample.count()


def test_a_play_of_impossible_length_never_ends(spark, tmp_path):
    # Made-up plays: the second starts long after the first, whose length is beyond any date.
    lines = [
        '{"user_id":"u","media_id":"m","timestamp":"2020-10-05 10:00:00 UTC","length_min":1e15}',
        '{"user_id":"u","media_id":"m","timestamp":"2020-10-25 10:00:00 UTC","length_min":"5"}',
    ]
    lines_frame(spark, lines).write.parquet(str(tmp_path / "stream_lines.parquet"))
    assert [tuple(r) for r in play_jobs.concurrent_streams_per_user(spark, str(tmp_path)).collect()] == [("u", 2, 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_accounts_equal_distinct_counts_of_each_span(spark, data_root, folder):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tables = os.path.join(data_root, folder)
    active = collections.defaultdict(set)
    for r in play_jobs.timed_facts(spark, tables).where("user_id <> ''").select("user_id", "played_at").collect():
        active[r.played_at.date()].add(r.user_id)

    def within(day, span):
        return len(set().union(*(active[d] for d in list(active) if 0 <= (day - d).days < span)))

    expected = {(day, within(day, 1), within(day, 7), within(day, 28)) for day in active}
    assert {tuple(r) for r in play_jobs.active_accounts_by_day(spark, tables).collect()} == expected
