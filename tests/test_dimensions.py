import collections
import datetime
import os
import random

import pytest
from test_joins import prepared_rows

from widerow.functions import typed
from widerow.plans import dimension_jobs
from widerow.sources.tables import landing


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    received = {}
    for table in ("stream_lines", "media_lines", "user_lines"):
        for r in landing(spark, tables, table).select("line_id", "received_at").collect():
            received[(table, r["line_id"])] = r["received_at"]
    return tables, prepared_rows(spark, tables), received


def latest(rows, table, received):
    best = {}
    for line_id, fields in rows.items():
        order = (received[(table, line_id)], line_id)
        if fields[0] not in best or order > best[fields[0]][0]:
            best[fields[0]] = (order, fields)
    return {k: v[1] for k, v in best.items()}


def test_latest_catalog_and_current_denormalize(spark, case):
    tables, prep, received = case
    media = latest(prep["media_lines"], "media_lines", received)
    users = latest(prep["user_lines"], "user_lines", received)
    got = {r["media_id"]: tuple(r[c] for c in ("primaryTitle", "runtimeMinutes", "startYear", "genres", "titleType")) for r in dimension_jobs.latest_media_catalog(spark, tables).collect()}
    assert got == {k: v[1:] for k, v in media.items()}

    expected = collections.Counter()
    for line_id, p in prep["stream_lines"].items():
        if p[3] in media and p[2] in users:
            expected[(line_id,) + p + media[p[3]][1:] + users[p[2]][1:]] += 1
    rows = collections.Counter(tuple(r) for r in dimension_jobs.denormalize_current_dimensions(spark, tables).collect())
    assert rows == expected


def test_asof_profile_is_the_last_version_received_by_play_time(spark, case):
    tables, prep, received = case
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    times = {
        r["line_id"]: r["t"]
        for r in landing(spark, tables, "stream_lines").select("line_id", typed.event_time(dimension_jobs.feeds.value_of(dimension_jobs.feeds.parsed("line"), "timestamp")).alias("t")).collect()
    }
    versions = collections.defaultdict(list)
    for line_id, u in prep["user_lines"].items():
        versions[u[0]].append(((received[("user_lines", line_id)], line_id), u))
    got = {r["play_line_id"]: (r["user_line_id"], r["country"]) for r in dimension_jobs.asof_user_profile_plays(spark, tables).collect()}
    assert set(got) == set(prep["stream_lines"])
    for line_id, p in prep["stream_lines"].items():
        t = times[line_id]
        best = None
        if t is not None:
            for order, u in versions[p[2]]:
                if order[0] <= t and (best is None or order > best[0]):
                    best = (order, u)
        assert got[line_id] == ((best[0][1], best[1][1]) if best else (None, None))


def test_dedupe_keeps_the_first_copy_of_each_streamid(spark, case):
    tables, _, received = case
    from widerow.plans import feeds

    plays = {r["line_id"]: r for r in feeds.prepare(landing(spark, tables, "stream_lines"), feeds.PLAY_FIELDS, extra=["streamid"]).collect()}
    first = {}
    kept = set()
    for line_id, r in plays.items():
        if r["streamid"] == "":
            kept.add(line_id)
            continue
        order = (received[("stream_lines", line_id)], line_id)
        if r["streamid"] not in first or order < first[r["streamid"]]:
            first[r["streamid"]] = order
    kept |= {order[1] for order in first.values()}
    got = [r["line_id"] for r in dimension_jobs.dedupe_plays_by_streamid(spark, tables).collect()]
    assert len(got) == len(set(got))
    assert set(got) == kept


def test_history_of_one_very_common_user_spans_many_parts(spark):
    # Made-up profiles: two thirds have no user_id and arrive at one instant; most repeat the version before.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    draw = random.Random(3)
    at = datetime.datetime(2020, 10, 4)
    rows = [(n, at + datetime.timedelta(days=n // 2500), "" if n % 3 else f"u{n % 50}", draw.choice("AB"), "", "1980", "paid") for n in range(3000)]
    users = spark.createDataFrame(rows, "line_id long, received_at timestamp, user_id string, country string, gender string, birth_year string, access string")
    expected, last = {}, {}
    for n, received, user, country, *_ in rows:
        if last.get(user, (None,))[0] != country:
            if user in last:
                expected[last[user][1]][2:] = [received, False]
            expected[n] = [user, received, None, True]
            last[user] = (country, n)
    for parts in (1, 7):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        try:
            found = {r.line_id: [r.user_id, r.valid_from, r.valid_to, r.is_current] for r in dimension_jobs.profile_history(users).collect()}
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", 4)
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        assert found == expected
