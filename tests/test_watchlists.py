import collections
import datetime
import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from widerow.plans import dimension_jobs
from widerow.plans.play_jobs import typed_facts
from widerow.sources.tables import stream_lines
from widerow.streaming import plays as streams
from widerow.streaming import watchlists

COLUMNS = ["user_id", "media_id", "primaryTitle", "minutes_left", "last_played_at", "position"]


def land(spark, folder, name, plays, start_id, hour):
    # Made-up plays as (streamid, account, title, clock time, minutes).
    line = '{"streamid": "%s", "user_id": "%s", "media_id": "%s", "timestamp": "2020-10-05 %s:00 UTC", "length_min": "%s"}'
    rows = [(start_id + i, f"{name}.gz", i + 1, datetime.datetime(2020, 10, 6, hour), line % play) for i, play in enumerate(plays)]
    spark.createDataFrame(rows, streams.LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
    time.sleep(0.05)


def test_lists_follow_late_repeated_and_finishing_plays_across_restarts(spark, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    catalog = [("t1", "One", "60"), ("t2", "Two", "90.5"), ("t3", "Three", ""), ("t4", "Four", "0.3")]
    titles = watchlists.titles_with_runtime(spark.createDataFrame(catalog, "media_id string, primaryTitle string, runtimeMinutes string"))
    source, out, checkpoint = tmp_path / "landing", str(tmp_path / "lists"), str(tmp_path / "checkpoint")

    def lists():
        lines = streams.landing_stream(spark, f"{source}/*")
        watchlists.continue_watching_stream(lines, titles, out, checkpoint).awaitTermination()
        rows = watchlists.read_continue_watching(spark, out).collect()
        return {(r.user_id, r.position): (r.media_id, r.minutes_left, r.last_played_at.hour) for r in rows}

    # Of two copies in one delivery the first counts, though they differ; t3 has no runtime, t9 is not in the catalog.
    first = [("s1", "u", "t1", "10:00", "20"), ("s1", "u", "t1", "10:00", "50"), ("s2", "u", "t2", "10:00", "30"), ("s3", "u", "t3", "11:00", "5"), ("s4", "u", "t9", "11:00", "5")]
    land(spark, source, "a", first, 1, 1)
    assert lists() == {("u", 1): ("t1", 40.0, 10), ("u", 2): ("t2", 60.5, 10)}
    # A copy in a later delivery changes nothing; a late play of t1 adds minutes but is not the latest.
    land(spark, source, "b", [("s1", "u", "t1", "10:00", "20"), ("s5", "u", "t1", "08:00", "10"), ("s6", "u", "t2", "12:00", "-1"), ("s7", "", "t2", "12:00", "9")], 10, 2)
    assert lists() == {("u", 1): ("t1", 30.0, 10), ("u", 2): ("t2", 60.5, 10)}
    # t1 is finished and leaves the list. Three tenths of a minute are all of t4, in spite of rounding. Plays without a streamid all count.
    land(spark, source, "c", [("s8", "u", "t1", "13:00", "30"), *[("", "v", "t4", "09:00", "0.1")] * 3, *[("", "v", "t1", "09:00", "1")] * 2], 20, 3)
    expected = {("u", 1): ("t2", 60.5, 10), ("v", 1): ("t1", 58.0, 9)}
    assert lists() == expected
    assert lists() == expected


@pytest.mark.parametrize("folder, chunks", [("sf0.001", 3), ("odd", 2)])
def test_lists_equal_a_plain_count_over_all_plays(spark, data_root, tmp_path, folder, chunks):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tables = os.path.join(data_root, folder)
    lines = stream_lines(spark, tables).select(*streams.LANDING_SCHEMA.fieldNames())
    ordered = lines.withColumn("chunk", F.ntile(chunks).over(Window.orderBy("received_at", "line_id")))
    for c in range(1, chunks + 1):
        ordered.where(F.col("chunk") == c).drop("chunk").coalesce(1).write.parquet(f"{tmp_path}/landing/c{c}")
        time.sleep(0.05)
    catalog = dimension_jobs.latest_media_catalog(spark, tables)
    stream = streams.landing_stream(spark, f"{tmp_path}/landing/*")
    titles = watchlists.titles_with_runtime(catalog)
    watchlists.continue_watching_stream(stream, titles, f"{tmp_path}/lists", f"{tmp_path}/checkpoint").awaitTermination()
    got = watchlists.read_continue_watching(spark, f"{tmp_path}/lists")
    assert got.columns == COLUMNS

    runtimes = {r.media_id: (r.primaryTitle, r.runtime) for r in titles.collect()}
    watched = collections.defaultdict(list)
    for r in typed_facts(dimension_jobs.dedupe_plays_by_streamid(spark, tables)).collect():
        if r.user_id and r.media_id in runtimes and r.media_id and r.played_at and (r.minutes or 0) > 0:
            watched[r.user_id, r.media_id].append((r.minutes, r.played_at))
    lists = collections.defaultdict(list)
    for (user, media), plays in watched.items():
        left = runtimes[media][1] - sum(m for m, _ in plays)
        if left >= 1e-6:
            lists[user].append((max(t for _, t in plays), media, left))
    expected = {}
    for user, entries in lists.items():
        entries.sort(key=lambda e: e[1])
        entries.sort(key=lambda e: e[0], reverse=True)
        expected |= {(user, media): (runtimes[media][0], round(left, 6), at, n) for n, (at, media, left) in enumerate(entries, 1)}
    assert expected and {(r.user_id, r.media_id): (r.primaryTitle, round(r.minutes_left, 6), r.last_played_at, r.position) for r in got.collect()} == expected
