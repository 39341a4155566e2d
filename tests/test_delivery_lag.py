import os
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from frames import lines_frame
from widerow.plans.audit_jobs import delivery_lag_by_producer
from widerow.sources.tables import stream_lines

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros(df, *columns):
    return df.select(*(F.unix_micros(c).alias(c) if c in ("window_start", "first_received_at", "received_at") else c for c in columns)).collect()


def plain_lags(rows):
    first = {}
    for name, received in rows:
        found = re.fullmatch(r"streams/(\d{4}-\d\d-\d\d)/streams-(\d{4}-\d\d-\d\d)T(00|06|12|18)-(p\d{3})\.json\.gz", name or "", re.ASCII)
        if found and found[1] == found[2]:
            try:
                start = datetime.fromisoformat(f"{found[1]}T{found[3]}:00:00+00:00")
            except ValueError:
                continue
            key = found[4], (start - EPOCH) // timedelta(microseconds=1)
            first[key] = min(first.get(key, received), received)
    step = 6 * 3600 * 10**6
    starts = [start for _, start in first]
    windows = range(min(starts), max(starts) + 1, step) if starts else []
    lag = {key: (t - key[1] - step) / 60e6 for key, t in first.items()}
    return {(p, w): (first.get((p, w)), lag.get((p, w))) for p in {p for p, _ in first} for w in windows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lags_match_a_plain_count(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = micros(delivery_lag_by_producer(spark, tables), "producer", "window_start", "first_received_at", "lag_minutes")
    expected = plain_lags([tuple(r) for r in micros(stream_lines(spark, tables), "source_file", "received_at")])
    assert len(rows) == len(expected)
    assert {(r[0], r[1]): (r[2], pytest.approx(r[3]) if r[3] is not None else None) for r in rows} == expected


def test_missing_windows_and_odd_names(spark, tmp_path):
    # Made-up file names: two windows of one producer with a gap between them, and names that are not play files.
    names = [
        "streams/2020-10-05/streams-2020-10-05T00-p001.json.gz",
        "streams/2020-10-05/streams-2020-10-05T12-p001.json.gz",
        "streams/2020-10-05/streams-2020-10-06T00-p002.json.gz",
        "streams/2020-02-30/streams-2020-02-30T00-p003.json.gz",
        "other",
    ]
    frames = [lines_frame(spark, ["x"], source_file=name, received_at="2020-10-05 07:00:00") for name in names]
    table = frames[0]
    for frame in frames[1:]:
        table = table.unionByName(frame)
    table.write.parquet(str(tmp_path / "a" / "stream_lines.parquet"))
    rows = delivery_lag_by_producer(spark, str(tmp_path / "a")).orderBy("window_start").collect()
    assert [(r.producer, r.lag_minutes is None) for r in rows] == [("p001", False), ("p001", True), ("p001", False)]
    assert rows[0].lag_minutes - rows[2].lag_minutes == 720
    table.where("source_file = 'other'").write.parquet(str(tmp_path / "b" / "stream_lines.parquet"))
    assert delivery_lag_by_producer(spark, str(tmp_path / "b")).count() == 0
