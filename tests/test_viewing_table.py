import datetime
import os

import pytest
from pyspark.sql import functions as F

from widerow.plans import dimension_jobs
from widerow.plans.play_jobs import typed_play_facts
from widerow.plans.viewing_table import publish, publish_viewing_table, read_viewing_table, viewing_rows

FIELDS = "message version user_id media_id timestamp length_min device_type os primaryTitle runtimeMinutes startYear genres titleType country gender birth_year access"


def wide(spark, plays):
    """Made-up wide rows from ``{play_line_id: changed fields}``."""
    names = FIELDS.split()
    rows = [(k, *[fields.get(n, "") for n in names]) for k, fields in plays.items()]
    return spark.createDataFrame(rows, "play_line_id long, " + ", ".join(f"{n} string" for n in names))


def files(path):
    """The data files of each day."""
    return {day: {f for f in os.listdir(f"{path}/{day}") if f.endswith(".parquet")} for day in os.listdir(path) if day.startswith("play_date=")}


def test_typed_fields(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    fields = {"timestamp": "2020-10-05 23:59:59 UTC", "length_min": "12.50", "runtimeMinutes": "x", "startYear": "1999", "birth_year": "1986?", "genres": " Drama,Crime ,,Drama,crime"}
    one, two = viewing_rows(wide(spark, {1: fields, 2: {"timestamp": "2020-10-05"}})).orderBy("play_line_id").collect()
    assert (one.play_date, one.minutes, one.runtime_minutes, one.start_year, one.birth_year) == (datetime.date(2020, 10, 5), 12.5, None, 1999, None)
    assert one.played_at == datetime.datetime(2020, 10, 5, 23, 59, 59) and one.genres == ["Drama", "Crime", "crime"]
    assert (two.play_date, two.played_at, two.minutes, two.genres) == (None, None, None, [])


def test_a_run_rewrites_only_the_days_that_change(spark, tmp_path):
    path = str(tmp_path / "table")

    def day(k):
        return {"timestamp": f"2020-10-0{k} 12:00:00 UTC"}

    def run(plays):
        days = publish(viewing_rows(wide(spark, plays)), path)
        assert {r.play_line_id for r in read_viewing_table(spark, path).collect()} == set(plays)
        return [str(d) for d in days], files(path)

    plays = {1: day(1), 2: day(2), 3: day(3), 4: {}}
    _, first = run(plays)
    assert len(first) == 4
    assert run(plays) == ([], first)

    days, late = run(plays | {5: day(2)})
    assert days == ["2020-10-02"]
    assert {d for d in late if late[d] != first[d]} == {"play_date=2020-10-02"}

    days, moved = run({1: day(1), 2: day(2) | {"primaryTitle": "New"}, 5: day(2), 3: {}, 6: day(4)})
    assert days == ["2020-10-02", "2020-10-03", "2020-10-04", "None"]
    assert moved["play_date=2020-10-01"] == first["play_date=2020-10-01"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_plays_match_their_sources(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    rows = {r.play_line_id: r for r in publish_viewing_table(spark, tables).collect()}
    current = {r.play_line_id: r for r in dimension_jobs.denormalize_current_dimensions(spark, tables).collect()}
    once = {r.line_id for r in dimension_jobs.dedupe_plays_by_streamid(spark, tables).collect()}
    facts = {r.play_line_id: r for r in typed_play_facts(spark, tables).collect()}
    assert rows.keys() == current.keys() & once
    for k, row in rows.items():
        assert (row.played_at, row.minutes) == (facts[k].played_at, facts[k].minutes)
        assert all(row[c] == current[k][c] for c in ("user_id", "media_id", "primaryTitle", "country", "access"))
        assert row.start_year == (int(current[k].startYear) if len(current[k].startYear) == 4 and current[k].startYear.isdigit() else None)
