"""Record, play and dimension jobs, each against a plain Python reading of the same lines."""

import collections
import datetime
import json
import math
import os

import pytest
from pyspark.errors import AnalysisException
from test_wide_row_reports import assert_same, genres, number, play_time

import brute
from widerow.plans import audit_jobs, dimension_jobs, feed_jobs, play_jobs
from widerow.sources.jsonl import read_lines, write_lines
from widerow.sources.tables import FEEDS, landing

FIELDS = dict(zip(FEEDS, (brute.PLAY_FIELDS, brute.MEDIA_FIELDS, brute.USER_FIELDS)))


def kind_and_text(value):
    if value is None:
        return "null", None
    if isinstance(value, bool):
        return "boolean", str(value).lower()
    if isinstance(value, brute.Num):
        return "number", str(value)
    if isinstance(value, str):
        return "string", value
    return ("object" if isinstance(value, tuple) else "array"), None


def seconds(utc):
    """Seconds since 1970 of a time in UTC that carries no zone."""
    return utc.replace(tzinfo=datetime.timezone.utc).timestamp()


def text_of(record, name):
    return (brute.field_text(record[name]) or "") if name in record else ""


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    """The folder, every landing row, the records of object lines and those of accepted lines, by table and line id."""
    tables = os.path.join(data_root, request.param)
    rows = {t: {r["line_id"]: r for r in landing(spark, tables, t).collect()} for t in FEEDS}
    objects = {t: {k: brute.parse(r["line"])[1] for k, r in rows[t].items() if brute.parse(r["line"])[0] == "ok"} for t in FEEDS}
    accepted = {t: {k: rec for k, rec in objects[t].items() if brute.check(rows[t][k]["line"], FIELDS[t])[0] is None} for t in FEEDS}
    return tables, rows, objects, accepted


def test_field_operators(spark, case):
    tables, rows, objects, accepted = case
    plays, titles, users = (accepted[t] for t in FEEDS)

    chosen = ["streamid", "app_version", "media_id"]
    picked = {
        (k, *[text_of(rec, n) for n in chosen])
        for k, rec in objects["stream_lines"].items()
        if brute.check(rows["stream_lines"][k]["line"], chosen)[0] is None
    }
    assert {tuple(r) for r in feed_jobs.select_fields(spark, tables).collect()} == picked

    names = ["user_id", "gender", "nickname"]
    filled = {(k, *[text_of(rec, n) for n in names], sum(n not in rec for n in names)) for k, rec in users.items()}
    assert {tuple(r) for r in feed_jobs.fill_missing_fields(spark, tables).collect()} == filled

    names = ["runtimeMinutes", "startYear", "genres"]
    kinds = {
        (k, *[text_of(rec, n) for n in names], kind_and_text(rec["runtimeMinutes"])[0] if "runtimeMinutes" in rec else "absent")
        for k, rec in titles.items()
    }
    assert {tuple(r) for r in feed_jobs.stringify_fields(spark, tables).collect()} == kinds

    keyed = {
        (k, brute.field_text(rec["media_id"]), rows["stream_lines"][k]["line"])
        for k, rec in objects["stream_lines"].items()
        if "media_id" in rec and brute.field_text(rec["media_id"]) is not None
    }
    assert {tuple(r) for r in feed_jobs.key_by_field(spark, tables).collect()} == keyed

    members = {(k, name, *kind_and_text(value)) for k, rec in objects["user_lines"].items() for name, value in rec.items()}
    assert {tuple(r) for r in feed_jobs.parse_json_records(spark, tables).collect()} == members

    written = {r["line_id"]: r["json"] for r in feed_jobs.serialize_json_records(spark, tables).collect()}
    assert {k: json.loads(text, object_pairs_hook=list) for k, text in written.items()} == {
        k: [(n, text_of(rec, n)) for n in brute.USER_FIELDS] for k, rec in users.items()
    }
    assert not any("\n" in text for text in written.values())


def test_play_reports(spark, case):
    tables, rows, _, accepted = case
    plays = accepted["stream_lines"]
    times = {k: play_time(text_of(rec, "timestamp")) for k, rec in plays.items()}

    bad = {(k, text_of(rec, "timestamp")) for k, rec in plays.items() if times[k] is None}
    assert {tuple(r) for r in play_jobs.bad_timestamp_plays(spark, tables).collect()} == bad

    by_user, by_hour = collections.defaultdict(list), collections.defaultdict(list)
    for k, rec in plays.items():
        by_user[text_of(rec, "user_id")].append(k)
        if times[k]:
            by_hour[times[k].isoweekday(), times[k].hour].append(text_of(rec, "user_id"))
    summary = {}
    for user, ids in by_user.items():
        minutes = [m for k in ids if (m := number(text_of(plays[k], "length_min"))) is not None]
        summary[user] = (len(ids), math.fsum(minutes) if minutes else None, len({text_of(plays[k], "media_id") for k in ids}))
    got = play_jobs.user_watch_summary(spark, tables).collect()
    assert_same({r["user_id"]: (r["plays"], r["minutes"], r["titles"]) for r in got}, summary)
    for r in got:
        played = [seconds(times[k]) for k in by_user[r["user_id"]] if times[k]]
        ends = r["first_played_at"], r["last_played_at"]
        assert [t and t.timestamp() for t in ends] == ([min(played), max(played)] if played else [None, None])

    hours = {(weekday, hour, len(users), len(set(users))) for (weekday, hour), users in by_hour.items()}
    assert {tuple(r) for r in play_jobs.hourly_play_histogram(spark, tables).collect()} == hours

    delays = collections.defaultdict(list)
    for k, played in times.items():
        if played:
            landed = rows["stream_lines"][k]["received_at"].timestamp()
            day = datetime.datetime.fromtimestamp(landed, datetime.timezone.utc).date()
            delays[day].append((landed - seconds(played)) / 3600)
    late = {day: (len(d), sum(h > play_jobs.LATE_AFTER_HOURS for h in d), max(d)) for day, d in delays.items()}
    assert_same({r["delivery_date"]: tuple(r)[1:] for r in play_jobs.late_plays_report(spark, tables).collect()}, late)


def test_dimension_reports(spark, case):
    tables, rows, _, accepted = case
    plays, titles, users = (accepted[t] for t in FEEDS)

    bridge = {(k, text_of(rec, "media_id"), g) for k, rec in titles.items() for g in genres(text_of(rec, "genres"))}
    assert {tuple(r) for r in dimension_jobs.media_genre_bridge(spark, tables).collect()} == bridge

    repeated = set()
    for table, key in (("media_lines", "media_id"), ("user_lines", "user_id")):
        versions = collections.defaultdict(list)
        for rec in accepted[table].values():
            versions[text_of(rec, key)].append(tuple(text_of(rec, n) for n in FIELDS[table]))
        repeated |= {(table, k, len(v), len(set(v))) for k, v in versions.items() if len(v) > 1}
    assert {tuple(r) for r in dimension_jobs.duplicate_dimension_keys(spark, tables).collect()} == repeated

    first = collections.defaultdict(dict)
    for table, key in (("media_lines", "media_id"), ("user_lines", "user_id")):
        for k, rec in accepted[table].items():
            landed, text = rows[table][k]["received_at"], text_of(rec, key)
            first[table][text] = min(landed, first[table].get(text, landed))
    early = set()
    for k, rec in plays.items():
        landed, title, user = rows["stream_lines"][k]["received_at"], text_of(rec, "media_id"), text_of(rec, "user_id")
        arrivals = first["media_lines"].get(title), first["user_lines"].get(user)
        if any(a and a > landed for a in arrivals):
            early.add((k, landed, title, arrivals[0], user, arrivals[1]))
    assert {tuple(r) for r in dimension_jobs.plays_before_dimension_arrival(spark, tables).collect()} == early

    history, lines = set(), collections.defaultdict(list)
    for k, rec in users.items():
        lines[text_of(rec, "user_id")].append((rows["user_lines"][k]["received_at"], k, tuple(text_of(rec, n) for n in brute.USER_FIELDS[1:])))
    for user, versions in lines.items():
        versions.sort()
        changes = [v for i, v in enumerate(versions) if i == 0 or v[2] != versions[i - 1][2]]
        ends = [v[0] for v in changes[1:]] + [None]
        history |= {(user, k, *values, start, end) for (start, k, values), end in zip(changes, ends)}
    columns = ["user_id", "line_id", *brute.USER_FIELDS[1:], "valid_from", "valid_to"]
    assert {tuple(r) for r in dimension_jobs.user_profile_history(spark, tables).select(columns).collect()} == history


def test_line_reports(spark, case):
    tables, rows, objects, _ = case
    copies = collections.defaultdict(list)
    for k, rec in objects["stream_lines"].items():
        kind, text = kind_and_text(rec.get("streamid"))
        if kind == "string":
            copies[text].append(rows["stream_lines"][k])
    expected = {(s, len(c), len({r["line"] for r in c}), len({r["source_file"] for r in c})) for s, c in copies.items() if len(c) > 1}
    assert {tuple(r) for r in audit_jobs.duplicate_play_lines(spark, tables).collect()} == expected

    twice, unknown = set(), collections.defaultdict(list)
    for table in FEEDS:
        for k, rec in objects[table].items():
            names = collections.Counter(name for name, _ in json.loads(rows[table][k]["line"], object_pairs_hook=Pairs))
            twice |= {(table, k, name, n, brute.field_text(rec[name])) for name, n in names.items() if n > 1}
            for name in set(rec) - set(audit_jobs.KNOWN_FIELDS[table]):
                unknown[table, name].append(rows[table][k]["received_at"])
    assert {tuple(r) for r in audit_jobs.repeated_name_lines(spark, tables).collect()} == twice
    assert {tuple(r) for r in audit_jobs.unknown_fields_report(spark, tables).collect()} == {
        (*key, len(times), min(times), max(times)) for key, times in unknown.items()
    }


class Pairs(list):
    """A JSON object as its pairs, repeats included."""


def test_line_files_keep_every_line_and_refuse_wrong_folders(spark, tmp_path):
    # Made-up lines: blank, padded, not JSON, and text beyond ASCII.
    lines = ["", "  padded  ", '{"a": 1}', "not json", "né 漢字 🎬", ""]
    folder = str(tmp_path / "lines")
    write_lines(spark.createDataFrame([(t,) for t in lines], "line string"), folder)
    assert sorted(r["line"] for r in read_lines(spark, folder + "/*.gz").collect()) == sorted(lines)
    with pytest.raises(AnalysisException):
        write_lines(spark.createDataFrame([("x",)], "line string"), folder)
    with pytest.raises(AnalysisException):
        read_lines(spark, str(tmp_path / "nothing-*.gz")).collect()
