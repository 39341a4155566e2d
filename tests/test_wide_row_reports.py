"""Reports over the wide rows, each against a plain Python count of the same rows."""

import collections
import datetime
import itertools
import math
import os
import re

import pytest
from test_joins import brute_denormalized, prepared_rows

import brute
from widerow.plans import report_jobs

NAMES = brute.PLAY_FIELDS + brute.MEDIA_FIELDS[1:] + brute.USER_FIELDS[1:]
JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC")


def number(text):
    return float(text) if JSON_NUMBER.fullmatch(text) else None


def play_time(text):
    try:
        return datetime.datetime.strptime(text, "%Y-%m-%d %H:%M:%S UTC") if TIME.fullmatch(text) else None
    except ValueError:
        return None


def genres(text):
    return {g.strip(" \t\n\x0b\f\r") for g in text.split(",")} - {""}


def totals(pairs):
    """Per key of (key, row) pairs: rows, minutes (None without any) and distinct viewers."""
    out = {}
    for key, row in pairs:
        entry = out.setdefault(key, [0, [], set()])
        entry[0] += 1
        if row["minutes"] is not None:
            entry[1].append(row["minutes"])
        entry[2].add(row["user_id"])
    return {k: (plays, math.fsum(minutes) if minutes else None, len(users)) for k, (plays, minutes, users) in out.items()}


def assert_same(got, expected):
    """Equal keys and values, floats up to rounding."""
    assert set(got) == set(expected)
    for key, values in expected.items():
        for a, b in zip(got[key], values, strict=True):
            assert a == b or (isinstance(b, float) and math.isclose(a, b, rel_tol=1e-9)), (key, got[key], values)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    prepared = prepared_rows(spark, tables)
    rows = [dict(zip(NAMES, row[3:])) for row in brute_denormalized(prepared)]
    for row in rows:
        row["minutes"] = number(row["length_min"])
    return tables, prepared, rows


def test_top_titles_per_country(spark, case):
    tables, _, rows = case
    counts = collections.defaultdict(collections.Counter)
    for row in rows:
        counts[row["country"]][row["media_id"]] += 1
    expected = {
        (country, rank, media_id, plays)
        for country, titles in counts.items()
        for rank, (media_id, plays) in enumerate(sorted(titles.items(), key=lambda t: (-t[1], t[0].encode()))[:10], 1)
    }
    assert {tuple(r) for r in report_jobs.top_titles_per_country(spark, tables).collect()} == expected


def test_genre_reports(spark, case):
    tables, _, rows = case
    by_genre = [(g, row) for row in rows for g in genres(row["genres"])]
    got = {r["genre"]: (r["plays"], r["minutes"], r["users"]) for r in report_jobs.minutes_by_genre(spark, tables).collect()}
    assert_same(got, totals(by_genre))

    plays = collections.Counter((g, row["media_id"]) for g, row in by_genre)
    levels = collections.defaultdict(set)
    for (genre, _), n in plays.items():
        levels[genre].add(n)
    ranks = {(g, m, n, 1 + sum(other > n for other in levels[g])) for (g, m), n in plays.items()}
    assert {tuple(r) for r in report_jobs.title_rank_within_genre(spark, tables).collect()} == ranks

    minutes = collections.defaultdict(list)
    for genre, row in by_genre:
        if row["minutes"] is not None:
            minutes[row["country"], genre].append(row["minutes"])
    sums = {key: math.fsum(values) for key, values in minutes.items()}
    whole = collections.defaultdict(float)
    for (country, _), value in sums.items():
        whole[country] += value
    shares = {key: (value, value / whole[key[0]] if whole[key[0]] else None) for key, value in sums.items()}
    assert_same({(r["country"], r["genre"]): (r["minutes"], r["share"]) for r in report_jobs.country_genre_share(spark, tables).collect()}, shares)


def test_rollup_and_cube(spark, case):
    tables, _, rows = case
    levels = [((2, r["device_type"], r["os"]), r) for r in rows] + [((1, r["device_type"], None), r) for r in rows] + [((0, None, None), r) for r in rows]
    expected = {key: values[:2] for key, values in totals(levels).items()}
    assert_same({tuple(r)[:3]: tuple(r)[3:] for r in report_jobs.plays_by_device_os_rollup(spark, tables).collect()}, expected)

    cells = []
    for row in rows:
        decade = int(row["birth_year"]) // 10 * 10 if re.fullmatch("[0-9]{4}", row["birth_year"]) else None
        for rolled in itertools.product((0, 1), repeat=3):
            values = (None if gone else value for gone, value in zip(rolled, (row["gender"], row["access"], decade)))
            cells.append(((rolled[0] * 4 + rolled[1] * 2 + rolled[2], *values), row))
    expected = {key: (plays, users) for key, (plays, _, users) in totals(cells).items()}
    got = report_jobs.plays_cube_gender_access_decade(spark, tables).collect()
    assert_same({tuple(r)[:4]: tuple(r)[4:] for r in got}, expected)
    assert len(got) == len(expected)


def test_daily_plays_by_title_type(spark, case):
    tables, _, rows = case
    timed = [((play_time(r["timestamp"]).date(), r["titleType"]), r) for r in rows if play_time(r["timestamp"])]
    got = {(r["play_date"], r["titleType"]): (r["plays"], r["minutes"], r["users"]) for r in report_jobs.daily_plays_by_title_type(spark, tables).collect()}
    assert_same(got, totals(timed))


def test_plays_longer_than_their_title_and_plays_of_unknown_titles(spark, case):
    tables, prepared, _ = case
    plays, media = prepared["stream_lines"], prepared["media_lines"]
    by_id = collections.defaultdict(list)
    for line_id, title in media.items():
        by_id[title[0]].append((line_id, number(title[2])))
    longer = {
        (play_id, media_line, number(play[5]), runtime)
        for play_id, play in plays.items()
        for media_line, runtime in by_id[play[3]]
        if runtime is not None and number(play[5]) is not None and number(play[5]) > runtime
    }
    assert {tuple(r) for r in report_jobs.plays_exceeding_runtime(spark, tables).collect()} == longer

    known = {title[0] for title in media.values()}
    unknown = collections.defaultdict(list)
    for play in plays.values():
        if play[3] not in known:
            unknown[play[3]].append(play[2])
    expected = {(media_id, len(users), len(set(users))) for media_id, users in unknown.items()}
    assert {tuple(r) for r in report_jobs.unknown_media_ids(spark, tables).collect()} == expected
