import collections
import math
import os
import re

import pytest
from test_joins import brute_denormalized, prepared_rows

from widerow.plans import join_jobs, report_jobs

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def minutes_of(text):
    return float(text) if JSON_NUMBER.fullmatch(text) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    tables = os.path.join(data_root, request.param)
    return tables, prepared_rows(spark, tables)


def test_plays_per_title_matches_a_plain_count(spark, case):
    tables, prep = case
    plays, minutes, users = collections.Counter(), {}, collections.defaultdict(set)
    for row in brute_denormalized(prep):
        fields = row[3:]
        media_id, user_id, m = fields[3], fields[2], minutes_of(fields[5])
        plays[media_id] += 1
        users[media_id].add(user_id)
        if m is not None:
            minutes[media_id] = minutes.get(media_id, 0.0) + m
    got = {r["media_id"]: r for r in report_jobs.plays_per_title(spark, tables).collect()}
    assert set(got) == set(plays)
    for key, r in got.items():
        assert r["plays"] == plays[key] and r["users"] == len(users[key])
        if key in minutes:
            assert math.isclose(r["minutes"], minutes[key], rel_tol=1e-9)
        else:
            assert r["minutes"] is None


def test_unmatched_rows_match_plain_set_checks(spark, case):
    tables, prep = case
    plays, media, users = prep["stream_lines"], prep["media_lines"], prep["user_lines"]
    play_media = {p[3] for p in plays.values()}
    play_users = {p[2] for p in plays.values()}
    media_ids = {m[0] for m in media.values()}
    user_ids = {u[0] for u in users.values()}

    assert sorted(r["media_line_id"] for r in join_jobs.titles_without_plays(spark, tables).collect()) == sorted(
        k for k, m in media.items() if m[0] not in play_media
    )
    assert sorted(r["user_line_id"] for r in join_jobs.users_without_plays(spark, tables).collect()) == sorted(
        k for k, u in users.items() if u[0] not in play_users
    )
    orphans = {r["play_line_id"]: (r["missing_media"], r["missing_user"]) for r in join_jobs.orphan_plays(spark, tables).collect()}
    expected = {k: (p[3] not in media_ids, p[2] not in user_ids) for k, p in plays.items() if p[3] not in media_ids or p[2] not in user_ids}
    assert orphans == expected

    left = collections.Counter((r["play_line_id"], r["matched"]) for r in join_jobs.plays_left_join_media(spark, tables).collect())
    by_media = collections.Counter(m[0] for m in media.values())
    expected_left = collections.Counter()
    for k, p in plays.items():
        if by_media[p[3]]:
            expected_left[(k, True)] += by_media[p[3]]
        else:
            expected_left[(k, False)] += 1
    assert left == expected_left


def test_join_fanout_audit_matches_plain_counts(spark, case):
    tables, prep = case
    plays = collections.Counter(p[3] for p in prep["stream_lines"].values())
    media = collections.Counter(m[0] for m in prep["media_lines"].values())
    output = collections.Counter(row[3:][3] for row in brute_denormalized(prep))
    expected = {k: (plays[k], media[k], plays[k] * media[k], output[k]) for k in set(plays) | set(media)}
    got = {r["media_id"]: (r["plays"], r["media_rows"], r["media_play_rows"], r["output_rows"]) for r in report_jobs.join_fanout_audit(spark, tables).collect()}
    assert got == expected
