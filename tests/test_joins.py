import collections
import gzip
import os

import pytest
from frames import lines_frame

import brute
from widerow.operators import records
from widerow.plans import denormalize as denorm
from widerow.plans import join_jobs
from widerow.sources.tables import landing


def prepared_rows(spark, tables):
    out = {}
    for table, fields in [("stream_lines", brute.PLAY_FIELDS), ("media_lines", brute.MEDIA_FIELDS), ("user_lines", brute.USER_FIELDS)]:
        rows = [(r["line_id"], r["line"]) for r in landing(spark, tables, table).select("line_id", "line").collect()]
        out[table] = brute.prepare(rows, fields)
    return out


def brute_denormalized(prep):
    media_by = collections.defaultdict(list)
    for mid, m in prep["media_lines"].items():
        media_by[m[0]].append((mid, m))
    users_by = collections.defaultdict(list)
    for uid, u in prep["user_lines"].items():
        users_by[u[0]].append((uid, u))
    rows = []
    for pid, p in prep["stream_lines"].items():
        for mid, m in media_by[p[3]]:
            for uid, u in users_by[p[2]]:
                rows.append((pid, mid, uid) + p + m[1:] + u[1:])
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_join_users_plays_matches_nested_loops(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = collections.Counter(brute_denormalized(prepared_rows(spark, tables)))
    got = collections.Counter(tuple(r) for r in join_jobs.join_users_plays(spark, tables).collect())
    assert got == expected


def test_cogroup_pairs_equal_join_pairs(spark, small_dir):
    pairs = {(r["media_line_id"], r["play_line_id"]) for r in join_jobs.expand_cogroup_pairs(spark, small_dir).collect()}
    joined = {(r["media_line_id"], r["play_line_id"]) for r in join_jobs.join_media_plays(spark, small_dir).collect()}
    assert pairs == joined
    groups = join_jobs.cogroup_by_key(spark, small_dir).collect()
    assert len({g["key"] for g in groups}) == len(groups)
    titles, plays = collections.defaultdict(list), collections.defaultdict(list)
    prep = prepared_rows(spark, small_dir)
    for bags, rows, place in ((titles, prep["media_lines"], 0), (plays, prep["stream_lines"], 3)):
        for line_id, fields in sorted(rows.items()):
            bags[fields[place]].append(line_id)
    assert {g["key"]: (g["media_line_ids"], g["play_line_ids"]) for g in groups} == {k: (titles[k], plays[k]) for k in {*titles, *plays}}


def test_merge_right_wins_and_nulls_drop(spark):
    # Made-up records: the right side wins a clash even with '' or null.
    left = lines_frame(spark, ['{"k": "a", "x": 1, "y": "keep", "z": "gone", "n": {"a": 1}, "w": null}'])
    right = lines_frame(spark, ['{"k": "a", "x": "", "z": null, "v": [1]}'], start_id=10)
    joined = records.join_records(left.select("line_id", "line"), right.select("line_id", "line").withColumnRenamed("line_id", "rid"), "k", "line_id", "rid")
    row = joined.collect()[0]
    merged = {m["name"]: (m["side"], m["kind"], m["text"]) for m in row["doc"]}
    assert merged == {
        "k": ("right", "string", "a"),
        "x": ("right", "string", ""),
        "y": ("left", "string", "keep"),
        "n": ("left", "object", None),
        "v": ("right", "array", None),
    }


def test_join_records_drops_keyless_and_matches_text(spark):
    # Made-up records: numbers match their text, '' matches '', absent keys drop out.
    left = lines_frame(spark, ['{"k": 7}', '{"k": ""}', '{"x": 1}', '{"k": "07"}', '{"k": null}'])
    right = lines_frame(spark, ['{"k": "7"}', '{"k": ""}', '{"y": 2}', '{"k": 7.0}'], start_id=10).withColumnRenamed("line_id", "rid")
    pairs = {(r["line_id"], r["rid"]) for r in records.join_records(left, right, "k", "line_id", "rid").collect()}
    assert pairs == {(1, 10), (2, 11)}


def _write_gz(path, lines):
    os.makedirs(path, exist_ok=True)
    with gzip.open(os.path.join(path, "part-0.json.gz"), "wt", encoding="utf-8") as f:
        for line in lines:
            f.write(line + "\n")


def test_denormalize_files(spark, tmp_path):
    # Made-up feeds: a keyless play joins the keyless title, repeated title rows multiply plays.
    _write_gz(str(tmp_path / "plays"), [
        '{"user_id": "u1", "media_id": "m1", "length_min": 12.50, "os": "iOS"}',
        '{"user_id": "u1", "media_id": "m2"}',
        '{"user_id": "u1"}',
        '{"user_id": "u9", "media_id": "m1"}',
    ])
    _write_gz(str(tmp_path / "media"), ['{"media_id": "m1", "primaryTitle": "One"}', '{"media_id": "m1", "primaryTitle": "Uno"}', '{"primaryTitle": "None"}'])
    _write_gz(str(tmp_path / "users"), ['{"user_id": "u1", "country": "US"}'])
    out = str(tmp_path / "out")
    denorm.denormalize(spark, str(tmp_path / "plays/*.gz"), str(tmp_path / "media/*.gz"), str(tmp_path / "users/*.gz"), out)
    rows = denorm.read_denormalized(spark, out).collect()
    got = collections.Counter((r["media_id"], r["primaryTitle"], r["length_min"], r["country"], r["os"]) for r in rows)
    assert got == collections.Counter({("m1", "One", "12.50", "US", "iOS"): 1, ("m1", "Uno", "12.50", "US", "iOS"): 1, ("", "None", "", "US", ""): 1})
    assert all(v is not None for r in rows for v in r)


def test_denormalize_fails_on_bad_line_without_output(spark, tmp_path):
    _write_gz(str(tmp_path / "plays"), ['{"user_id": "u1", "media_id": "m1"}', '{"user_id": null}'])
    _write_gz(str(tmp_path / "media"), ['{"media_id": "m1"}'])
    _write_gz(str(tmp_path / "users"), ['{"user_id": "u1"}'])
    out = str(tmp_path / "out")
    with pytest.raises(Exception):
        denorm.denormalize(spark, str(tmp_path / "plays/*.gz"), str(tmp_path / "media/*.gz"), str(tmp_path / "users/*.gz"), out)
    assert not os.path.exists(out) or not any(n.startswith("part-") for n in os.listdir(out))
