import collections
import gzip
import json
import os

import pytest
from frames import lines_frame

import brute
from widerow.functions.jsontext import compact_json, decode, make_decoder, whole_record
from widerow.operators.records import document, join_json_datasets, join_records, merged_json
from widerow.plans import denormalize as denorm
from widerow.plans import feeds, join_jobs
from widerow.sources.jsonl import read_json_records, read_lines, write_json_lines, write_lines
from widerow.sources.tables import landing


def write_gz(folder, lines):
    os.makedirs(folder)
    for k, part in enumerate((lines[::2], lines[1::2])):
        with gzip.open(f"{folder}/part-{k}.json.gz", "wt", encoding="utf-8", newline="") as f:
            f.writelines(line + "\n" for line in part)
    return f"{folder}/*.gz"


def without_nulls(value):
    """A value as the joins write it, by Python's own reader."""
    if isinstance(value, dict):
        return {k: without_nulls(v) for k, v in value.items() if v is not None}
    return [without_nulls(v) for v in value] if isinstance(value, list) else value


# Made-up records with nested values, odd names, repeated names and white space.
LEFT = [
    '{"k": "a", "x": 1.50, "n": {"z": [1, null, {"b": null, "a": 2}], "b": "q\\"\\\\"}, "gone": 1, "kept": [ ]}',
    '{"k":7,"é":"\\u00e9\\u0001","deep":' + "[" * 3000 + "]" * 3000 + "}",
    '{"k": "", "a": {}}',
    '{"x": 1}',
]
RIGHT = ['{"gone": null, "x": {"y": 1e5}, "k": ["a"]}', '{"k": "7", "k": 7}', '\t{"k": "",\r "a": ""}\r', '{"k": "b"}', '{"k": "a", "t": true}']


def test_merged_records_keep_nested_values(spark, tmp_path):
    out = str(tmp_path / "out")
    join_json_datasets(spark, write_gz(f"{tmp_path}/left", LEFT), write_gz(f"{tmp_path}/right", RIGHT), "k", out)
    lines = sorted(r.line for r in read_lines(spark, f"{out}/*.gz").collect())
    assert lines == sorted(
        [
            '{"k":["a"],"kept":[],"n":{"b":"q\\"\\\\","z":[1,null,{"a":2}]},"x":{"y":1e5}}',
            '{"gone":1,"k":"a","kept":[],"n":{"b":"q\\"\\\\","z":[1,null,{"a":2}]},"t":true,"x":1.50}',
            '{"deep":' + "[" * 3000 + "]" * 3000 + ',"k":7,"é":"é\\u0001"}',
            '{"a":"","k":""}',
        ]
    )


@pytest.mark.parametrize("bad", ["[1]", "{", '{"k": null}', '{"k": {"a": 1}}', "null", ""])
def test_bad_lines_fail_without_output(spark, tmp_path, bad):
    # The other dataset is empty, so that only the check can find the bad line.
    out = str(tmp_path / "out")
    with pytest.raises(Exception, match="rejected line"):
        join_json_datasets(spark, write_gz(f"{tmp_path}/left", [bad]), write_gz(f"{tmp_path}/right", []), "k", out)
    assert not os.path.exists(out)


def test_compact_json_reads_back_equal(spark, small_dir):
    for table in ("stream_lines", "media_lines", "user_lines"):
        for (line,) in landing(spark, small_dir, table).select("line").collect():
            if brute.parse(line)[0] == "ok":
                assert json.loads(compact_json(decode(line, make_decoder()))) == without_nulls(json.loads(line))


def test_json_merge_needs_names_and_json_only(spark):
    pair = spark.createDataFrame([('{"b": 1.50, "a": [1], "c": 2}', '{"c": null, "a": "x"}')], "l string, r string")
    docs = pair.select(*[whole_record(c).alias(c) for c in ("l", "r")]).select(*[document(c, ["json"]).alias(c) for c in ("l", "r")])
    assert docs.schema["l"].dataType.elementType.fieldNames() == ["name", "json"]
    assert docs.select(merged_json("l", "r").alias("line")).first().line == '{"a":"x","b":1.50}'


def test_joined_records_carry_what_is_asked_for(spark):
    left = lines_frame(spark, ['{"k": "a", "x": 1, "y": [2], "gone": 1}']).withColumnRenamed("line_id", "left_id")
    right = lines_frame(spark, ['{"k": ["a"], "x": "", "gone": null}', '{"k": "b"}']).withColumnRenamed("line_id", "right_id")
    whole = join_records(left, right, "k", "left_id", "right_id").first().doc
    assert [tuple(m) for m in whole] == [
        ("y", "left", "array", None, '"y":[2]'), ("k", "right", "array", None, '"k":["a"]'), ("x", "right", "string", "", '"x":""')
    ]
    short = join_records(left, right, "k", "left_id", "right_id", ["kind", "text"]).first().doc
    assert [tuple(m) for m in short] == [tuple(m)[:4] for m in whole]


def test_merge_records_match_plain_merge(spark, small_dir):
    lines = {t: {r.line_id: r.line for r in landing(spark, small_dir, t).collect()} for t in ("stream_lines", "media_lines")}
    found = collections.defaultdict(dict)
    for r in join_jobs.merge_records(spark, small_dir).collect():
        found[r.media_line_id, r.play_line_id][r.name] = (r.side, r.value_text)
    pairs = {(r.media_line_id, r.play_line_id) for r in join_jobs.join_media_plays(spark, small_dir).collect()}
    assert found.keys() == pairs
    for title, play in pairs:
        left, right = brute.parse(lines["media_lines"][title])[1], brute.parse(lines["stream_lines"][play])[1]
        whole = {n: ("left", v) for n, v in left.items()} | {n: ("right", v) for n, v in right.items()}
        expected = {n: (side, None if isinstance(v, (list, tuple)) else brute.field_text(v)) for n, (side, v) in whole.items() if v is not None}
        assert found[title, play] == expected


def test_lines_end_at_line_feeds_only(spark, tmp_path):
    lines = ["a\rb", "", " \r", "é\u2028x\x0b", "last"]
    assert sorted(r.line for r in read_lines(spark, write_gz(f"{tmp_path}/in", lines)).collect()) == sorted(lines)
    write_lines(spark.createDataFrame([(line,) for line in lines], "line string"), f"{tmp_path}/out")
    assert sorted(r.line for r in read_lines(spark, f"{tmp_path}/out").collect()) == sorted(lines)


def test_denormalize_reads_lines_with_carriage_returns(spark, tmp_path):
    feeds_lines = {
        "plays": ['{"user_id": "u",\r "media_id": "m"}\r', '{"user_id": "u", "media_id": "m", "os": "a\\rb"}'],
        "media": ['{"media_id": "m",\r"primaryTitle": "One"}'],
        "users": ['{"user_id": "u"}\r'],
    }
    paths = [write_gz(f"{tmp_path}/{name}", lines) for name, lines in feeds_lines.items()]
    denorm.denormalize(spark, *paths, f"{tmp_path}/out")
    plays, media, users = (lines_frame(spark, lines) for lines in feeds_lines.values())
    rows = denorm.denormalized_rows(feeds.prepare_plays(plays), feeds.prepare_media(media), feeds.prepare_users(users)).select(*feeds.DENORM_FIELDS)
    assert rows.count() == 2
    assert sorted(denorm.read_denormalized(spark, f"{tmp_path}/out").collect()) == sorted(rows.collect())


def test_json_lines_read_back_and_never_replace_a_folder(spark, tmp_path):
    rows = spark.createDataFrame([("a\rb\n", "", 1), ('"\\', None, 2)], "x string, y string, n long")
    write_json_lines(rows, f"{tmp_path}/out")
    assert sorted(read_json_records(spark, f"{tmp_path}/out", rows.schema).collect()) == sorted(rows.collect())
    with pytest.raises(Exception, match="already exists"):
        write_json_lines(rows, f"{tmp_path}/out")
