import json
import random
import tracemalloc

import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from frames import lines_frame
from widerow.functions import jsontext, typed
from widerow.functions.jsontext import decode_nested, make_decoder
from widerow.plans import denormalize, feeds
from widerow.sources.jsonl import write_lines

DEPTH = 20_000


def test_nested_decoder_agrees_with_the_plain_one():
    # Made-up lines, whole and with one character changed, so that many are not JSON.
    rng = random.Random(4)
    base = ['{"a":[1,2.50,-0,{"b":null,"b":"x\\u00e9\\n"}],"c":{},"d":[] , "e":true}', "[]", '"s"', " 12e5 ", '{"a":"b"}', '[[],[{"x":[false]}]]', ""]
    for _ in range(20_000):
        text = rng.choice(base)
        if text and rng.random() < 0.9:
            k = rng.randrange(len(text))
            text = text[:k] + rng.choice(['"', ",", ":", "[", "]", "{", "}", "1", "0", "\\", " ", "", "\t", "a"]) + text[k + 1 :]
        try:
            expected = make_decoder().decode(text)
        except ValueError:
            with pytest.raises(ValueError):
                decode_nested(text)
        else:
            assert decode_nested(text) == expected


def test_deeply_nested_fields_are_ordinary_fields(spark):
    deep = '{"user_id":"u","country":"US","extra":' + '{"a":[' * DEPTH + "]}" * DEPTH + "}"
    lines = lines_frame(spark, [deep, deep[:-1], json.dumps({"user_id": "v"})])
    assert sorted(r.user_id for r in feeds.prepare(lines, feeds.USER_FIELDS).collect()) == ["u", "v"]
    docs = feeds.with_doc(lines).select(jsontext.is_object(F.col("doc")).alias("ok")).collect()
    assert [r.ok for r in docs].count(True) == 2


def test_texts_with_a_final_line_break_are_not_typed(spark):
    row = spark.createDataFrame([("12\n", "1986\n", "2020-10-05 18:03:04 UTC\n")], "n string, y string, t string").select(
        typed.json_number("n"), typed.four_digit_int("y"), typed.event_time("t")
    )
    assert tuple(row.first()) == (None, None, None)


@pytest.mark.parametrize("bad", ["plays", "media", "users"])
def test_a_bad_line_fails_the_run_beside_empty_feeds(spark, tmp_path, bad):
    for feed in ("plays", "media", "users"):
        write_lines(spark.createDataFrame([("oops",)] if feed == bad else [], "line string"), str(tmp_path / feed))
    with pytest.raises(Exception, match="rejected"):
        denormalize.denormalize(spark, *(str(tmp_path / feed) for feed in ("plays", "media", "users")), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_parsing_a_batch_takes_little_memory():
    # Made-up lines of ten members each.
    lines = pa.array([json.dumps({f"name{k}": f"{k}-{n:030d}" for k in range(10)}) for n in range(10_000)])
    tracemalloc.start()
    parsed = jsontext.parse_json_lines.func(lines)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(parsed) == 10_000 and parsed[7]["members"][3]["ftext"].as_py() == f"3-{7:030d}"
    assert most < 6 * lines.nbytes


def test_exact_strings_need_every_name_once(spark):
    good = ['{"b": "1", "a": "\\u00e9"}', '{"a": "", "b": "\\ud800"}']
    bad = ['{"a": "x"}', '{"a": "x", "b": 1}', '{"a": "x", "b": null}', '{"a": "x", "b": "y", "c": "z"}', '{"a": "x", "b": "y", "b": "y"}', "[]", "", None]
    lines = spark.createDataFrame([(line,) for line in good + bad], "line string")
    read = lines.select(jsontext.exact_strings("line", ["a", "b"]).alias("t")).select("t.*").collect()
    assert [tuple(r) for r in read] == [("é", "1"), ("", "\ufffd")] + [(None, None)] * len(bad)
