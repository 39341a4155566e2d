import collections

import pytest

from widerow.plans.denormalize import read_denormalized
from widerow.plans.feeds import DENORM_FIELDS
from widerow.plans.wide_outputs import compare_outputs, correct_titles, erase_accounts
from widerow.sources.jsonl import write_json_lines, write_lines

SCHEMA = ", ".join(f"{f} string" for f in DENORM_FIELDS)


def wide(spark, rows):
    """Made-up wide rows from dicts of the fields that are not ''."""
    return spark.createDataFrame([tuple(r.get(f, "") for f in DENORM_FIELDS) for r in rows], SCHEMA)


def bag(df):
    return collections.Counter(map(tuple, df.collect()))


def test_only_rows_of_the_asked_accounts_go(spark, tmp_path):
    rows = wide(spark, [{"user_id": u, "os": o} for u in ("a", "A", "a ", "b", "") for o in ("x", "y", "y")])
    write_json_lines(rows, f"{tmp_path}/old")
    asked = spark.createDataFrame([("a",), ("a",), ("b",), ("nobody",), (None,)], "user_id string")
    report = erase_accounts(spark, f"{tmp_path}/old", asked, f"{tmp_path}/new")
    assert bag(report) == {("a", 3): 1, ("b", 3): 1, ("nobody", 0): 1}
    left = read_denormalized(spark, f"{tmp_path}/new")
    assert bag(left) == bag(rows.where("user_id in ('A', 'a ', '')"))
    again = erase_accounts(spark, f"{tmp_path}/new", asked, f"{tmp_path}/again")
    assert {r.removed for r in again.collect()} == {0}
    assert bag(read_denormalized(spark, f"{tmp_path}/again")) == bag(left)


def test_corrections_replace_title_fields_only(spark):
    rows = wide(spark, [{"media_id": "m", "primaryTitle": "Old", "genres": "Drama", "os": "x"}] * 2 + [{"media_id": "M", "primaryTitle": "Kept"}, {"os": "y"}])
    new = spark.createDataFrame(
        [("m", "New", "90", "2000", "", "movie"), ("", "None", "", "", "", ""), ("unseen", "", "", "", "", "")],
        "media_id string, primaryTitle string, runtimeMinutes string, startYear string, genres string, titleType string",
    )
    corrected = correct_titles(rows, new)
    m = {"media_id": "m", "primaryTitle": "New", "runtimeMinutes": "90", "startYear": "2000", "titleType": "movie", "os": "x"}
    assert bag(corrected) == bag(wide(spark, [m, m, {"media_id": "M", "primaryTitle": "Kept"}, {"os": "y", "primaryTitle": "None"}]))
    assert bag(correct_titles(corrected, new)) == bag(corrected)


def test_outputs_are_compared_as_bags(spark, tmp_path):
    a, b, c = {"os": "a"}, {"os": "b", "genres": "é"}, {"os": "b", "genres": "e\u0301"}
    write_json_lines(wide(spark, [a, a, b, c]), f"{tmp_path}/left")
    members = ",".join(f'"{f}": "{dict(os="b", genres=chr(92) + "u00e9").get(f, "")}"' for f in sorted(DENORM_FIELDS))
    write_json_lines(wide(spark, [a]), f"{tmp_path}/one")
    line = spark.createDataFrame([("{" + members + "}",)], "line string")
    write_lines(line.unionByName(spark.read.text(f"{tmp_path}/one").toDF("line")), f"{tmp_path}/right")

    def found(left, right):
        return {(r.os, r.genres): (r.left_copies, r.right_copies) for r in compare_outputs(spark, f"{tmp_path}/{left}", f"{tmp_path}/{right}").collect()}

    assert found("left", "right") == {("a", ""): (2, 1), ("b", "e\u0301"): (1, 0)}
    assert found("right", "left") == {("a", ""): (1, 2), ("b", "e\u0301"): (0, 1)}
    assert found("left", "left") == {}


@pytest.mark.parametrize("change", [{"os": 1}, {"os": None}, {"more": "x"}, {"os": ...}])
def test_other_lines_fail_a_comparison(spark, tmp_path, change):
    import json

    row = {f: "" for f in DENORM_FIELDS} | change
    write_lines(spark.createDataFrame([(json.dumps({k: v for k, v in row.items() if v is not ...}),)], "line string"), f"{tmp_path}/out")
    with pytest.raises(Exception, match="not a wide row"):
        compare_outputs(spark, f"{tmp_path}/out", f"{tmp_path}/out").collect()
