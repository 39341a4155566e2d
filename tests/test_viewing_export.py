import collections

import pytest

from widerow.plans.viewing_export import EXPORTED, export_plays, pseudonymous_plays

SCHEMA = "play_line_id long, play_date date, minutes double, user_id string, media_id string, primaryTitle string, device_type string, country string, gender string, birth_year int"


def table(spark, accounts):
    """Made-up plays, two alike for each account given as ``(user_id, country, birth_year)``."""
    rows = [(k, None, 5.0, u, "m", "T", "tv", c, "", y) for k, (u, c, y) in enumerate(a for a in accounts for _ in range(2))]
    return spark.createDataFrame(rows, SCHEMA)


LARGE = [(f"u{k}", "US", 1980 + k % 10) for k in range(10)] + [(f"n{k}", "US", None) for k in range(10)]
SMALL = [(f"s{k}", f"C{k % 3}", 1990) for k in range(12)]


def groups(df):
    return collections.Counter((r.country, r.gender, r.birth_decade) for r in df.collect())


def test_small_groups_are_blanked_or_left_out(spark):
    known = {("US", "", 1980): 20, ("US", "", None): 20}
    assert groups(pseudonymous_plays(table(spark, LARGE + SMALL + [("", "US", 1980)]), b"made up")) == known | {(None, None, None): 24}
    assert groups(pseudonymous_plays(table(spark, LARGE + SMALL[:9]), b"made up")) == known


def test_viewers_depend_on_the_secret_only(spark, tmp_path):
    plays = table(spark, LARGE)
    first, again, other = (pseudonymous_plays(plays, secret).collect() for secret in (b"one", b"one", b"two"))
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert set(collections.Counter(r.viewer for r in first).values()) == {2} and len({r.viewer for r in first}) == len(LARGE)
    assert not {r.viewer for r in first} & {r.viewer for r in other}
    assert collections.Counter(r[1:] for r in first) == collections.Counter(r[1:] for r in other)
    assert "made-up-secret" not in pseudonymous_plays(plays, b"made-up-secret")._jdf.queryExecution().toString()
    export_plays(plays, b"one", f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").columns == EXPORTED
    with pytest.raises(ValueError):
        pseudonymous_plays(plays, b"")
