import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from widerow.plans import feeds, late_dimensions
from widerow.sources.tables import media_lines, stream_lines, user_lines

RECEIVED = ["line_id", "received_at"]


def feeds_of(spark, tables):
    return (
        feeds.prepare(stream_lines(spark, tables), feeds.PLAY_FIELDS, keep=RECEIVED),
        feeds.prepare(media_lines(spark, tables), feeds.MEDIA_FIELDS, keep=RECEIVED),
        feeds.prepare(user_lines(spark, tables), feeds.USER_FIELDS, keep=RECEIVED),
    )


def plain_rows(spark, tables):
    plays, media, users = ([r.asDict() for r in df.collect()] for df in feeds_of(spark, tables))
    titles, profiles = defaultdict(list), defaultdict(list)
    for row in media:
        titles[row["media_id"]].append(row)
    for row in users:
        profiles[row["user_id"]].append(row)
    found = Counter()
    for play in plays:
        own = titles.get(play["media_id"], []), profiles.get(play["user_id"], [])
        if all(own):
            at = max(min(r["received_at"] for r in side) for side in own)
            if at > play["received_at"]:
                for t in own[0]:
                    for u in own[1]:
                        if t["received_at"] <= at and u["received_at"] <= at:
                            wide = {**t, **u, **play}
                            found[(play["line_id"], t["line_id"], u["line_id"], at, *(wide[f] for f in feeds.DENORM_FIELDS))] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_rows_match_a_plain_join(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    expected = plain_rows(spark, tables)
    assert expected
    assert Counter(map(tuple, late_dimensions.late_dimension_reenrichment(spark, tables).collect())) == expected


def test_runs_in_steps_add_each_row_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    plays, media, users = feeds_of(spark, tables)
    for until in ("2020-10-16", "2020-10-23", "2021-01-01", "2021-01-01"):
        seen = (df.where(F.col("received_at") < F.lit(until).cast("timestamp")) for df in (plays, media, users))
        output = late_dimensions.append_late_rows(*seen, str(tmp_path / "rows"))
    assert Counter(map(tuple, output.collect())) == plain_rows(spark, tables)
