import collections
import os

import pytest
from frames import lines_frame
from test_joins import brute_denormalized, prepared_rows

from widerow.plans import denormalize as denorm
from widerow.plans import feeds
from widerow.sources.tables import landing


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_run_equals_joins_over_accepted_lines(spark, data_root, folder, tmp_path):
    tables = os.path.join(data_root, folder)
    frames = {t: landing(spark, tables, t) for t in ("stream_lines", "media_lines", "user_lines")}
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "quarantine")
    counts = denorm.denormalize_landing_with_quarantine(frames["stream_lines"], frames["media_lines"], frames["user_lines"], out, quarantine)

    expected = collections.Counter(r[3:] for r in brute_denormalized(prepared_rows(spark, tables)))
    got = collections.Counter(tuple(r) for r in denorm.read_denormalized(spark, out).collect())
    assert got == expected

    held = denorm.read_quarantine(spark, quarantine)
    assert held.columns == denorm.QUARANTINE_COLUMNS
    rejected = feeds.validate_feed_lines(frames["stream_lines"], frames["media_lines"], frames["user_lines"])
    assert sorted(tuple(r) for r in held.select("table", "line_id", "reason", "field").collect()) == sorted(
        tuple(r) for r in rejected.select("table", "line_id", "reason", "field").collect()
    )
    originals = {}
    for table, df in frames.items():
        for r in df.select("line_id", "source_file", "line_no", "line").collect():
            originals[(table, r["line_id"])] = (r["source_file"], r["line_no"], r["line"])
    for r in held.collect():
        assert (r["source_file"], r["line_no"], r["line"]) == originals[(r["table"], r["line_id"])]
    for table, df in frames.items():
        assert counts[table]["accepted"] + counts[table]["quarantined"] == df.count()


def test_quarantined_dimension_line_only_offers_no_match(spark, tmp_path):
    # Made-up feed lines: one title line is broken, the other title is fine.
    plays = lines_frame(spark, ['{"user_id": "u1", "media_id": "tt1"}', '{"user_id": "u1", "media_id": "tt2"}', "not json"])
    media = lines_frame(spark, ['{"media_id": "tt1", "genres": ["a", "b"]}', '{"media_id": "tt2", "titleType": "movie"}'])
    users = lines_frame(spark, ['{"user_id": "u1", "country": "US"}'])
    out, quarantine = str(tmp_path / "out"), str(tmp_path / "quarantine")
    counts = denorm.denormalize_landing_with_quarantine(plays, media, users, out, quarantine)
    rows = denorm.read_denormalized(spark, out).collect()
    assert [(r["media_id"], r["titleType"], r["country"]) for r in rows] == [("tt2", "movie", "US")]
    held = sorted((r["table"], r["reason"], r["field"]) for r in denorm.read_quarantine(spark, quarantine).collect())
    assert held == [("media_lines", "bad_value", "genres"), ("stream_lines", "not_json", None)]
    assert counts == {
        "stream_lines": {"accepted": 2, "quarantined": 1},
        "media_lines": {"accepted": 1, "quarantined": 1},
        "user_lines": {"accepted": 1, "quarantined": 0},
    }
