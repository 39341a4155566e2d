import collections
import datetime
import os
import shutil

from test_joins import brute_denormalized, prepared_rows

from widerow.plans import feeds, incremental
from widerow.sources.tables import landing


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def expected_rows(spark, tables):
    """The flagship's rows over first deliveries only, with the UTC delivery day of each play."""
    lines = landing(spark, tables, "stream_lines").select("line_id", "source_file", "received_at").collect()
    first = {}
    for r in lines:
        first[r["source_file"]] = min(first.get(r["source_file"], r["received_at"]), r["received_at"])
    keep = {r["line_id"]: r["received_at"] for r in lines if r["received_at"] == first[r["source_file"]]}
    out = []
    for row in brute_denormalized(prepared_rows(spark, tables)):
        if row[0] in keep:
            stamp = keep[row[0]].replace(tzinfo=datetime.timezone.utc) if keep[row[0]].tzinfo is None else keep[row[0]]
            out.append(row[3:] + (stamp.astimezone(datetime.timezone.utc).date(),))
    return collections.Counter(out)


def test_runs_in_steps_with_a_lost_ledger_give_the_whole_result(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    plays = landing(spark, tables, "stream_lines")
    media = feeds.prepare(landing(spark, tables, "media_lines"), feeds.MEDIA_FIELDS)
    users = feeds.prepare(landing(spark, tables, "user_lines"), feeds.USER_FIELDS)
    output, ledger = str(tmp_path / "out"), str(tmp_path / "ledger")
    total_files = plays.select("source_file").distinct().count()

    done = incremental.denormalize_new_files(plays, media, users, output, ledger, max_files=total_files // 3)
    # A stop after the output was written but before the files were recorded: the ledger is lost.
    shutil.rmtree(ledger)
    done = incremental.denormalize_new_files(plays, media, users, output, ledger, max_files=total_files // 2)
    while True:
        step = incremental.denormalize_new_files(plays, media, users, output, ledger, max_files=total_files // 3 + 1)
        if step == 0:
            break
        done += step
    assert done == total_files
    got = _bag(incremental.read_incremental_output(spark, output, ledger).collect())
    assert got == expected_rows(spark, tables)
    assert incremental.read_ledger(spark, ledger).select("source_file").distinct().count() == total_files


def test_one_run_equals_the_flagship_over_first_deliveries(spark, data_root):
    tables = os.path.join(data_root, "odd")
    got = _bag(incremental.denormalize_incremental_by_file(spark, tables).collect())
    assert got == expected_rows(spark, tables)
