import gzip
import hashlib
import io

import pytest
from corpus import saved
from widerow.llm.warc import archived_pages_report, arrow_path, normalise, read_records, rewrite, write_archives

LONG = "<p>é" + "x" * 200
PAGES = [(1, "http://a/ü\r\nX: y", LONG), (2, None, LONG), (3, "http://b", None), (4, "http://b", ""), (5, "http://c", "short"), (6, "http://c", "short"), (0, "http://d", "\r\n\r\n" * 90), (None, "http://e", LONG)]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*row, "extra") for row in rows], "page_id long, url string, html string, digest string").repartition(3)


def test_pages_come_back(spark, tmp_path):
    saved(pages(spark), tmp_path, "pages")
    found = {r.page_id: tuple(r)[1:] for r in archived_pages_report(spark, str(tmp_path)).collect()}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        revisit = page_id in (2, None)
        assert found[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 1 if revisit else None)


def test_every_record_is_a_member_named_by_the_index(spark, tmp_path):
    archives = write_archives(pages(spark), str(tmp_path / "w"))
    before = b"".join(sorted(gzip.open(r.archive).read() for r in archives.collect()))
    rows = normalise(archives).orderBy("archive", "offset").collect()
    assert b"".join(sorted(gzip.open(a).read() for a in {r.archive for r in rows})) == before
    for row in rows:
        data = open(row.archive, "rb").read()
        assert f"{row.offset}\t{row.length}\t{row.record_type}\t{row.record_id}\n" in open(row.archive + ".idx").read()
        assert gzip.decompress(data[row.offset : row.offset + row.length]).startswith(b"WARC/1.1\r\n")


def test_cut_archives_fail():
    with pytest.raises(EOFError):
        list(rewrite(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"), io.BytesIO()))


def test_empty_table(spark, tmp_path):
    assert read_records(normalise(write_archives(pages(spark, []), str(tmp_path / "w")))).count() == 0


def test_paths_that_arrow_knows_by_another_name():
    paths = ["s3a://bucket/a b", "s3n://bucket/x", "dbfs:/corpus/x", "dbfs:///corpus/x", "hdfs://name/x", "/local/x"]
    assert [arrow_path(p) for p in paths] == ["s3://bucket/a b", "s3://bucket/x", "/dbfs/corpus/x", "/dbfs/corpus/x", "hdfs://name/x", "/local/x"]


def test_unknown_stores_are_refused_before_any_task_runs(spark):
    with pytest.raises(ValueError):
        write_archives(pages(spark), "nowhere://bucket/x")
    with pytest.raises(ValueError):
        normalise(spark.createDataFrame([("nowhere://bucket/x.warc.gz",)], "archive string"))
