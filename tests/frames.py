"""Small landing tables built by tests."""


def lines_frame(spark, lines, start_id=1, received_at="2020-10-05 00:00:00", source_file="f.json.gz"):
    """A landing table built from a list of line texts."""
    import datetime

    ts = datetime.datetime.fromisoformat(received_at)
    rows = [(start_id + i, source_file, i + 1, ts, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, received_at timestamp, line string")
