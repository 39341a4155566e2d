"""The flagship job: enrich every play with its title's and its user's kept fields.

Plan; each feed's checked fields are stored once, then joined in one write::

    plays  text -> parse -> check -> 8 fields --+
                                                 +-- join on media_id (titles are ---+
    media  text -> parse -> check -> 6 fields --+   broadcast while small)            +-- join on user_id -> gzip JSON
    users  text -> parse -> check -> 5 fields ----------------------------------------+

Spark chooses each join by the stored sizes; adaptive skew handling splits the partition of a hot account or title.

Keys compare as exact text and an absent key is ''. Keyless plays therefore join every keyless
title or user row: this mirrors the feeds' rule that '' is an ordinary key value. Repeated
lines and repeated keys multiply rows; nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from widerow.operators.joins import join_media_plays, join_users_plays
from widerow.plans.feeds import (
    DENORM_FIELDS,
    MEDIA_FIELDS,
    PLAY_FIELDS,
    USER_FIELDS,
    FEED_FIELDS,
    pick_accepted,
    pick_reason,
    picked,
    picked_columns,
)
from widerow.sources.jsonl import read_lines, write_json_lines
from widerow.sources.scratch import new_folder, stored
from widerow.sources.tables import spread

DENORM_SCHEMA = StructType([StructField(name, StringType()) for name in DENORM_FIELDS])


def _checked_records(spark: SparkSession, path: str, fields: list[str], label: str) -> DataFrame:
    """Read gzip JSON lines and reduce them to ``fields``; any rejected line fails the job.

    The checked rows are stored before any join, so every line is checked even where another feed is empty, and
    Spark knows the sizes it plans the joins with.
    """
    pk = F.col("pk")
    lines = picked(spread(read_lines(spark, path)), fields, [])
    message = F.concat(F.lit(f"rejected {label} line: "), F.coalesce(pick_reason(pk), F.lit("")), F.lit(" "), F.coalesce(pk["bad_field"], F.lit("")))
    checked = lines.where(F.assert_true(pick_accepted(pk), message).isNull())
    return stored(checked.select(F.monotonically_increasing_id().alias("line_id"), *picked_columns(fields)), f"checked-{label}")


def denormalized_rows(plays: DataFrame, media: DataFrame, users: DataFrame) -> DataFrame:
    """The flagship's joins over prepared plays, titles and users (each with ``line_id``).

    Returns ``play_line_id, media_line_id, user_line_id`` and the 17 output fields.
    """
    return join_users_plays(join_media_plays(plays, media), users)


def denormalize(
    spark: SparkSession,
    plays_path: str,
    media_path: str,
    users_path: str,
    output_path: str,
    overwrite: bool = False,
) -> None:
    """Read three gzip JSON-lines inputs (paths or globs) and write the wide result to ``output_path``.

    The output folder holds gzip JSON-lines files with one object of the 17 string fields per row.
    A rejected input line fails the run; the write is committed only when every task succeeds, so
    a failed run leaves no output files.
    """
    plays = _checked_records(spark, plays_path, PLAY_FIELDS, "plays")
    media = _checked_records(spark, media_path, MEDIA_FIELDS, "media")
    users = _checked_records(spark, users_path, USER_FIELDS, "users")
    rows = denormalized_rows(plays, media, users).select(*DENORM_FIELDS)
    write_json_lines(rows, output_path, overwrite=overwrite)


def read_denormalized(spark: SparkSession, output_path: str) -> DataFrame:
    """Read a folder written by :func:`denormalize` back as 17 string columns."""
    return spark.read.schema(DENORM_SCHEMA).option("mode", "FAILFAST").json(output_path)


QUARANTINE_COLUMNS = ["table", "line_id", "source_file", "line_no", "line", "reason", "field"]


def _parsed_feed(lines: DataFrame, fields: list[str], path: str) -> DataFrame:
    """Parse every landing line once and store the result as Parquet at ``path``; returns a reader of it.

    Accepted lines keep only their field texts; the raw line is kept only for rejected ones, so the
    stored table is about the size of the kept fields. Reading the stored table back cuts the
    lineage: the quarantine and the joins both start from it, and a lost executor re-reads files
    instead of re-parsing text.
    """
    pk = F.col("pk")
    ok = pick_accepted(pk)
    rows = picked(lines, fields, ["line_id", "source_file", "line_no", "line"])
    rows.select(
        "line_id",
        "source_file",
        "line_no",
        F.when(~ok, F.col("line")).alias("line"),
        pick_reason(pk).alias("reason"),
        pk["bad_field"].alias("field"),
        *picked_columns(fields),
    ).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def denormalize_landing_with_quarantine(
    plays_lines: DataFrame,
    media_lines: DataFrame,
    users_lines: DataFrame,
    output_path: str,
    quarantine_path: str,
) -> dict[str, dict[str, int]]:
    """Denormalize three landing tables in one run, setting rejected lines aside instead of failing.

    Each landing table has ``line_id``, ``source_file``, ``line_no`` and ``line``. Rejected lines
    go to ``quarantine_path`` (Parquet: table, line_id, source_file, line_no, line, reason, field);
    accepted lines are denormalized exactly as :func:`denormalize` does and written to
    ``output_path`` as gzip JSON lines. A quarantined title or profile line removes no play: it
    simply offers no match. Returns, per table, the number of accepted and quarantined lines,
    which add up to the table's row count.
    """
    spark = plays_lines.sparkSession
    work = new_folder(spark, "parsed-feeds")
    parsed = {
        table: _parsed_feed(lines, FEED_FIELDS[table], f"{work}/{table}")
        for table, lines in (("stream_lines", plays_lines), ("media_lines", media_lines), ("user_lines", users_lines))
    }
    rejected = None
    for table, rows in parsed.items():
        part = rows.where(F.col("reason").isNotNull()).select(F.lit(table).alias("table"), *QUARANTINE_COLUMNS[1:])
        rejected = part if rejected is None else rejected.unionByName(part)
    rejected.write.parquet(quarantine_path)

    def accepted_rows(table: str) -> DataFrame:
        return parsed[table].where(F.col("reason").isNull()).select("line_id", *FEED_FIELDS[table])

    rows = denormalized_rows(
        accepted_rows("stream_lines"), accepted_rows("media_lines"), accepted_rows("user_lines")
    ).select(*DENORM_FIELDS)
    write_json_lines(rows, output_path)

    counts = {table: {"accepted": 0, "quarantined": 0} for table in parsed}
    tallies = None
    for table, rows in parsed.items():
        part = rows.groupBy(F.lit(table).alias("table"), F.col("reason").isNull().alias("accepted")).count()
        tallies = part if tallies is None else tallies.unionByName(part)
    for row in tallies.collect():
        counts[row["table"]]["accepted" if row["accepted"] else "quarantined"] = row["count"]
    return counts


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Read the quarantine written by :func:`denormalize_landing_with_quarantine`."""
    return spark.read.parquet(quarantine_path)
