"""Upkeep of stored wide outputs: erasing accounts, correcting titles and comparing two outputs.

A job never changes the output it reads. It writes the whole new output into a new folder, whose write is committed only when every task
has succeeded, so a stopped run loses nothing and is simply started again. Whoever owns the old folder removes it once readers use the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.functions.jsontext import exact_strings
from widerow.plans.denormalize import read_denormalized
from widerow.plans.feeds import DENORM_FIELDS, MEDIA_FIELDS
from widerow.sources.jsonl import read_lines, write_json_lines
from widerow.sources.tables import spread


def erase_accounts(spark: SparkSession, stored_path: str, accounts: DataFrame, output_path: str) -> DataFrame:
    """Write the wide output without the rows of ``accounts`` (``user_id``), compared as exact text.

    Every other row is kept as it is, as often as it is stored. Returns ``user_id, removed``: the rows erased per account, zeros included.
    """
    accounts = accounts.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    rows = read_denormalized(spark, stored_path)
    write_json_lines(rows.join(accounts, "user_id", "left_anti").select(*DENORM_FIELDS), output_path)
    removed = rows.join(accounts, "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("removed"))
    return accounts.join(removed, "user_id", "left").select("user_id", F.coalesce("removed", F.lit(0)).alias("removed"))


def correct_titles(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Stored wide rows with the title fields of ``corrections`` (one row per ``media_id``) where there are any, '' included.

    All other columns and the number of rows stay as they are, and correcting twice changes nothing more.
    """
    fields = MEDIA_FIELDS[1:]
    new = corrections.select("media_id", F.struct(*fields).alias("corrected"))
    rows = stored.join(new, "media_id", "left")
    taken = {f: F.when(F.col("corrected").isNotNull(), F.col(f"corrected.{f}")).otherwise(F.col(f)) for f in fields}
    return rows.withColumns(taken).select(*stored.columns)


def checked_output(spark: SparkSession, path: str) -> DataFrame:
    """A stored wide output as 17 string columns; a line that is no object with exactly these string fields fails the run."""
    lines = spread(read_lines(spark, path)).select("line", exact_strings("line", DENORM_FIELDS).alias("texts"))
    checked = lines.where(F.assert_true(F.col("texts.f0").isNotNull(), F.concat(F.lit("not a wide row: "), "line")).isNull())
    return checked.select(*[F.col(f"texts.f{i}").alias(f) for i, f in enumerate(DENORM_FIELDS)])


def compare_outputs(spark: SparkSession, left_path: str, right_path: str) -> DataFrame:
    """The distinct wide rows that two stored outputs hold in different numbers, with ``left_copies`` and ``right_copies``."""
    left, right = (checked_output(spark, path).withColumn("is_left", F.lit(side)) for path, side in ((left_path, True), (right_path, False)))
    copies = left.unionByName(right).groupBy(*DENORM_FIELDS).agg(
        F.count_if("is_left").alias("left_copies"), F.count_if(~F.col("is_left")).alias("right_copies")
    )
    return copies.where("left_copies <> right_copies")
