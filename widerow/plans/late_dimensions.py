"""Plays that had no title or no profile when they landed, enriched once the missing line has arrived.

The flagship's joins drop such plays. This job finds them and appends their wide rows to a stored output. Each row is as
of the moment both sides first had a match, so lines that land later change nothing. Rows already stored are not added
again, which makes every run safe to repeat, also after a stop. Plays that still lack a title or
profile stay in the play table and are looked at again by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.plans import feeds
from widerow.sources.scratch import new_folder, path_exists, stored
from widerow.sources.tables import media_lines, stream_lines, user_lines

LINE_IDS = ["play_line_id", "media_line_id", "user_line_id"]


def late_rows(plays: DataFrame, media: DataFrame, users: DataFrame) -> DataFrame:
    """``LINE_IDS``, ``enriched_at`` and the wide fields of plays whose title or profile landed after them.

    The inputs are prepared rows with ``line_id`` and ``received_at``.
    """
    # The first line of each key comes first, so that plays matched on arrival drop out before the wide joins.
    first_title = media.groupBy("media_id").agg(F.min("received_at").alias("title_at"))
    first_profile = users.groupBy("user_id").agg(F.min("received_at").alias("profile_at"))
    late = (
        plays.join(first_title, "media_id")
        .join(first_profile, "user_id")
        .withColumn("enriched_at", F.greatest("title_at", "profile_at"))
        .where(F.col("enriched_at") > F.col("received_at"))
        .select(F.col("line_id").alias("play_line_id"), "enriched_at", *feeds.PLAY_FIELDS)
    )
    titles = media.select(F.col("line_id").alias("media_line_id"), F.col("received_at").alias("title_at"), *feeds.MEDIA_FIELDS)
    profiles = users.select(F.col("line_id").alias("user_line_id"), F.col("received_at").alias("profile_at"), *feeds.USER_FIELDS)
    return (
        late.join(titles, "media_id")
        .join(profiles, "user_id")
        .where((F.col("title_at") <= F.col("enriched_at")) & (F.col("profile_at") <= F.col("enriched_at")))
        .select(*LINE_IDS, "enriched_at", *feeds.DENORM_FIELDS)
    )


def append_late_rows(plays: DataFrame, media: DataFrame, users: DataFrame, output_path: str) -> DataFrame:
    """Append the late rows that the stored output at ``output_path`` lacks, if there is one yet; returns all stored rows."""
    spark = plays.sparkSession
    rows = late_rows(plays, media, users)
    if path_exists(spark, output_path):
        rows = rows.join(spark.read.parquet(output_path).select(*LINE_IDS), LINE_IDS, "left_anti")
    # Found before anything is written, since Spark would else read the folder that it appends to.
    stored(rows, "late-rows").write.mode("append").parquet(output_path)
    return spark.read.parquet(output_path)


def late_dimension_reenrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide rows of all plays in the landing tables whose title or profile landed after them."""
    received = ["line_id", "received_at"]
    plays = stored(feeds.prepare_plays(stream_lines(spark, tables_dir), keep=received), "plays")
    media = stored(feeds.prepare_media(media_lines(spark, tables_dir), keep=received), "titles")
    users = stored(feeds.prepare_users(user_lines(spark, tables_dir), keep=received), "profiles")
    return append_late_rows(plays, media, users, new_folder(spark, "late-rows"))
