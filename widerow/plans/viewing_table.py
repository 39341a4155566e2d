"""The published viewing table: one typed row per play, stored by day of viewing.

Analysts read this table instead of the wide JSON lines: times, numbers and genres have real types, and a play that was delivered
several times is one row. A play belongs to the UTC day it was watched, however late it arrives; plays without a readable time
have a partition of their own.

Each run works out all rows anew, since a title or profile update may change any of them, but replaces only the days whose rows
differ from the stored ones. Days are compared by their number of rows and the sum of the rows' hashes. A run that was stopped halfway is mended by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.functions import typed
from widerow.plans import feeds
from widerow.plans.dimension_jobs import RECEIVED, dedupe_plays_by_streamid, with_current_dimensions
from widerow.plans.play_jobs import utc_date
from widerow.sources.scratch import new_folder, path_exists, stored
from widerow.sources.tables import media_lines, user_lines

TABLE = (
    "play_line_id long, play_date date, played_at timestamp, minutes double, user_id string, media_id string, device_type string, os string, "
    "primaryTitle string, runtime_minutes double, start_year int, genres array<string>, titleType string, country string, gender string, "
    "birth_year int, access string"
)


def viewing_rows(wide: DataFrame) -> DataFrame:
    """The typed rows of wide plays (``play_line_id`` and the 17 fields)."""
    return wide.withColumn("played_at", typed.event_time("timestamp")).select(
        "play_line_id",
        utc_date("played_at").alias("play_date"),
        "played_at",
        typed.json_number("length_min").alias("minutes"),
        "user_id",
        "media_id",
        "device_type",
        "os",
        "primaryTitle",
        typed.json_number("runtimeMinutes").alias("runtime_minutes"),
        typed.four_digit_int("startYear").alias("start_year"),
        typed.genre_list("genres").alias("genres"),
        "titleType",
        "country",
        "gender",
        typed.four_digit_int("birth_year").alias("birth_year"),
        "access",
    )


def read_viewing_table(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.schema(TABLE).parquet(path)
    return rows.select(*[field.split()[0] for field in TABLE.split(", ")])


def _by_day(rows: DataFrame) -> DataFrame:
    hashes = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return rows.groupBy("play_date").agg(F.struct(F.count(F.lit(1)), hashes).alias("content"))


def changed_days(rows: DataFrame, published: DataFrame) -> DataFrame:
    """``play_date, emptied``: the days on which two versions of the table differ, and whether the new one has no rows left there."""
    new, old = _by_day(rows).alias("new"), _by_day(published).alias("old")
    both = new.join(old, F.col("new.play_date").eqNullSafe(F.col("old.play_date")), "full")
    return both.where(~F.col("new.content").eqNullSafe(F.col("old.content"))).select(
        F.coalesce("new.play_date", "old.play_date").alias("play_date"), F.col("new.content").isNull().alias("emptied")
    )


def publish(rows: DataFrame, path: str) -> list:
    """Make the table at ``path`` hold exactly ``rows``, rewriting only the days that change; returns these days."""
    spark = rows.sparkSession
    rows = stored(rows, "viewing-rows")
    days = None
    if path_exists(spark, path):
        published = read_viewing_table(spark, path)
        days = changed_days(rows, published).collect()
        # Writing by partition leaves alone a day without new rows, so an emptied day is overwritten with nothing.
        for day in days:
            if day.emptied:
                name = "__HIVE_DEFAULT_PARTITION__" if day.play_date is None else day.play_date
                nothing = spark.createDataFrame([], published.drop("play_date").schema)
                nothing.write.mode("overwrite").parquet(f"{path}/play_date={name}")
        wanted = [day.play_date for day in days if not day.emptied]
        rows = rows.where(F.col("play_date").isin([d for d in wanted if d]) | (F.col("play_date").isNull() & F.lit(None in wanted)))
    if days != []:
        # Rebalancing gives each day few files, and a day with very many plays several.
        by_day = rows.hint("rebalance", "play_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_day.partitionBy("play_date").parquet(path)
    return sorted((day.play_date for day in days or ()), key=str)


def publish_viewing_table(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Publish all plays of the landing tables at ``path``, by default a new folder, and return the table."""
    media = feeds.prepare_media(media_lines(spark, tables_dir), keep=RECEIVED)
    users = feeds.prepare_users(user_lines(spark, tables_dir), keep=RECEIVED)
    plays = dedupe_plays_by_streamid(spark, tables_dir).drop("streamid")
    path = path or new_folder(spark, "viewing-table")
    publish(viewing_rows(with_current_dimensions(plays, media, users)), path)
    return read_viewing_table(spark, path)
