"""Reports over the flagship's denormalized rows and the joined plays.

Every job takes the Spark session and the folder of landing tables and returns a DataFrame.
Counts of distinct viewers compare user_id texts exactly. Minutes are ``length_min`` read as a
JSON number; sums over no non-null minutes are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widerow.functions import typed
from widerow.plans import join_jobs
from widerow.plans.denormalize import denormalized_rows
from widerow.sources.scratch import stored

TOP_TITLES_PER_COUNTRY = 10


def denormalized_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's rows with ``minutes`` added."""
    return join_jobs.denormalized(spark, tables_dir).withColumn("minutes", typed.json_number("length_min"))


def plays_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per media_id: output rows, minutes watched and distinct viewers."""
    return denormalized_facts(spark, tables_dir).groupBy("media_id").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("minutes").alias("minutes"), F.countDistinct("user_id").alias("users")
    )


def top_titles_per_country(spark: SparkSession, tables_dir: str, top: int = TOP_TITLES_PER_COUNTRY) -> DataFrame:
    """The ``top`` most played titles of each exact country text, ties broken by media_id."""
    counts = denormalized_facts(spark, tables_dir).groupBy("country", "media_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("country").orderBy(F.col("plays").desc(), F.col("media_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("country", F.col("rank").cast("int").alias("rank"), "media_id", "plays")
    )


def genre_rows(df: DataFrame) -> DataFrame:
    """One row per input row and distinct genre of its ``genres`` text; rows without genres drop out."""
    return df.withColumn("genre", F.explode(typed.genre_list("genres")))


def minutes_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: rows, minutes and distinct viewers; a row counts once for each of its genres."""
    return genre_rows(denormalized_facts(spark, tables_dir)).groupBy("genre").agg(
        F.count(F.lit(1)).alias("plays"), F.sum("minutes").alias("minutes"), F.countDistinct("user_id").alias("users")
    )


def plays_by_device_os_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and minutes by (device_type, os), by device_type and in total; ``level`` counts grouped columns."""
    level = F.lit(2) - F.grouping("device_type") - F.grouping("os")
    return (
        denormalized_facts(spark, tables_dir)
        .rollup("device_type", "os")
        .agg(level.cast("int").alias("level"), F.count(F.lit(1)).alias("plays"), F.sum("minutes").alias("minutes"))
        .select("level", "device_type", "os", "plays", "minutes")
    )


def daily_plays_by_title_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC play date and titleType: rows, minutes and distinct viewers; rows without a play time left out."""
    from widerow.plans.play_jobs import utc_date

    facts = denormalized_facts(spark, tables_dir).withColumn("played_at", typed.event_time("timestamp"))
    return (
        facts.where(F.col("played_at").isNotNull())
        .groupBy(utc_date("played_at").alias("play_date"), "titleType")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("minutes").alias("minutes"), F.countDistinct("user_id").alias("users"))
    )


def title_rank_within_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title in each of its genres, dense-ranked by rows within the genre."""
    counts = genre_rows(denormalized_facts(spark, tables_dir)).groupBy("genre", "media_id").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("genre").orderBy(F.col("plays").desc())
    return counts.select("genre", "media_id", "plays", F.dense_rank().over(w).cast("int").alias("rank"))


def plays_cube_gender_access_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct viewers over every subset of gender, access and birth decade.

    ``rolled`` is the grouping bit mask: 4 gender, 2 access, 1 birth_decade rolled up. Rows are counted per viewer first, since a cube repeats
    each of its input rows for every subtotal.
    """
    year = typed.four_digit_int("birth_year")
    facts = denormalized_facts(spark, tables_dir).withColumn("birth_decade", (F.floor(year / 10) * 10).cast("int"))
    viewers = facts.groupBy("gender", "access", "birth_decade", "user_id").agg(F.count(F.lit(1)).alias("plays"))
    return (
        viewers.cube("gender", "access", "birth_decade")
        .agg(
            F.grouping_id().cast("int").alias("rolled"),
            F.sum("plays").alias("plays"),
            F.countDistinct("user_id").alias("users"),
        )
        .select("rolled", "gender", "access", "birth_decade", "plays", "users")
    )


def country_genre_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and genre, the minutes and their share of the country's minutes over all genres."""
    sums = (
        genre_rows(denormalized_facts(spark, tables_dir).where(F.col("minutes").isNotNull()))
        .groupBy("country", "genre")
        .agg(F.sum("minutes").alias("minutes"))
    )
    total = F.sum("minutes").over(Window.partitionBy("country"))
    return sums.select("country", "genre", "minutes", F.when(total != 0, F.col("minutes") / total).alias("share"))


def plays_exceeding_runtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined (play, title) rows whose watched minutes exceed the title's runtime, both read as JSON numbers."""
    rows = join_jobs.join_media_plays(spark, tables_dir).select(
        "play_line_id",
        "media_line_id",
        typed.json_number("length_min").alias("minutes"),
        typed.json_number("runtimeMinutes").alias("runtime"),
    )
    return rows.where(F.col("minutes") > F.col("runtime"))


def join_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per media_id in plays or titles: plays, title rows, their product and the flagship's rows."""
    # Each feed is parsed once and stored; the three counts all read the stored rows.
    plays, media, users = (stored(df, "prepared-feed") for df in join_jobs.prepared(spark, tables_dir))
    p = plays.groupBy("media_id").agg(F.count(F.lit(1)).alias("plays"))
    m = media.groupBy("media_id").agg(F.count(F.lit(1)).alias("media_rows"))
    o = denormalized_rows(plays, media, users).groupBy("media_id").agg(F.count(F.lit(1)).alias("output_rows"))
    both = p.join(m, "media_id", "full").join(o, "media_id", "left")
    zero = F.lit(0).cast("long")
    return both.select(
        "media_id",
        F.coalesce("plays", zero).alias("plays"),
        F.coalesce("media_rows", zero).alias("media_rows"),
        (F.coalesce("plays", zero) * F.coalesce("media_rows", zero)).alias("media_play_rows"),
        F.coalesce("output_rows", zero).alias("output_rows"),
    )


def unknown_media_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play media_id texts that no title row holds, with their plays and distinct viewers."""
    plays, media, _ = join_jobs.prepared(spark, tables_dir)
    known = media.select("media_id").distinct()
    return (
        plays.join(known, "media_id", "left_anti")
        .groupBy("media_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users"))
    )
