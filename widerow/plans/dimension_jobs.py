"""Current and historical dimensions built from the repeated title and profile lines, and the
joins that use them.

Every job takes the Spark session and the folder of landing tables and returns a DataFrame.
"Latest" picks are aggregations (``max`` of a struct led by the ordering columns), so they combine
map-side before the shuffle instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widerow.functions import typed
from widerow.operators.sequence import in_ordered_parts, neighbour
from widerow.plans import feeds
from widerow.plans.play_jobs import typed_facts
from widerow.sources.tables import media_lines, stream_lines, user_lines

RECEIVED = ["line_id", "received_at"]


def latest_rows(rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """For each ``key`` text, the row with the greatest received_at, ties to the largest line_id."""
    pick = F.max(F.struct("received_at", "line_id", *fields)).alias("pick")
    return rows.groupBy(key).agg(pick).select(
        key, F.col("pick.line_id").alias("line_id"), *[F.col(f"pick.{f}").alias(f) for f in fields], F.col("pick.received_at").alias("received_at")
    )


def latest_media(media: DataFrame) -> DataFrame:
    return latest_rows(media, "media_id", feeds.MEDIA_FIELDS[1:])


def latest_users(users: DataFrame) -> DataFrame:
    return latest_rows(users, "user_id", feeds.USER_FIELDS[1:])


def latest_media_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current title dimension: one row per media_id, its most recently received record."""
    return latest_media(feeds.prepare_media(media_lines(spark, tables_dir), keep=RECEIVED))


def latest_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current user dimension: one row per user_id, its most recently received profile."""
    return latest_users(feeds.prepare_users(user_lines(spark, tables_dir), keep=RECEIVED))


def first_play_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of :func:`dedupe_plays_by_streamid` with their received_at."""
    plays = feeds.prepare(stream_lines(spark, tables_dir), feeds.PLAY_FIELDS, keep=RECEIVED, extra=["streamid"])
    # One aggregation: a play without a streamid is its own group (keyed also by its line_id), so
    # keyless plays neither merge nor form one large group.
    own = F.when(F.col("streamid") == "", F.col("line_id")).alias("own")
    first = plays.groupBy("streamid", own).agg(F.min(F.struct("received_at", "line_id", *feeds.PLAY_FIELDS)).alias("pick"))
    return first.select("streamid", *[F.col(f"pick.{f}").alias(f) for f in [*RECEIVED, *feeds.PLAY_FIELDS]])


def dedupe_plays_by_streamid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted plays with one copy per non-empty streamid (earliest received, then smallest line_id).

    Plays whose streamid is '' (absent, null or nested) are all kept.
    """
    return first_play_copies(spark, tables_dir).select("line_id", "streamid", *feeds.PLAY_FIELDS)


def profile_history(users: DataFrame) -> DataFrame:
    """Each user's distinct consecutive versions of prepared profile rows, with validity intervals.

    Profiles without a user_id belong together and may be very many, so rows are not gathered by user.
    """
    values, order = feeds.USER_FIELDS[1:], ["user_id", "received_at", "line_id"]
    rows = neighbour(in_ordered_parts(users, order), "user_id", order, values, "before")
    changed = rows.where(~F.col("before").eqNullSafe(F.struct(*values)))
    versions = neighbour(changed, "user_id", order, ["received_at"], "after", following=True)
    return versions.select(
        "user_id",
        "line_id",
        *values,
        F.col("received_at").alias("valid_from"),
        F.col("after.received_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
    )


def user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile history of every user of the landing tables."""
    return profile_history(feeds.prepare_users(user_lines(spark, tables_dir), keep=RECEIVED))


def asof_user_profile_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each play with the profile version of its user that had been received when the play happened.

    Each version holds until its user's next one is received, so a play matches one version at most (an
    equi-join on user_id with a time condition, so a hot account is split by adaptive skew handling).
    Plays without a time or a version keep NULL profile columns.
    """
    plays = typed_facts(feeds.prepare_plays(stream_lines(spark, tables_dir))).select("play_line_id", "user_id", "played_at")
    users = feeds.prepare_users(user_lines(spark, tables_dir), keep=RECEIVED).select(
        F.col("line_id").alias("user_line_id"), F.col("user_id").alias("v_user_id"), "received_at", *feeds.USER_FIELDS[1:]
    )
    next_version = F.lead("received_at").over(Window.partitionBy("v_user_id").orderBy("received_at", "user_line_id"))
    versions = users.withColumn("replaced_at", next_version)
    holds = (F.col("received_at") <= F.col("played_at")) & (F.col("replaced_at").isNull() | (F.col("played_at") < F.col("replaced_at")))
    matched = plays.join(versions, (F.col("user_id") == F.col("v_user_id")) & holds, "left")
    return matched.select("play_line_id", "user_line_id", *feeds.USER_FIELDS[1:])


def with_current_dimensions(plays: DataFrame, media: DataFrame, users: DataFrame) -> DataFrame:
    """Prepared plays with the fields of the latest title and profile of their ids; titles and profiles have ``received_at``."""
    titles = latest_media(media).drop("line_id", "received_at")
    profiles = latest_users(users).drop("line_id", "received_at")
    wide = plays.withColumnRenamed("line_id", "play_line_id").join(titles, "media_id").join(profiles, "user_id")
    return wide.select("play_line_id", *feeds.DENORM_FIELDS)


def denormalize_current_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's joins against the latest title and latest profile per key: at most one row per play."""
    plays = feeds.prepare_plays(stream_lines(spark, tables_dir))
    media = feeds.prepare_media(media_lines(spark, tables_dir), keep=RECEIVED)
    users = feeds.prepare_users(user_lines(spark, tables_dir), keep=RECEIVED)
    return with_current_dimensions(plays, media, users)


def plays_before_dimension_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays that landed before the first record of their title or of their user."""
    plays = feeds.prepare_plays(stream_lines(spark, tables_dir), keep=RECEIVED).select(
        F.col("line_id").alias("play_line_id"), "received_at", "media_id", "user_id"
    )
    media_first = feeds.prepare_media(media_lines(spark, tables_dir), keep=RECEIVED).groupBy("media_id").agg(
        F.min("received_at").alias("media_first")
    )
    user_first = feeds.prepare_users(user_lines(spark, tables_dir), keep=RECEIVED).groupBy("user_id").agg(
        F.min("received_at").alias("user_first")
    )
    rows = plays.join(media_first, "media_id", "left")
    rows = rows.join(user_first, "user_id", "left")
    late = (F.col("media_first") > F.col("received_at")) | (F.col("user_first") > F.col("received_at"))
    return rows.where(late).select("play_line_id", "received_at", "media_id", "media_first", "user_id", "user_first")


def duplicate_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and user keys held by two or more rows, with how many distinct versions they hold."""

    def dups(rows: DataFrame, key: str, fields: list[str], table: str) -> DataFrame:
        return (
            rows.groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(*fields).alias("versions"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table).alias("table"), "key", "rows", "versions")
        )

    media = feeds.prepare_media(media_lines(spark, tables_dir))
    users = feeds.prepare_users(user_lines(spark, tables_dir))
    return dups(media, "media_id", feeds.MEDIA_FIELDS, "media_lines").unionByName(dups(users, "user_id", feeds.USER_FIELDS, "user_lines"))


def media_genre_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per title row and distinct genre of its comma-separated genres."""
    media = feeds.prepare_media(media_lines(spark, tables_dir))
    return media.select(
        F.col("line_id").alias("media_line_id"), "media_id", F.explode(typed.genre_list("genres")).alias("genre")
    )
