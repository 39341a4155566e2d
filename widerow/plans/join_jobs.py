"""Join jobs over the landing tables: the flagship's two joins, their co-group form, outer and
anti joins, and the schemaless record joins.

Every job takes the Spark session and the folder of landing tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.operators import joins, records
from widerow.functions.jsontext import parsed, text_or_empty
from widerow.plans import feeds
from widerow.sources.tables import media_lines, stream_lines, user_lines


def prepared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """prepare_plays, prepare_media and prepare_users over the landing tables."""
    return (
        feeds.prepare_plays(stream_lines(spark, tables_dir)),
        feeds.prepare_media(media_lines(spark, tables_dir)),
        feeds.prepare_users(user_lines(spark, tables_dir)),
    )


def join_media_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared plays with their title fields; plays whose media_id matches no title row are dropped."""
    plays, media, _ = prepared(spark, tables_dir)
    return joins.join_media_plays(plays, media)


def join_users_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of :func:`join_media_plays` with their user fields; unmatched rows are dropped."""
    plays, media, users = prepared(spark, tables_dir)
    return joins.join_users_plays(joins.join_media_plays(plays, media), users)


def denormalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's rows over the accepted lines: line ids of the three rows and the 17 fields."""
    return join_users_plays(spark, tables_dir)


def cogroup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per media_id text on either side: sorted media line_ids and sorted play line_ids."""
    plays, media, _ = prepared(spark, tables_dir)
    groups = joins.cogroup_by_key(
        media.select(F.col("media_id").alias("key"), "line_id"),
        plays.select(F.col("media_id").alias("key"), "line_id"),
        "key",
        "line_id",
        "line_id",
    )
    return groups.select("key", F.col("left_values").alias("media_line_ids"), F.col("right_values").alias("play_line_ids"))


def expand_cogroup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (media line, play line) pair of each co-group; the same pairs as :func:`join_media_plays`."""
    plays, media, _ = prepared(spark, tables_dir)
    titles = media.select(F.col("media_id").alias("key"), F.col("line_id").alias("media_line_id"))
    # A join gives the same pairs as unfolding both bags, without holding a title's plays in one row.
    pairs = plays.select(F.col("media_id").alias("key"), F.col("line_id").alias("play_line_id")).join(titles, "key")
    return pairs.select("key", "media_line_id", "play_line_id")


def plays_left_join_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every prepared play, with title fields where a title row matches and ``matched`` telling which."""
    plays, media, _ = prepared(spark, tables_dir)
    p = plays.select(F.col("line_id").alias("play_line_id"), "media_id")
    m = media.withColumnRenamed("line_id", "media_line_id")
    joined = p.join(m, "media_id", "left")
    return joined.select(
        "play_line_id",
        "media_line_id",
        "media_id",
        *feeds.MEDIA_FIELDS[1:],
        F.col("media_line_id").isNotNull().alias("matched"),
    )


def titles_without_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title rows whose media_id text no play names (a '' id is named by keyless plays)."""
    plays, media, _ = prepared(spark, tables_dir)
    named = plays.select("media_id").distinct()
    return media.join(named, "media_id", "left_anti").select(
        F.col("line_id").alias("media_line_id"), "media_id", "primaryTitle"
    )


def users_without_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows whose user_id text no play names."""
    plays, _, users = prepared(spark, tables_dir)
    named = plays.select("user_id").distinct()
    return users.join(named, "user_id", "left_anti").select(F.col("line_id").alias("user_line_id"), "user_id", "access")


def orphan_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared plays that the flagship drops, flagged by the side that failed to match."""
    plays, media, users = prepared(spark, tables_dir)
    media_keys = media.select("media_id").distinct().withColumn("has_media", F.lit(True))
    user_keys = users.select("user_id").distinct().withColumn("has_user", F.lit(True))
    flagged = (
        plays.select(F.col("line_id").alias("play_line_id"), "media_id", "user_id")
        .join(media_keys, "media_id", "left")
        .join(user_keys, "user_id", "left")
        .select(
            "play_line_id",
            "media_id",
            "user_id",
            F.col("has_media").isNull().alias("missing_media"),
            F.col("has_user").isNull().alias("missing_user"),
        )
    )
    return flagged.where(F.col("missing_media") | F.col("missing_user"))


def merge_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (title line, play line) pair of :func:`join_media_plays` merged whole, one row per merged name.

    The play is the right side and wins clashes.
    """

    def whole(lines: DataFrame, fields: list[str], line_id: str, doc: str) -> DataFrame:
        record = F.col("record")
        read = lines.select("line_id", parsed("line").alias("record")).where(feeds.accepted_condition(record, fields))
        return read.select(F.col("line_id").alias(line_id), text_or_empty(record, "media_id").alias("media_id"), records.document(record, ["kind", "text"]).alias(doc))

    plays = whole(stream_lines(spark, tables_dir), feeds.PLAY_FIELDS, "play_line_id", "right_doc")
    media = whole(media_lines(spark, tables_dir), feeds.MEDIA_FIELDS, "media_line_id", "left_doc")
    pairs = plays.join(media, "media_id")
    return pairs.select(
        "media_line_id", "play_line_id", F.explode(records.merged("left_doc", "right_doc", ["kind", "text"])).alias("m")
    ).select(
        "media_line_id",
        "play_line_id",
        F.col("m.name").alias("name"),
        F.col("m.side").alias("side"),
        F.col("m.kind").alias("kind"),
        F.col("m.text").alias("value_text"),
    )


def join_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines joined to play lines on the text of user_id; each pair merged, the play winning.

    Returns the two line ids, the key, the merged record's names in code-point order and its
    ``message`` text.
    """
    pairs = records.join_records(
        user_lines(spark, tables_dir).select(F.col("line_id").alias("user_line_id"), "line"),
        stream_lines(spark, tables_dir).select(F.col("line_id").alias("play_line_id"), "line"),
        "user_id",
        "user_line_id",
        "play_line_id",
        ["kind", "text"],
    )
    message = F.get(F.filter("doc", lambda m: m["name"] == F.lit("message")), 0)["text"]
    return pairs.select(
        "user_line_id",
        "play_line_id",
        "key",
        F.array_sort(F.transform("doc", lambda m: m["name"])).alias("names"),
        message.alias("message"),
    )
