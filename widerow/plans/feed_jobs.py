"""Jobs over the raw feeds: validation, the prepare stages and the JSON record operators.

Every job takes the Spark session and the folder of landing tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.functions.jsontext import has_member, is_object, member
from widerow.functions.jsonwrite import json_object
from widerow.plans import denormalize as denorm
from widerow.plans import feeds
from widerow.sources.scratch import new_folder
from widerow.sources.tables import media_lines, stream_lines, user_lines


def validate_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected line of the three feeds: table, line_id, reason, first bad kept field."""
    return feeds.validate_feed_lines(
        stream_lines(spark, tables_dir), media_lines(spark, tables_dir), user_lines(spark, tables_dir)
    )


def denormalize_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship over the raw landing tables, rejected lines set aside in a quarantine.

    Writes the wide rows as gzip JSON lines and the quarantine as Parquet, both under the session's
    shared folder, and returns the wide rows read back.
    """
    out = new_folder(spark, "denormalized")
    denorm.denormalize_landing_with_quarantine(
        stream_lines(spark, tables_dir),
        media_lines(spark, tables_dir),
        user_lines(spark, tables_dir),
        out,
        new_folder(spark, "quarantine"),
    )
    return denorm.read_denormalized(spark, out)


def prepare_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted play lines reduced to line_id and the eight kept play fields as text."""
    return feeds.prepare_plays(stream_lines(spark, tables_dir))


def prepare_media(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted title lines reduced to line_id and the six kept title fields as text."""
    return feeds.prepare_media(media_lines(spark, tables_dir))


def prepare_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted profile lines reduced to line_id and the five kept user fields as text."""
    return feeds.prepare_users(user_lines(spark, tables_dir))


def select_fields(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Object lines of the play feed whose listed fields are acceptable, reduced to those fields."""
    fields = fields or ["streamid", "app_version", "media_id"]
    return feeds.prepare(stream_lines(spark, tables_dir), fields)


def fill_missing_fields(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    """Accepted profile lines with each listed field ('' when absent) and how many were filled."""
    fields = fields or ["user_id", "gender", "nickname"]
    doc = F.col("doc")
    filled = sum((F.when(has_member(doc, n), 0).otherwise(1) for n in fields), F.lit(0))
    return feeds.accepted(user_lines(spark, tables_dir), feeds.USER_FIELDS).select(
        "line_id", *feeds.field_columns(fields), filled.cast("int").alias("filled")
    )


def stringify_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted title lines: three fields as text and the JSON kind runtimeMinutes came from."""
    doc = F.col("doc")
    return feeds.accepted(media_lines(spark, tables_dir), feeds.MEDIA_FIELDS).select(
        "line_id",
        *feeds.field_columns(["runtimeMinutes", "startYear", "genres"]),
        F.coalesce(member(doc, "runtimeMinutes")["kind"], F.lit("absent")).alias("runtime_kind"),
    )


def filter_has_field(spark: SparkSession, tables_dir: str, name: str = "os") -> DataFrame:
    """line_id of every object line with a top-level member named exactly ``name``, any value."""
    doc = F.col("doc")
    return (
        feeds.with_doc(stream_lines(spark, tables_dir).select("line_id", "line"))
        .where(has_member(doc, name))
        .select("line_id")
    )


def key_by_field(spark: SparkSession, tables_dir: str, key: str = "media_id") -> DataFrame:
    """Object lines with an acceptable ``key`` field, paired with its text and the unchanged line."""
    k = member(F.col("doc"), key)["ftext"]
    return (
        feeds.with_doc(stream_lines(spark, tables_dir).select("line_id", "line"))
        .where(k.isNotNull())
        .select("line_id", k.alias("key"), "line")
    )


def members_of(lines: DataFrame, carry: list[str]) -> DataFrame:
    """One row per distinct top-level member of each object line (last copy of a name wins)."""
    return (
        feeds.with_doc(lines.select(*carry, "line"))
        .where(is_object(F.col("doc")))
        .select(*carry, F.explode("doc.members").alias("m"))
    )


def parse_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile object line split into its top-level members: name, kind and scalar text."""
    return members_of(user_lines(spark, tables_dir), ["line_id"]).select(
        "line_id",
        F.col("m.name").alias("name"),
        F.col("m.kind").alias("kind"),
        F.col("m.text").alias("value_text"),
    )


def serialize_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared user records as compact one-line JSON objects in the kept-field order."""
    users = feeds.prepare_users(user_lines(spark, tables_dir))
    return users.select("line_id", json_object(feeds.USER_FIELDS).alias("json"))
