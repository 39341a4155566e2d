"""The three feeds: their kept fields, line validation and the prepare stages.

A landing table has one row per delivered line (``line_id``, ``source_file``, ``line_no``,
``received_at``, ``line``). Each line is parsed once; validation and field extraction are plain
column expressions over the parsed struct, so Spark prunes and pipelines them in one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from widerow.functions.jsontext import acceptable, is_object, member, parsed, pick_fields, text_or_empty

# Kept fields of each feed, in list order.
PLAY_FIELDS = ["message", "version", "user_id", "media_id", "timestamp", "length_min", "device_type", "os"]
MEDIA_FIELDS = ["media_id", "primaryTitle", "runtimeMinutes", "startYear", "genres", "titleType"]
USER_FIELDS = ["user_id", "country", "gender", "birth_year", "access"]

FEED_FIELDS = {
    "stream_lines": PLAY_FIELDS,
    "media_lines": MEDIA_FIELDS,
    "user_lines": USER_FIELDS,
}

# The flagship's output: the play's fields, then the title's and the user's non-key fields.
DENORM_FIELDS = PLAY_FIELDS + MEDIA_FIELDS[1:] + USER_FIELDS[1:]


def with_doc(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed struct ``doc`` of the text column ``line_col``."""
    return lines.withColumn("doc", parsed(line_col))


def picked(lines: DataFrame, fields: list[str], keep: list[str], extra: list[str] | None = None) -> DataFrame:
    """``keep`` columns and ``pk``, the flat field pick of ``fields`` (and ``extra``) from ``line``."""
    return lines.select(*keep, pick_fields("line", fields, extra).alias("pk"))


def pick_accepted(pk: Column | None = None) -> Column:
    """True for a picked line that the job accepts."""
    pk = F.col("pk") if pk is None else pk
    return (pk["status"] == F.lit("ok")) & pk["bad_field"].isNull()


def pick_reason(pk: Column | None = None) -> Column:
    """'not_json', 'not_object', 'bad_value' or NULL for an accepted picked line."""
    pk = F.col("pk") if pk is None else pk
    return F.when(pk["status"] != F.lit("ok"), pk["status"]).when(pk["bad_field"].isNotNull(), F.lit("bad_value"))


def picked_columns(names: list[str], pk: Column | None = None) -> list[Column]:
    """The picked field texts as columns named ``names`` (fields then extra, in pick order)."""
    pk = F.col("pk") if pk is None else pk
    return [pk[f"f{i}"].alias(name) for i, name in enumerate(names)]


def first_bad_field(doc: Column, fields: list[str]) -> Column:
    """The first field of ``fields`` (in list order) whose value has no field text, else NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(fields):
        expr = F.when(~acceptable(doc, name), F.lit(name)).otherwise(expr)
    return expr


def reject_reason(doc: Column, fields: list[str]) -> Column:
    """'not_json', 'not_object', 'bad_value' or NULL for an accepted line."""
    return (
        F.when(doc["status"] != F.lit("ok"), doc["status"])
        .when(first_bad_field(doc, fields).isNotNull(), F.lit("bad_value"))
    )


def accepted_condition(doc: Column, fields: list[str]) -> Column:
    cond = is_object(doc)
    for name in fields:
        cond = cond & acceptable(doc, name)
    return cond


def rejected_lines(lines: DataFrame, fields: list[str], table: str) -> DataFrame:
    """Rows of a landing table that the job rejects: table, line_id, reason, field."""
    return (
        picked(lines, fields, ["line_id"])
        .select(F.lit(table).alias("table"), "line_id", pick_reason().alias("reason"), F.col("pk.bad_field").alias("field"))
        .where(F.col("reason").isNotNull())
    )


def accepted(lines: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Accepted rows with the parsed ``doc``; ``keep`` lists the landing columns to carry."""
    cols = keep if keep is not None else ["line_id"]
    return with_doc(lines.select(*cols, "line")).where(accepted_condition(F.col("doc"), fields))


def field_columns(fields: list[str], doc: Column | None = None) -> list[Column]:
    """One string column per field: its field text, '' when absent."""
    doc = F.col("doc") if doc is None else doc
    return [text_or_empty(doc, name).alias(name) for name in fields]


def prepare(lines: DataFrame, fields: list[str], keep: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """Accepted rows reduced to ``keep`` columns (default ``line_id``) and the field texts of ``fields`` and ``extra``."""
    cols = keep if keep is not None else ["line_id"]
    return (
        picked(lines, fields, cols, extra)
        .where(pick_accepted())
        .select(*cols, *picked_columns(list(fields) + list(extra or [])))
    )


def prepare_plays(stream_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted play lines as ``line_id`` and the eight kept play fields."""
    return prepare(stream_lines, PLAY_FIELDS, keep)


def prepare_media(media_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted title lines as ``line_id`` and the six kept title fields."""
    return prepare(media_lines, MEDIA_FIELDS, keep)


def prepare_users(user_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted profile lines as ``line_id`` and the five kept user fields."""
    return prepare(user_lines, USER_FIELDS, keep)


def validate_feed_lines(stream_lines: DataFrame, media_lines: DataFrame, user_lines: DataFrame) -> DataFrame:
    """Every rejected line of the three feeds with its reason and first offending kept field."""
    return (
        rejected_lines(stream_lines, PLAY_FIELDS, "stream_lines")
        .unionByName(rejected_lines(media_lines, MEDIA_FIELDS, "media_lines"))
        .unionByName(rejected_lines(user_lines, USER_FIELDS, "user_lines"))
    )


def value_of(doc: Column, name: str) -> Column:
    """Field text of ``name`` where it has one, else '' (null, nested and absent values)."""
    return F.coalesce(member(doc, name)["ftext"], F.lit(""))
