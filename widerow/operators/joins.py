"""Inner equi-joins on field text, and their co-group form.

Keys compare as exact text (binary string equality): no trimming or case folding, and '' matches
''. Both sides are bags, so repeated keys multiply rows.

No join carries a broadcast hint. Spark broadcasts a side while its size in bytes stays under
``spark.sql.autoBroadcastJoinThreshold``, estimated when planning and measured again after each shuffle. Otherwise
both sides are shuffled, and adaptive query execution splits skewed keys (for example one shared account holding
a large share of all plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_media_plays(plays: DataFrame, media: DataFrame) -> DataFrame:
    """Prepared plays joined to prepared titles on ``media_id`` (inner, exact text).

    Columns: play_line_id, media_line_id, the eight play fields and the five title fields.
    """
    p = plays.withColumnRenamed("line_id", "play_line_id")
    m = media.withColumnRenamed("line_id", "media_line_id")
    from widerow.plans.feeds import MEDIA_FIELDS, PLAY_FIELDS

    return p.join(m, "media_id").select("play_line_id", "media_line_id", *PLAY_FIELDS, *MEDIA_FIELDS[1:])


def join_users_plays(enriched: DataFrame, users: DataFrame) -> DataFrame:
    """Rows of :func:`join_media_plays` joined to prepared users on ``user_id`` (inner, exact text)."""
    from widerow.plans.feeds import DENORM_FIELDS

    u = users.withColumnRenamed("line_id", "user_line_id")
    return enriched.join(u, "user_id").select("play_line_id", "media_line_id", "user_line_id", *DENORM_FIELDS)


def cogroup_by_key(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str) -> DataFrame:
    """One row per key found on either side with the sorted bag of each side's values.

    Each side is grouped on its own (map-side partial aggregation), then the two grouped sides are
    full-outer joined; an absent side becomes an empty array. One key's bag is held in one row, so
    this is meant for bags of ids, not whole records of a hot key.
    """
    lg = left.groupBy(key).agg(F.sort_array(F.collect_list(left_value)).alias("left_values"))
    rg = right.groupBy(key).agg(F.sort_array(F.collect_list(right_value)).alias("right_values"))
    return lg.join(rg, on=key, how="full").select(
        key,
        F.coalesce("left_values", F.array().cast(lg.schema["left_values"].dataType)).alias("left_values"),
        F.coalesce("right_values", F.array().cast(rg.schema["right_values"].dataType)).alias("right_values"),
    )
