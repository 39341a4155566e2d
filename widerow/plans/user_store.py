"""A stored user dimension that takes in batches of profile changes.

The table is one Parquet folder with one row per ``user_id``. A merge joins it with the latest row that a batch has for each user and writes the
result as a new folder, which is committed only when complete; the old folder is left to its owner. So a merge that is stopped changes nothing, and
merging the same batch again gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.plans.dimension_jobs import latest_users
from widerow.plans.feeds import USER_FIELDS

TABLE_COLUMNS = ["user_id", "line_id", *USER_FIELDS[1:], "received_at"]


def merged_users(table: DataFrame, batch: DataFrame) -> DataFrame:
    """``table`` (``TABLE_COLUMNS``) after ``batch``, prepared profile rows with line_id and received_at, and what became of each user.

    The batch's latest row of a user, by received_at and then line_id, stands. ``action`` is 'inserted' (user absent before), 'updated'
    (present before and given batch rows, even with equal values) or 'unchanged'.
    """
    rest = TABLE_COLUMNS[1:]
    old = table.select("user_id", F.struct(*rest).alias("old"))
    new = latest_users(batch).select("user_id", F.struct(*rest).alias("new"))
    action = F.when(F.col("new").isNull(), "unchanged").when(F.col("old").isNull(), "inserted").otherwise("updated")
    both = old.join(new, "user_id", "full").select("user_id", F.coalesce("new", "old").alias("row"), action.alias("action"))
    return both.select("user_id", "row.*", "action")


def merge_user_batch(spark: SparkSession, table_path: str, batch: DataFrame, output_path: str) -> DataFrame:
    """Write the table at ``table_path`` after ``batch`` into the new folder ``output_path``; returns it with each user's action."""
    merged_users(spark.read.parquet(table_path).select(*TABLE_COLUMNS), batch).write.parquet(output_path)
    return spark.read.parquet(output_path)
