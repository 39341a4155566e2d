"""Reports on what viewers do over time: finishing titles, and turning from a trial to a paid plan.

Plays delivered more than once count once. Ids compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from widerow.functions import typed
from widerow.plans import feeds
from widerow.plans.dimension_jobs import dedupe_plays_by_streamid, latest_media_catalog
from widerow.plans.play_jobs import typed_facts
from widerow.sources.scratch import stored
from widerow.sources.tables import user_lines

#: Minutes by which a sum of fractions may fall short of a runtime and still reach it.
ROUNDING = 1e-6


def title_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title with a runtime: its viewers, and how many of them watched at least the runtime, in one sitting or several."""
    titles = stored(
        latest_media_catalog(spark, tables_dir)
        .select("media_id", "primaryTitle", "titleType", typed.json_number("runtimeMinutes").alias("runtime"))
        .where("runtime > 0"),
        "titles-with-runtime",
    )
    plays = typed_facts(dedupe_plays_by_streamid(spark, tables_dir)).where((F.col("user_id") != "") & (F.col("minutes") > 0))
    watched = plays.groupBy("media_id", "user_id").agg(F.sum("minutes").alias("minutes"))
    viewers = (
        watched.join(titles.select("media_id", "runtime"), "media_id")
        .groupBy("media_id")
        .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("minutes") > F.col("runtime") - ROUNDING).alias("finishers"))
    )
    return titles.join(viewers, "media_id", "left").select(
        "media_id",
        "primaryTitle",
        "titleType",
        "runtime",
        F.coalesce("viewers", F.lit(0)).cast("long").alias("viewers"),
        F.coalesce("finishers", F.lit(0)).cast("long").alias("finishers"),
        (F.col("finishers") / F.col("viewers")).alias("completion"),
    )


def trial_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account that had a trial: when it began, when the account first turned paid after that, and what it watched between."""
    place = F.struct("received_at", "line_id")
    profiles = feeds.prepare_users(user_lines(spark, tables_dir), keep=["line_id", "received_at"]).where(F.col("user_id") != "")
    first_trial = F.min(F.when(F.col("access") == "trial", place)).over(Window.partitionBy("user_id"))
    trials = stored(
        profiles.withColumn("trial", first_trial)
        .where("trial IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.min("trial")["received_at"].alias("trial_from"),
            F.min(F.when((F.col("access") == "paid") & (place > F.col("trial")), place))["received_at"].alias("converted_at"),
        ),
        "trials",
    )
    plays = typed_facts(dedupe_plays_by_streamid(spark, tables_dir)).select("user_id", "media_id", "played_at", "minutes")
    during = (F.col("played_at") >= F.col("trial_from")) & (F.col("converted_at").isNull() | (F.col("played_at") < F.col("converted_at")))
    watched = (
        plays.join(trials, "user_id")
        .where(during)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"), F.sum("minutes").alias("minutes"), F.countDistinct("media_id").alias("titles"))
    )
    return trials.join(watched, "user_id", "left").select(
        "user_id",
        "trial_from",
        "converted_at",
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        "minutes",
        F.coalesce("titles", F.lit(0)).cast("long").alias("titles"),
    )
