"""Approximate reports over the typed plays: cheap, one-pass answers with stated error bounds.

Every job takes the Spark session and the folder of landing tables and returns a DataFrame. All
of them aggregate partially inside each task before any shuffle, so a title or device holding a
large share of the plays costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.operators.sketches import DEFAULT_COUNTERS, heavy_hitters
from widerow.plans.play_jobs import typed_play_facts

# Relative standard deviation of the distinct-viewer estimate (HyperLogLog++).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: a returned value's rank is within n / accuracy of the target rank.
QUANTILE_ACCURACY = 10_000
# Share of all plays from which a title counts as heavily played.
HEAVY_SHARE = 0.01


def approx_distinct_users_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per media_id text: the exact play count and an estimate of the distinct user_id texts."""
    return typed_play_facts(spark, tables_dir).groupBy("media_id").agg(
        F.count("*").alias("plays"), F.approx_count_distinct("user_id", DISTINCT_RSD).alias("users_est")
    )


def approx_play_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device_type text: plays with known minutes and approximate 50th, 90th and 99th percentiles."""
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        typed_play_facts(spark, tables_dir)
        .where(F.col("minutes").isNotNull())
        .groupBy("device_type")
        .agg(F.count("*").alias("plays"), q.alias("q"))
        .select("device_type", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_top_titles(spark: SparkSession, tables_dir: str, share: float = HEAVY_SHARE, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Titles holding at least ``share`` of all plays, found in one pass with ``counters`` counters per task.

    ``plays_est`` undercounts by at most n / (counters + 1) plays, n being all plays.
    """
    hits = heavy_hitters(typed_play_facts(spark, tables_dir), "media_id", share, counters)
    return hits.select(F.col("item").alias("media_id"), F.col("count_est").alias("plays_est"))
