"""Which active accounts are about to stop watching.

A logistic model learns from the account's own past: every account that was active before an earlier day is an example, and whether it played in
the week after that day is known by now. The model then rates the accounts that are active today. Both days see only what had been received by
then, so a rating never rests on later data.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.plans.dimension_jobs import first_play_copies
from widerow.plans.play_jobs import typed_facts
from widerow.sources.scratch import stored

RATED_AT = datetime.datetime(2020, 10, 26, tzinfo=datetime.timezone.utc)
ACTIVE = datetime.timedelta(days=14)
AHEAD = datetime.timedelta(days=7)
SIGNS = ["log_plays", "log_recent_plays", "log_days_away"]


def _within(start: datetime.datetime, end: datetime.datetime) -> Column:
    return (F.col("played_at") >= F.lit(start)) & (F.col("played_at") < F.lit(end))


def activity(plays: DataFrame, at: datetime.datetime) -> DataFrame:
    """``user_id, plays, last_played_at`` and the model's signs for each account that played within ``ACTIVE`` before ``at``."""
    known = plays.where((F.col("received_at") < F.lit(at)) & _within(at - ACTIVE, at))
    days_away = (F.lit(at.timestamp()) - F.unix_micros(F.max("played_at")) / 1e6) / 86_400
    return known.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.max("played_at").alias("last_played_at"),
        F.log1p(F.count(F.lit(1))).alias("log_plays"),
        F.log1p(F.count_if(_within(at - ACTIVE / 2, at))).alias("log_recent_plays"),
        F.log1p(days_away).alias("log_days_away"),
    )


def lapse_probabilities(plays: DataFrame, at: datetime.datetime) -> DataFrame:
    """``user_id, plays, last_played_at, lapse_probability`` for the accounts active before ``at``.

    ``plays`` (``user_id, played_at, received_at``) are read several times, so store them first. Where the past shows only lapsing or only returning
    accounts, or none at all, every account gets the share of lapsed ones, counted with one more of each kind.
    """
    earlier = at - AHEAD
    returned = plays.where((F.col("received_at") < F.lit(at)) & _within(earlier, at)).select("user_id", F.lit(0.0).alias("back")).distinct()
    lapsed = F.coalesce("back", F.lit(1.0)).alias("lapsed")
    signs = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    examples = stored(activity(plays, earlier).join(returned, "user_id", "left").select(*SIGNS, lapsed), "lapse-examples")
    rated = activity(plays, at)
    seen = examples.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum("lapsed"), F.lit(0.0)).alias("lapsed")).first()
    if 0 < seen["lapsed"] < seen["all"]:
        model = LogisticRegression(featuresCol="signs", labelCol="lapsed", regParam=0.001).fit(signs.transform(examples))
        rated = model.transform(signs.transform(rated)).withColumn("lapse_probability", vector_to_array("probability")[1])
    else:
        rated = rated.withColumn("lapse_probability", F.lit((seen["lapsed"] + 1) / (seen["all"] + 2)))
    return rated.select("user_id", "plays", "last_played_at", "lapse_probability")


def predict_lapsing_accounts(spark: SparkSession, tables_dir: str, at: datetime.datetime = RATED_AT) -> DataFrame:
    """The chance of each account active in the two weeks before ``at`` to play nothing in the week after; repeated deliveries of a play count once."""
    plays = typed_facts(first_play_copies(spark, tables_dir)).where((F.col("user_id") != "") & F.col("played_at").isNotNull())
    known = plays.where(F.col("received_at") < F.lit(at)).select("user_id", "played_at", "received_at")
    return lapse_probabilities(stored(known, "known-plays"), at)
