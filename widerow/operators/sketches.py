"""Bounded-memory summaries for one-pass reports.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", 2012).
Each task keeps at most ``counters`` counts while it streams its rows, so memory does not grow
with the data or with the number of distinct keys. The per-task summaries are then summed by key
with an ordinary aggregation and pruned once by the (counters+1)-th largest sum. Every estimate
is an undercount by at most n / (counters + 1), where n is the number of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from widerow.sources.scratch import ensure_checkpoint_dir

# The task-side helpers travel with the functions, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_COUNTERS = 2000

_SUMMARY = StructType(
    [StructField("item", StringType()), StructField("count", LongType()), StructField("is_total", BooleanType())]
)


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    """Subtract the (counters+1)-th largest count from every count and drop those left at or below zero."""
    if len(counts) <= counters:
        return counts
    cut = counts.nlargest(counters + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summaries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            seen = batch["item"].value_counts(dropna=False)
            counts = _prune(counts.add(seen, fill_value=0).astype("int64"), counters)
        out = pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64"), "is_total": False})
        total = pd.DataFrame({"item": [None], "count": [rows], "is_total": [True]})
        yield pd.concat([out, total], ignore_index=True)

    return summarize


def heavy_hitters(df: DataFrame, column: str, support: float, counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Values of the string ``column`` that may hold at least ``support`` of all rows, with estimates.

    Returns ``item``, ``count_est`` (an undercount by at most n / (counters + 1)) and ``rows`` (n).
    Every value holding at least ``support`` of the rows is returned; a value is returned only when
    its estimate is at least ``support * n - n / (counters + 1)``, so values well below the support
    are left out. NULL values are counted as their own item. The rows are read once: the small
    per-task summaries are checkpointed before the final sums and the prune.
    """
    summaries = df.select(F.col(column).cast("string").alias("item")).mapInPandas(_summaries(counters), _SUMMARY)
    ensure_checkpoint_dir(df.sparkSession)
    summaries = summaries.checkpoint()
    sums = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("count").alias("count"))
    # Two scalars: the row total and the (counters+1)-th largest summed count (0 when fewer sums).
    rows = summaries.where(F.col("is_total")).agg(F.sum("count")).first()[0] or 0
    nth = sums.orderBy(F.desc("count")).limit(counters + 1).agg(F.count("*"), F.min("count")).first()
    cut = nth[1] if nth[0] > counters else 0
    floor = support * rows - rows / (counters + 1)
    estimate = (F.col("count") - F.lit(cut)).alias("count_est")
    return (
        sums.select("item", estimate, F.lit(rows).cast("long").alias("rows"))
        .where((F.col("count_est") > 0) & (F.col("count_est") >= F.lit(floor)))
    )
