"""How text filters interact: what each one removes in every order that they may run in.

A document fails a fixed set of the filters, its mask, so the corpus comes down to one count per part and mask. In a given
order a document is removed by the first filter of its mask. Orders are ranked lexicographically, and all orders that begin alike
have neighbouring ranks: a mask's removal at a step covers a few intervals of ranks. Its count is added where an interval
begins and taken off where it ends, and a running sum over the ranks gives the removals in every order.

The filters are ``A`` too few words, ``B`` too many repeated words, ``C`` too many capital letters, ``D`` symbols of markup or code,
and ``E`` a text that a document with a smaller id has too.

Defined results: a null text is empty, and an empty text fails ``A`` only, or ``E`` too. Rows that share text and smallest id all count
as first, and rows without an id neither repeat nor are repeated. Documents without a part form the part ''. A document is good or
toxic if any of its labels says so. An empty table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.sources.scratch import stored
from widerow.sources.tables import landing

FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: The bit of each filter in a mask.
BIT = {name: 1 << k for k, name in enumerate(FILTERS)}

ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: The filter that runs at each step of each order, as its place in ``FILTERS``.
RUNS = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])


def own_failures(text: str | None) -> int:
    """The mask of the filters that look at one text only."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    failed = BIT["A"] * (len(words) < LEAST_WORDS)
    failed |= BIT["B"] * (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words))
    failed |= BIT["C"] * (100 * (len(data) - len(data.translate(None, CAPITALS))) > MOST_CAPITALS_PERCENT * len(text))
    return failed | BIT["D"] * bool(SYMBOLS.search(text))


def failures(docs: DataFrame, part: str = "lang") -> DataFrame:
    """Per document: ``doc_id, part, mask``."""

    @F.pandas_udf("own int, digest binary")
    def examined(texts: pd.Series) -> pd.DataFrame:
        digests = [hashlib.sha256((t or "").encode("utf-8", "surrogatepass")).digest() for t in texts]
        return pd.DataFrame({"own": [own_failures(t) for t in texts], "digest": digests})

    looked = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), examined("text").alias("seen"))
    narrow = stored(looked.select("doc_id", "part", "seen.own", "seen.digest"), "own-failures")
    repeated = narrow.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("doc_id").alias("rows")).where("rows > 1")
    repeats = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return narrow.join(repeated, "digest", "left").select(
        "doc_id", "part", F.when(repeats, F.col("own") + BIT["E"]).otherwise(F.col("own")).alias("mask")
    )


def removal_intervals(mask: int) -> Iterator[tuple[int, int, int]]:
    """``step, first, end``: the ranks of the orders in which a document with this mask is removed at a step (from 0)."""

    def begun(prefix_rank: int, left: str, step: int) -> Iterator[tuple[int, int, int]]:
        width = factorial(len(left) - 1) if left else 0
        for k, name in enumerate(left):
            first = prefix_rank + k * width
            if mask & BIT[name]:
                yield step, first, first + width
            else:
                yield from begun(first, left[:k] + left[k + 1 :], step + 1)

    return begun(0, FILTERS, 0)


def removed_by_order(counts: np.ndarray) -> np.ndarray:
    """Documents removed per order and step, from their number per mask."""
    change = np.zeros((len(ORDERS) + 1, len(FILTERS)), np.int64)
    for mask in np.flatnonzero(counts):
        for step, first, end in removal_intervals(int(mask)):
            change[first, step] += counts[mask]
            change[end, step] -= counts[mask]
    return change.cumsum(axis=0)[:-1]


def order_table(part: str, masks: list[int], rows: list[int], good: list[int], toxic: list[int]) -> pd.DataFrame:
    """The totals of one part for every order and step."""
    counts = np.zeros((3, 1 << len(FILTERS)), np.int64)
    counts[:, masks] = [rows, good, toxic]
    removed, good_lost, toxic_lost = map(removed_by_order, counts)
    failing = np.array([sum(counts[0, m] for m in range(counts.shape[1]) if m & bit) for bit in BIT.values()])
    by_filter = np.bincount(RUNS.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
    columns = {
        "kept": counts[0].sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": failing[RUNS] - removed,
        "unique_fails": counts[0, list(BIT.values())][RUNS],
        "good_lost": good_lost,
        "toxic_lost": toxic_lost,
        "shapley": by_filter[RUNS],
    }
    steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))
    head = {"part": part, "filter_order": np.repeat(ORDERS, len(FILTERS)), "step": steps}
    return pd.DataFrame(head | {name: values.ravel() for name, values in columns.items()})


TOTALS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, "
    "toxic_lost long, shapley long"
)


def audited(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Totals per part, order and step, from ``doc_id, part, mask`` and labels (``doc_id, quality, toxic``)."""
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    masks = failed.join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = masks.groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "good", "toxic")).alias("m"))

    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield order_table(row.part, *map(list, (row.masks, row.rows, row.good, row.toxic)))

    columns = [F.col("m.mask").alias("masks"), "m.rows", "m.good", "m.toxic"]
    return parts.select("part", *columns).mapInPandas(totals, TOTALS)


def filter_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes from each language of the corpus, in all orders."""
    return audited(failures(landing(spark, tables_dir, "documents")), landing(spark, tables_dir, "labels"))
