"""Which titles are watched by the same accounts: shared viewers, similarity and the graph they form.

A title's viewers are the distinct accounts that played it. Titles are joined on their viewers, and counts are combined in each task before the
shuffle. An account with very many titles, such as a shared one, is cut into blocks of titles, and every two of its blocks meet in
a task of their own, so no task holds all pairs of one account.

Similar titles are found without comparing all pairs: titles whose MinHash signatures agree in a whole band are candidates, and the
share of equal places in the signatures estimates the Jaccard similarity.

Ranks, components and communities spread over the graph in rounds. Each round is stored, so plans stay short and a lost executor
never repeats an earlier round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from widerow.plans.play_jobs import typed_play_facts
from widerow.sources.scratch import Rounds, stored

#: Titles with fewer shared viewers do not count as watched together.
LEAST_SHARED = 5
#: Titles of one account that meet those of another of its blocks in one task.
BLOCK_TITLES = 500

#: A signature of 64 bands finds nearly all titles with a similarity of 0.6 and estimates it to about 0.03.
BANDS = 64
BAND_ROWS = 4
LEAST_SIMILARITY = 0.5

DAMPING = 0.85
TOLERANCE = 1e-9


def viewers(facts: DataFrame) -> DataFrame:
    """Distinct ``user_id, media_id`` of typed plays by accounts that have an id."""
    return facts.where(F.col("user_id") != "").select("user_id", "media_id").distinct()


def enough_viewers(viewed: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``media_id, viewers`` of titles with ``least`` viewers or more."""
    return viewed.groupBy("media_id").agg(F.count(F.lit(1)).alias("viewers")).where(F.col("viewers") >= least)


def shared_viewers(viewed: DataFrame, least: int = LEAST_SHARED, block_titles: int = BLOCK_TITLES) -> DataFrame:
    """``media_a, media_b, users`` for titles with ``least`` viewers in common or more, ``media_a`` being first in code-point order."""
    counted = viewed.join(enough_viewers(viewed, least).select("media_id"), "media_id", "left_semi")
    blocks = F.ceil(F.count(F.lit(1)) / F.lit(block_titles)).cast("int")
    accounts = counted.groupBy("user_id").agg(F.count(F.lit(1)).alias("titles"), blocks.alias("blocks")).where("titles > 1").drop("titles")
    blocked = stored(counted.join(accounts, "user_id").withColumn("block", F.pmod(F.xxhash64("media_id"), F.col("blocks")).cast("int")), "viewed-titles")
    # A title of block i meets block j as the first or the second of the two, whichever order i and j have.
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    sides = blocked.select("user_id", "media_id", "block", others)
    left = sides.select("user_id", F.col("media_id").alias("media_a"), F.col("block").alias("i"), F.col("other").alias("j"))
    right = sides.select("user_id", F.col("media_id").alias("media_b"), F.col("other").alias("i"), F.col("block").alias("j"))
    pairs = left.join(right, ["user_id", "i", "j"]).where(F.col("media_a") < F.col("media_b"))
    return pairs.groupBy("media_a", "media_b").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least)


def title_cowatch_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with shared viewers, and how many they share."""
    return shared_viewers(stored(viewers(typed_play_facts(spark, tables_dir)), "viewers"))


def jaccard(pairs: DataFrame, viewed: DataFrame) -> DataFrame:
    """``media_a, media_b, common, jaccard`` of the viewers of title pairs."""
    a, b = (enough_viewers(viewed, 1).select(F.col("media_id").alias(f"media_{s}"), F.col("viewers").alias(f"viewers_{s}")) for s in "ab")
    either = F.col("viewers_a") + F.col("viewers_b") - F.col("users")
    return pairs.join(a, "media_a").join(b, "media_b").select("media_a", "media_b", F.col("users").alias("common"), (F.col("users") / either).alias("jaccard"))


def title_jaccard_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact similarity of the viewers of titles that are watched together."""
    viewed = stored(viewers(typed_play_facts(spark, tables_dir)), "viewers")
    return jaccard(shared_viewers(viewed), viewed)


def signatures(viewed: DataFrame) -> DataFrame:
    """``media_id, signature``: per hash function the least hash among a title's viewers."""
    hashes = np.random.default_rng(0).integers(0, 2**64, (2, BANDS * BAND_ROWS), np.uint64)
    factors, offsets = hashes[0] | np.uint64(1), hashes[1]
    schema = "media_id string, signature array<long>"

    def least(titles: pd.Series, rows: np.ndarray) -> pd.DataFrame:
        """The least row per title, for titles in order."""
        starts = np.flatnonzero(np.r_[True, titles.to_numpy()[1:] != titles.to_numpy()[:-1]])
        return pd.DataFrame({"media_id": titles.iloc[starts], "signature": list(np.minimum.reduceat(rows, starts))})

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                mixed = batch["viewer"].to_numpy(np.uint64)[:, None] * factors + offsets
                yield least(batch["media_id"], ((mixed ^ (mixed >> np.uint64(32))) * factors >> np.uint64(1)).astype(np.int64))

    def merged(parts: pd.DataFrame) -> pd.DataFrame:
        return least(parts["media_id"], np.stack(parts["signature"]))

    hashed = viewed.select("media_id", F.xxhash64("user_id").alias("viewer")).sortWithinPartitions("media_id")
    return hashed.mapInPandas(partial, schema).groupBy("media_id").applyInPandas(merged, schema)


def similar_titles(viewed: DataFrame, least_viewers: int = LEAST_SHARED, least_similarity: float = LEAST_SIMILARITY) -> DataFrame:
    """``media_a, media_b, jaccard_est`` of titles whose viewers are estimated to be that similar."""
    known = stored(signatures(viewed.join(enough_viewers(viewed, least_viewers).select("media_id"), "media_id", "left_semi")), "signatures")
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice("signature", b * BAND_ROWS + 1, BAND_ROWS)))
    banded = stored(known.select("media_id", F.explode(bands).alias("band")), "signature-bands")
    a, b = (banded.select(F.col("media_id").alias(f"media_{s}"), "band") for s in "ab")
    candidates = a.join(b, "band").where(F.col("media_a") < F.col("media_b")).select("media_a", "media_b").distinct()
    a, b = (known.select(F.col("media_id").alias(f"media_{s}"), F.col("signature").alias(f"signature_{s}")) for s in "ab")
    equal = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda same: same))
    compared = candidates.join(a, "media_a").join(b, "media_b").select("media_a", "media_b", (equal / (BANDS * BAND_ROWS)).alias("jaccard_est"))
    return compared.where(F.col("jaccard_est") >= least_similarity)


def similar_titles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with much the same viewers, found by MinHash."""
    return similar_titles(stored(viewers(typed_play_facts(spark, tables_dir)), "viewers"))


def neighbours(pairs: DataFrame) -> DataFrame:
    """Title pairs as a stored graph: ``node, neighbour, weight`` in both directions."""
    there = pairs.select(F.col("media_a").alias("node"), F.col("media_b").alias("neighbour"), F.col("users").alias("weight"))
    return stored(there.unionByName(there.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "weight")), "graph")


def pagerank(graph: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``node, rank`` of a weighted graph with every edge in both directions; ranks add up to 1.

    Rounds go on until no rank changes by more than ``tolerance``.
    """
    totals = graph.groupBy("node").agg(F.sum("weight").alias("total"))
    shares = stored(graph.join(totals, "node").select("node", "neighbour", (F.col("weight") / F.col("total")).alias("share")), "rank-shares")
    nodes = totals.count()
    rounds = Rounds("ranks")
    ranks = rounds.store(totals.select("node", F.lit(1 / max(nodes, 1)).alias("rank")))
    change = None
    while nodes and (change is None or change > tolerance):
        sent = shares.join(ranks, "node").groupBy(F.col("neighbour").alias("node")).agg(F.sum(F.col("rank") * F.col("share")).alias("sent"))
        new = F.lit((1 - damping) / nodes) + damping * F.col("sent")
        ranks = rounds.store(sent.join(ranks.withColumnRenamed("rank", "last"), "node").select("node", new.alias("rank"), F.abs(new - F.col("last")).alias("change")))
        change = ranks.agg(F.max("change")).first()[0]
        ranks = ranks.drop("change")
    return ranks


def cowatch_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles by how central they are among titles watched together."""
    return pagerank(neighbours(title_cowatch_pairs(spark, tables_dir))).withColumnRenamed("node", "media_id")


def components(graph: DataFrame) -> DataFrame:
    """``node, component, size``: the smallest node that each node is connected to, and how many nodes are.

    Every round each node takes the least label among its neighbours and then the label of that label's node, until none changes.
    """
    rounds = Rounds("labels")
    labels = rounds.store(graph.groupBy("node").agg(F.least("node", F.min("neighbour")).alias("label")))
    changed = True
    while changed:
        around = graph.join(labels.select(F.col("node").alias("neighbour"), "label"), "neighbour").groupBy("node").agg(F.min("label").alias("least"))
        nearest = labels.join(around, "node").select("node", F.col("label").alias("last"), F.least("label", "least").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        spread = nearest.join(further, "near").select("node", "last", F.least("near", "far").alias("label"))
        labels = rounds.store(spread)
        changed = not labels.where("label <> last").isEmpty()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def title_cowatch_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected groups of titles watched together."""
    return components(neighbours(title_cowatch_pairs(spark, tables_dir))).withColumnRenamed("node", "media_id")


def communities(graph: DataFrame, most_rounds: int = 30) -> DataFrame:
    """``node, community``: nodes that are tied more closely to each other than to others, by label propagation.

    In each round half of the nodes, chosen by a hash, take the label with the most weight among their neighbours, their own counting as
    one of them; ties go to the least label. The halves take turns, so that labels cannot swap for ever, and reruns agree. A community is named for its
    least node. Rounds end when no node of either half changes, or after ``most_rounds``.
    """
    rounds = Rounds("labels")
    labels = rounds.store(graph.select("node", F.col("node").alias("label")).distinct())
    own = graph.groupBy("node").agg(F.max("weight").alias("weight")).select("node", F.col("node").alias("neighbour"), "weight")
    ties = stored(graph.unionByName(own), "ties")
    quiet = 0
    for number in range(most_rounds):
        weights = ties.join(labels.select(F.col("node").alias("neighbour"), "label"), "neighbour").groupBy("node", "label").agg(F.sum("weight").alias("weight"))
        heaviest = weights.groupBy("node").agg(F.min(F.struct(-F.col("weight"), "label"))["label"].alias("wanted"))
        turn = F.pmod(F.xxhash64("node"), F.lit(2)) == number % 2
        moved = labels.join(heaviest, "node").select("node", F.col("label").alias("last"), F.when(turn, F.col("wanted")).otherwise(F.col("label")).alias("label"))
        labels = rounds.store(moved)
        quiet = quiet + 1 if labels.where("label <> last").isEmpty() else 0
        if quiet == 2:
            break
    return labels.select("node", F.min("node").over(W.partitionBy("label")).alias("community"))


def title_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of titles that much the same accounts watch."""
    return communities(neighbours(title_cowatch_pairs(spark, tables_dir))).withColumnRenamed("node", "media_id")
