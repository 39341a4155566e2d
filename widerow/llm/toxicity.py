"""Toxicity of documents from gradient-boosted trees over dense features, with calibrated scores.

The lexicon is learnt, so it holds insults of any language: words and word beginnings that are far more frequent
in toxic than in clean documents. A document's features are how densely lexicon entries occur, how many stand near a
word for "you", and the rates of capitals, of exclamation and question marks and of disguised spellings (``1d10t``).
Isotonic regression turns the trees' output into a probability.

Lexicon, trees and calibration are fitted to a bounded sample of labelled documents (``SAMPLE_DOCUMENTS``). While fitting, a
document's features come from the lexicon of the other half of the sample, so no document vouches for its own words.
Scoring reads whole texts.

Defined results: a null text is an empty one, and empty texts get a score like any other. Without labels of both kinds every
score is 1 if all labels are toxic, else 0. Repeated rows score alike, an empty table gives an empty result, and
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log, log1p

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.llm.rows import in_training_fold, labelled_sample
from widerow.sources.scratch import stored
from widerow.sources.tables import landing

SAMPLE_DOCUMENTS = 8_000
#: Entries of the lexicon at most, and toxic documents that must hold an entry.
LEXICON_ENTRIES = 20_000
LEAST_DOCUMENTS = 3
#: Log odds from which an entry is in the lexicon, and from which it is a strong one.
WEAK, STRONG = 1.5, 3.0
NEAR_WORDS = 3
MEMO_WORDS = 500_000
TREES, TREE_DEPTH = 20, 3

FEATURES = ["strong", "weak", "strong_count", "strong_kinds", "near_you", "capitals", "marks", "disguised"]
YOU = frozenset("you your you're u du dich dir dein deine ihr tu te toi vous votre tú ti usted vosotros".split())
#: Characters that stand for letters in disguised spellings.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
EDGES = ".,;:!?\"'()[]{}<>«»„“”…-"


def plain_word(word: str) -> str:
    """A word in lower case without punctuation around it, and with letters in place of look-alikes."""
    word = word.strip(EDGES).lower()
    return word if word.isalpha() or word.isdigit() else "".join(filter(str.isalpha, word.translate(DISGUISE)))


def entries(word: str) -> list[str]:
    """What the lexicon may know a plain word by: itself, and its first four and five letters."""
    return [word, *(word[:n] + "*" for n in (4, 5) if len(word) > n)] if len(word) > 2 else []


def text_features(text: str | None, lexicon: dict[str, float], memo: dict[str, float]) -> tuple[float, ...]:
    """The values of ``FEATURES``. ``memo`` keeps the odds of words already looked up."""
    text = text or ""
    words = text.split()
    found: list[tuple[int, float]] = []
    for place, word in enumerate(words):
        odds = memo.get(word)
        if odds is None:
            if len(memo) >= MEMO_WORDS:
                memo.clear()
            odds = memo[word] = max((lexicon.get(e, 0.0) for e in entries(plain_word(word))), default=0.0)
        if odds:
            found.append((place, odds))
    strong = [place for place, odds in found if odds >= STRONG]
    near = sum(any(w.lower().strip(EDGES) in YOU for w in words[max(0, p - NEAR_WORDS) : p + NEAR_WORDS + 1]) for p in strong)
    count, size = len(words) or 1, len(text) or 1
    disguised = sum(not w.isalpha() and any(map(str.isalpha, w)) and not w.strip(EDGES).isalpha() for w in words)
    return (
        len(strong) / count,
        len(found) / count,
        log1p(len(strong)),
        log1p(len({words[p].lower() for p in strong})),
        near / count,
        sum(map(str.isupper, text)) / size,
        (text.count("!") + text.count("?")) / size,
        disguised / count,
    )


def learn_lexicon(sample: DataFrame) -> list[dict[str, float]]:
    """Lexicons (entry to log odds) of the whole sample and of each half: ``[whole, half 0, half 1]``."""

    def document_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for half, label, text in zip(batch["half"], batch["label"], batch["text"]):
                found = {e for word in set(text.split()) for e in entries(plain_word(word))}
                yield pd.DataFrame({"entry": pd.Series(sorted(found), dtype=object), "half": half, "label": label})

    def sums(rows: str) -> list[Column]:
        return [F.count_if((F.col("half") == h) & (F.col("label") == k)).alias(f"{rows}{h}{k}") for h in (0, 1) for k in (0, 1)]

    documents = sample.agg(*sums("n")).first()
    counts = sample.mapInPandas(document_entries, "entry string, half int, label int").groupBy("entry").agg(*sums("n"))
    toxic, clean = F.col("n01") + F.col("n11"), F.col("n00") + F.col("n10")
    telling = (toxic + 0.5) / (clean + 0.5)
    rows = counts.where(toxic >= LEAST_DOCUMENTS).orderBy(telling.desc(), "entry").limit(LEXICON_ENTRIES).collect()

    def odds(row, halves: tuple[int, ...]) -> float:
        hits, all_documents = ([sum(r[f"n{h}{k}"] for h in halves) for k in (0, 1)] for r in (row, documents))
        if hits[1] < LEAST_DOCUMENTS:
            return 0.0
        return log((hits[1] + 0.5) / (all_documents[1] + 1)) - log((hits[0] + 0.5) / (all_documents[0] + 1))

    return [{r["entry"]: o for r in rows if (o := odds(r, halves)) >= WEAK} for halves in ((0, 1), (0,), (1,))]


def features(lexicons: list[dict[str, float]]):
    """A column function of a text and the place of the lexicon to use: a struct of ``FEATURES``."""

    def of_batches(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        memos: list[dict[str, float]] = [{} for _ in lexicons]
        for texts, places in batches:
            yield pd.DataFrame([text_features(t, lexicons[k], memos[k]) for t, k in zip(texts, places)], columns=FEATURES)

    of_batches.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(of_batches, ", ".join(f"{name} double" for name in FEATURES)).asNondeterministic()


@dataclass
class ToxicityModel:
    """A fitted model. ``constant`` is the score of every document where there was nothing to learn."""

    lexicon: dict[str, float] = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    constant: float = 0.0

    def scored(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` of every row of ``docs``."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.constant).alias("score"))
        found = docs.select("doc_id", features([self.lexicon])("text", F.lit(0)).alias("found"))
        return self.calibration.transform(_chances(self.trees, found)).select("doc_id", "score")


def _vectors(found: DataFrame) -> DataFrame:
    """``found`` with its struct of features as a vector."""
    return found.withColumn("features", array_to_vector(F.array(*[F.col(f"found.{name}") for name in FEATURES])))


def _chances(trees: GBTClassificationModel, found: DataFrame) -> DataFrame:
    """``found`` with the probability of toxic that the trees give, not yet calibrated."""
    return trees.transform(_vectors(found)).withColumn("chance", vector_to_array("probability")[1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """A model fitted to at most about ``sample`` labelled documents of the training fold.

    Three quarters of them grow the trees, and the rest calibrates.
    """
    quarter = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)).cast("int")
    chosen = stored(labelled_sample(docs, labels, "toxic", sample).withColumn("quarter", quarter).withColumn("half", quarter % 2), "toxicity-sample")
    seen = {(r["calibrates"], r["label"]): r["count"] for r in chosen.groupBy((quarter == 3).alias("calibrates"), "label").count().collect()}
    toxic, clean = (sum(n for (_, label), n in seen.items() if label == k) for k in (1, 0))
    if not toxic or not clean:
        return ToxicityModel(constant=float(toxic > 0))
    lexicons = learn_lexicon(chosen)
    rows = stored(chosen.select("quarter", F.col("label").cast("double").alias("label"), features(lexicons)("text", 2 - F.col("half")).alias("found")), "toxicity-features")
    growing, checking = (rows.where("quarter < 3"), rows.where("quarter = 3")) if len(seen) == 4 else (rows, rows)
    trees = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1).fit(_vectors(growing))
    calibration = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(_chances(trees, checking))
    return ToxicityModel(lexicons[0], trees, calibration)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document of the corpus, and whether its label was kept from training."""
    docs = landing(spark, tables_dir, "documents")
    return fit(docs, landing(spark, tables_dir, "labels")).scored(docs).select(
        "doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
