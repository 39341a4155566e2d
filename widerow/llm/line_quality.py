"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. A line's features are shares of capitals, symbols, digits and repeated
words, its length and the like, for itself and its two neighbours; the chain adds how labels follow each other.
Forward-backward passes give each line's probability of being good, and the mean of these, weighted by
line length, is the document's quality.

The field is fitted to a bounded sample of labelled documents (``SAMPLE_DOCUMENTS``, stretches of ``CHAIN_LINES`` lines),
where each line takes its document's label. Scoring reads whole texts.

Defined results: a null or empty text is one empty line. Without labels of both kinds there is nothing to learn, and
every score is the share of good labels, or 0.5 without any. Lines and texts may have any length. Extra
columns pass through or are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.llm.rows import in_training_fold, labelled_sample
from widerow.sources.tables import landing

SAMPLE_DOCUMENTS = 3_000
CHAIN_LINES = 64
STEPS = 80
#: Documents scored below this are rejected.
LEAST_QUALITY = 0.3
#: Padded places in one forward-backward pass.
PASS_PLACES = 1 << 20

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
SYMBOLS = b"#$%&*+/<=>@[\\]^_{|}~"
LINE_FEATURES = 11


def _line_features(line: str) -> tuple[float, ...]:
    data = line.encode("utf-8", "surrogatepass")
    size = len(data) or 1
    upper, lower = (len(data) - len(data.translate(None, letters)) for letters in (UPPER, LOWER))
    words = line.split()
    count = len(words) or 1
    return (
        np.log1p(len(data)),
        upper / (upper + lower + 1),
        (len(data) - len(data.translate(None, SYMBOLS))) / size,
        data.count(b"!") / size,
        data.count(b"|") / size,
        (len(data) - len(data.translate(None, b"0123456789"))) / size,
        sum(map(eq, words, words[1:])) / count,
        len(set(words)) / count,
        min(len(data) / count, 40) / 10,
        float(data[-1:] in (b".", b"!", b"?", b":", b";", b'"')),
        float(not words),
    )


def text_features(text: str | None, first: int = 0, lines: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text's lines beside those of their neighbours, and the lines' lengths (1 at least)."""
    chosen = (text or "").split("\n")
    chosen = chosen[first : None if lines is None else first + lines]
    own = np.array([_line_features(line) for line in chosen], dtype=np.float32)
    around = np.zeros((len(own) + 2, LINE_FEATURES), dtype=np.float32)
    around[1:-1] = own
    ends = np.zeros((len(own), 2), dtype=np.float32)
    ends[0, 0] = ends[-1, 1] = 1
    return np.hstack([own, around[:-2], around[2:], ends]), np.array([max(1, len(line)) for line in chosen])


def forward_backward(odds: np.ndarray, counts: np.ndarray, follow: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected label changes (2 x 2) over all chains.

    ``odds``: log odds of good for all lines, chain after chain; ``counts``: lines per chain (1 at least);
    ``follow``: log weight of label j after label i. Chains of similar length are padded and run together.
    """
    good = np.empty(len(odds))
    changes = np.zeros((2, 2))
    starts = np.cumsum(counts) - counts
    order = np.argsort(counts, kind="stable")
    weights = np.exp(follow)
    while len(order):
        longest = np.maximum.accumulate(counts[order]) * np.arange(1, len(order) + 1)
        chains, order = np.split(order, [max(1, int(np.searchsorted(longest, PASS_PLACES)))])
        length = counts[chains].max()
        inside = np.arange(length) < counts[chains][:, None]
        places = (starts[chains][:, None] + np.arange(length))[inside]
        emit = np.ones((len(chains), length, 2))
        emit[inside, 1] = np.exp(np.clip(odds[places], -30, 30))
        ahead, behind = emit.copy(), np.ones_like(emit)
        ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            step = emit[:, t] * (ahead[:, t - 1] @ weights)
            ahead[:, t] = step / step.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            step = (emit[:, t + 1] * behind[:, t + 1]) @ weights.T
            behind[:, t] = np.where(inside[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
        both = ahead * behind
        good[places] = (both[..., 1] / both.sum(2))[inside]
        pairs = ahead[:, :-1, :, None] * weights * (emit * behind)[:, 1:, None, :]
        changes += (pairs / pairs.sum((2, 3), keepdims=True))[inside[:, 1:]].sum(0)
    return good, changes


@dataclass
class LineModel:
    """Weights of the field. With ``constant`` set, every score is that number."""

    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None
    follow: np.ndarray | None = None
    constant: float | None = None

    def odds(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights[1:] + self.weights[0]

    def scores(self, texts: pd.Series) -> np.ndarray:
        """The quality of each text: its lines' probabilities of being good, weighted by length."""
        if self.constant is not None or not len(texts):
            return np.full(len(texts), self.constant or 0.0)
        features, lengths = zip(*map(text_features, texts))
        counts = np.array([len(x) for x in lengths])
        good, _ = forward_backward(np.concatenate([self.odds(x) for x in features]), counts, self.follow)
        size, starts = np.concatenate(lengths), np.cumsum(counts) - counts
        return np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts)


def fit_lines(features: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> LineModel:
    """Gradient ascent (Adam) on the likelihood of chains whose lines all have their document's label."""
    if len(set(labels.tolist())) < 2:
        return LineModel(constant=float(labels.mean()) if len(labels) else 0.5)
    counts = np.array([len(x) for x in features])
    lines = np.concatenate(features).astype(np.float64)
    model = LineModel(mean=lines.mean(0), scale=lines.std(0) + 1e-6)
    lines = np.hstack([np.ones((len(lines), 1)), (lines - model.mean) / model.scale])
    target = np.repeat(labels, counts)
    seen = np.diag([float((counts - 1)[labels == k].sum()) for k in (0, 1)])
    values = np.zeros(lines.shape[1] + 4)
    speed, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        good, changes = forward_backward(lines @ values[:-4], counts, values[-4:].reshape(2, 2))
        slope = np.concatenate([lines.T @ (target - good), (seen - changes).ravel()]) / len(lines) - 1e-3 * values
        speed = 0.9 * speed + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model.weights, model.follow = values[:-4], values[-4:].reshape(2, 2)
    return model


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """The field fitted to at most about ``sample`` labelled documents of the training fold."""

    def stretches(batches):
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                spare = max(0, text.count("\n") + 1 - CHAIN_LINES)
                found.append(text_features(text, int(doc_id) * 2_654_435_761 % (spare + 1), CHAIN_LINES)[0].tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": found})

    rows = labelled_sample(docs, labels, "quality", sample).mapInPandas(stretches, "doc_id long, label int, features binary").toPandas()
    rows = rows.sort_values(["doc_id", "features"])
    features = [np.frombuffer(x, dtype=np.float32).reshape(-1, 3 * LINE_FEATURES + 2) for x in rows["features"]]
    return fit_lines(features, rows["label"].to_numpy())


def quality(model: LineModel):
    """A column function of a text: its quality from 0 to 1."""

    @F.pandas_udf("double")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return of_texts.asNondeterministic()


def without_poor_documents(docs: DataFrame, labels: DataFrame, least: float = LEAST_QUALITY) -> DataFrame:
    """The documents whose quality is at least ``least``."""
    return docs.where(quality(fit(docs, labels))("text") >= least)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document of the corpus, and whether its label was kept from training."""
    docs = landing(spark, tables_dir, "documents")
    scored = docs.select("doc_id", quality(fit(docs, landing(spark, tables_dir, "labels")))("text").alias("score"))
    return scored.select(
        "doc_id", (~in_training_fold(F.col("doc_id"))).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted")
    )
