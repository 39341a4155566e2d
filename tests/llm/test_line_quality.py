from itertools import product

import numpy as np
import pytest
from corpus import documents
from pyspark.sql import functions as F
from widerow.llm.line_quality import fit, fit_lines, forward_backward, quality, quality_report, text_features, without_poor_documents


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(3)
    counts, follow = np.array([1, 4, 6]), rng.normal(size=(2, 2))
    odds = rng.normal(size=counts.sum())
    expected, changes, at = [], np.zeros((2, 2)), 0
    for count in counts:
        paths = list(product((0, 1), repeat=int(count)))
        weight = np.array([np.exp(sum(o * y for o, y in zip(odds[at:], p)) + sum(follow[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        weight /= weight.sum()
        expected += [sum(w for w, p in zip(weight, paths) if p[k]) for k in range(count)]
        for w, p in zip(weight, paths):
            for a, b in zip(p, p[1:]):
                changes[a, b] += w
        at += count
    good, found = forward_backward(odds, counts, follow)
    assert good == pytest.approx(expected) and found == pytest.approx(changes)


def test_scores_of_odd_texts_are_defined():
    lines = ["A plain sentence about rivers.", "$$$ %%% BUY!!! | | |"]
    model = fit_lines([text_features(lines[k % 2])[0] for k in range(20)], np.array([1 - k % 2 for k in range(20)]))
    scores = model.scores(np.array([None, "", "\n\n", lines[0] + "\n" + lines[0], lines[1], "x" * 3_000_000, "a\n" * 50_000], dtype=object))
    assert ((scores >= 0) & (scores <= 1)).all() and scores[3] > 0.9 > 0.1 > scores[4]


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_without_labels_nothing_is_learnt(spark):
    docs = documents(spark, ["a", None])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r[0] for r in docs.select(quality(fit(docs, none))(F.col("text"))).collect()] == [0.5, 0.5]
    assert without_poor_documents(documents(spark, []), none).count() == 0
