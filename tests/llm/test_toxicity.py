import numpy as np
from corpus import documents
from widerow.llm.toxicity import fit, plain_word, text_features, toxicity_report


def test_disguised_spellings_and_nearness():
    # A made-up insult stands for real ones.
    lexicon = {"zonker": 4.0}
    assert plain_word('"Z0nk3r!"') == "zonker"
    found = text_features("You Z0nk3r and a zonker", lexicon, {})
    assert found[0] == 2 / 5 and found[4] == 1 / 5 and found[7] == 1 / 5
    assert len(text_features(None, lexicon, {})) == len(found)


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.02


def test_without_labels_nothing_is_learnt(spark):
    docs = documents(spark, ["a", None, ""])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.score for r in fit(docs, none).scored(docs).collect()] == [0.0] * 3
