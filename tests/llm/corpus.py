"""Small document tables built by tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, run int, size string, label string"


def documents(spark, texts, sources=None, ids=None):
    """Documents with ids from 0, and three extra columns whose names operators use themselves."""
    ids = ids or range(len(texts))
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 7, "x", "y") for i, t, s in zip(ids, texts, sources)], SCHEMA)


def saved(df, folder, name):
    """Write ``df`` as a table of ``folder``, which reports read."""
    df.write.parquet(f"{folder}/{name}.parquet")
