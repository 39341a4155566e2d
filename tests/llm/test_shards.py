import collections

from pyspark.sql import functions as F

from corpus import documents, saved
from widerow.llm.shards import range_of, shard_report, write_shards


def report(spark, tmp_path, texts, ids=None):
    saved(documents(spark, texts, ids=ids).repartition(5), tmp_path, "documents")
    return shard_report(spark, str(tmp_path)).collect()


def test_binary_search_counts_splitters(spark):
    keys = [-9, -5, -4, 0, 3, 7, 8, 100]
    for splitters in ([], [-5], [-5, 0, 7], [-5, 0, 3, 7, 8]):
        found = spark.createDataFrame([(k,) for k in keys], "key long").select("key", range_of(F.col("key"), splitters).alias("n")).collect()
        assert {r.key: r.n for r in found} == {k: sum(s <= k for s in splitters) for k in keys}


def test_shards_are_even_and_keep_small_groups(spark, tmp_path):
    texts = [f"text {k} " + "x" * (k % 97) for k in range(6000)] + ["copied " * 9] * 4000 + [f"twice {k % 500}" for k in range(1000)]
    rows = report(spark, tmp_path, texts)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, slots, shards = collections.Counter(), collections.defaultdict(list), collections.defaultdict(set)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id]) + 8 and r.law == "bytes" and r.grown_shard is None
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
    mean = sum(size.values()) / 24
    assert sorted(size) == list(range(24)) and all(abs(s - mean) < 0.05 * mean for s in size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    parted = [text for text, held in shards.items() if len(held) > 1]
    assert parted == ["copied " * 9]


def test_odd_rows(spark, tmp_path):
    texts = [None, "", "same", "same", "same", "a much longer text " * 100_000]
    rows = report(spark, tmp_path, texts, ids=[None, 1, 2, 2, None, 3])
    assert sorted(r["size"] for r in rows) == [8, 8, 12, 12, 12, 1_900_008]
    assert len({(r.shard, r.slot) for r in rows}) == 6 and all(0 <= r.shard < 24 for r in rows)
    assert {r.text_crc32 for r in rows if r["size"] == 8} == {0}


def test_empty_table(spark, tmp_path):
    assert report(spark, tmp_path, []) == []


def test_written_shards_hold_every_row(spark, tmp_path):
    docs = documents(spark, [f"text {k}" for k in range(200)]).withColumn("shard", F.lit("own"))
    write_shards(docs, str(tmp_path / "out"), shards=4)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.columns == [*docs.columns, "shard_"]
    assert back.groupBy("shard_").count().count() == 4
    assert sorted(back.drop("shard_").collect()) == sorted(docs.collect())
