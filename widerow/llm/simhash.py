"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys.

A fingerprint has 64 bits. Documents link when their fingerprints differ in at most three, and linked
documents form groups. Fingerprints are looked up by keys instead of being compared with each other:

* A fingerprint is cut into three segments. With three differing bits at most, either one segment is
  equal and another differs in one bit at most, or each segment differs in exactly one bit.
* A segment with at most one differing bit is matched through the Golay code: each fingerprint is filed under
  its segment's nearest codeword and asks for all codewords within four bits (see ``golay``).
* A key is an equal segment with the codeword of another (33 bits or more), or the codewords of two
  segments with an equal half of the third. Such keys stay selective for billions of fingerprints.

Fingerprints that share a key are joined and their distance is checked. Equal fingerprints are one row in that
search, so exact copies cost nothing there.

Defined results: null texts and texts without words have fingerprint zero and link like any other. Texts
of any length are read whole, in pieces. Documents without an id get a group but never name one, unless
nobody else in it has an id. An empty table gives an empty result. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.llm.components import components
from widerow.llm.golay import nearby_codewords
from widerow.llm.rows import keep_rows
from widerow.sources.scratch import stored
from widerow.sources.tables import landing

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
PIECE_BYTES = 1 << 20
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = (np.arange(8) * 256)[None, :]


def _shingle_hashes(text: str, words: int) -> Iterator[np.ndarray]:
    """XXH64 (seed 42) of every run of ``words`` words, piece by piece; of all words if there are fewer."""
    data = text.encode("utf-8", "surrogatepass").lower()
    carried: list[bytes] = []
    start, seen = 0, False
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and not data[end : end + 1].isspace():
            end += 1
        carried += data[start:end].split()
        start = end
        if len(carried) >= words:
            runs = zip(*(carried[k:] for k in range(words)))
            yield np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], dtype="<u8")
            carried, seen = carried[len(carried) - words + 1 :], True
    if carried and not seen:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(carried), 42)], dtype="<u8")


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is set if more than half of the shingle hashes have it."""
    total, ones = 0, np.zeros(64, dtype=np.int64)
    for hashes in _shingle_hashes(text or "", words):
        total += len(hashes)
        places = (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACE).ravel()
        ones += (np.bincount(places, minlength=2048).reshape(8, 256) @ _BIT_OF_BYTE).ravel()
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id, text_hash, fingerprint`` (a signed long with the 64 bits)."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), of_texts.asNondeterministic()("text").alias("fingerprint"))


def _segment(prints: np.ndarray, k: int) -> np.ndarray:
    low, width = SEGMENTS[k]
    return (prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)


def search_keys(prints: np.ndarray, asking: bool) -> tuple[np.ndarray, np.ndarray]:
    """The keys that fingerprints are filed under or, with ``asking``, look up; and the row of each key.

    Two fingerprints with different nearest codewords would find each other twice. Each therefore
    asks only for codewords from its own upwards, which leaves one of the two ways.
    """
    prints = prints.astype(np.uint64)
    segments = [_segment(prints, k) for k in range(3)]
    near, used = zip(*(nearby_codewords(s) for s in segments))
    if not asking:
        near, used = [n[:, :1] for n in near], [u[:, :1] for u in used]
    rows, keys = [], []

    def add(family: int, equal: np.ndarray, codes: np.ndarray, valid: np.ndarray) -> None:
        row, place = np.nonzero(valid & (codes >= codes[:, :1]))
        rows.append(row)
        keys.append(family << 60 | equal[row] << 24 | codes[row, place])

    for k in range(3):
        for other in range(3):
            if other != k:
                add(k, segments[k] | other << 22, near[other], used[other])
    pairs = (near[0][:, :, None] << 12 | near[1][:, None, :]).reshape(len(prints), -1)
    valid = (used[0][:, :, None] & used[1][:, None, :]).reshape(len(prints), -1)
    add(3, segments[2] & 0x3FF, pairs, valid)
    add(4, segments[2] >> 10, pairs, valid)
    return np.concatenate(keys), np.concatenate(rows)


def _with_keys(prints: DataFrame, asking: bool) -> DataFrame:
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            keys, rows = search_keys(values, asking)
            yield pd.DataFrame({"key": keys, "fingerprint": values[rows]})

    return prints.mapInPandas(keyed, "key long, fingerprint long")


def similar_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of different fingerprints at most ``max_bits`` bits apart (3 at most); pairs may repeat.

    ``prints`` is a stored table of distinct fingerprints.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the keys find pairs up to {MAX_BITS} bits apart")
    filed = _with_keys(prints, asking=False).withColumnRenamed("fingerprint", "a")
    asked = _with_keys(prints, asking=True).withColumnRenamed("fingerprint", "b")
    return asked.join(filed, "key").where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document: ``doc_id, text_hash, fingerprint`` (hexadecimal), ``component_id`` (smallest id of its group).

    ``component`` and ``row_no`` number the groups and the rows.
    """
    documents = stored(fingerprints(docs, words).withColumn("row_no", F.monotonically_increasing_id()), "fingerprints")
    prints = stored(documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = components(similar_fingerprints(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = stored(
        prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "fingerprint-groups"
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return documents.join(grouped.join(first, "component").select("fingerprint", "component", "component_id"), "fingerprint").select(
        "doc_id", "text_hash", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component", "row_no"
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id, then text hash, then place."""
    found = stored(near_duplicates(docs).select("doc_id", "text_hash", "component_id", "component", "row_no"), "near-duplicates")
    smallest = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = smallest.groupBy("component").agg(F.min(F.struct("text_hash", "row_no")).alias("first"))
    kept = first.select(F.col("first.row_no").alias("row_no"), F.lit(True).alias("kept"))
    decided = found.join(kept, "row_no", "left").select("doc_id", "text_hash", F.coalesce("kept", F.lit(False)).alias("kept"))
    return keep_rows(docs, stored(decided, "near-copies"))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document of the corpus."""
    return near_duplicates(landing(spark, tables_dir, "documents")).drop("text_hash", "component", "row_no")
