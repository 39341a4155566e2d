"""Aligning the tokens of two tokenizers over a corpus: which token of one covers the same bytes as which of the other.

The first tokenizer is a byte-level BPE and reads a space before each text; the second is a piece BPE that adds that space itself.
Both must spell the same bytes. Arrow does the work within a task: tokens of many texts lie in one flat array with
the number of their text, running sums of token lengths give each token's end in its text, and a join on text and end finds where tokens of both sides end together.
Those places cut a text into groups. Sorted by end, the outer join has one row for each overlap of two tokens, a link.

Links are counted per text and pair of tokens in the task, and Spark sums these counts over the corpus. A very common pair is one row per text by then.

Defined results: null and empty texts, and texts that a tokenizer does not give back unchanged, have no tokens. A text may have any length that
Spark can hold. Repeated rows count each. An empty table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from widerow.sources.scratch import stored
from widerow.sources.tables import landing

#: How the byte-level tokenizer parts a text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer runs of white space exhaust the stack of the fast byte-level tokenizer, so the slower one reads their texts.
LONGEST_SPACE = 100_000
WHITE_SPACE = re.compile(r"\s+")
#: Bytes of text that are aligned at once; a longer text is aligned alone.
SLICE_BYTES = 1 << 20
#: A token's end in its text takes the low bits of a key, the number of the text the others.
END_BITS = 32


def byte_letters() -> dict[str, int]:
    """The letters that a byte-level vocabulary writes bytes with: visible Latin-1 characters for themselves, later ones for the rest."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """The bytes of each token id, their number, and the id as text."""

    spelled: pa.Array
    lengths: pa.Array
    names: pa.Array

    @staticmethod
    def of(tokens: Iterable[bytes]) -> Vocabulary:
        spelled = pa.array(tokens, pa.binary())
        return Vocabulary(spelled, pc.binary_length(spelled).cast(pa.int64()), pa.array(map(str, range(len(spelled)))))


class ByteTokenizer:
    """A byte-level BPE from the text of its JSON file."""

    def __init__(self, definition: str):
        letters = byte_letters()
        ids = {bytes(letters[c] for c in token): i for token, i in json.loads(definition)["model"]["vocab"].items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ids, special_tokens={})
        self.slow = Tokenizer.from_str(definition)
        self.slow.encode_special_tokens = True
        self.vocabulary = Vocabulary.of(sorted(ids, key=ids.get))

    def encode(self, text: str) -> list[int]:
        if len(text) > LONGEST_SPACE and any(len(run) > LONGEST_SPACE for run in WHITE_SPACE.findall(text)):
            return self.slow.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A piece BPE from the bytes of its model file."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.vocabulary = Vocabulary.of(map(self._spelled, range(len(self.pieces))))

    def _spelled(self, token: int) -> bytes:
        piece = self.pieces.id_to_piece(token)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(token) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.pieces.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def tokenizers(definition: str, model: bytes) -> tuple[ByteTokenizer, PieceTokenizer]:
    """Both tokenizers, kept by a worker."""
    return ByteTokenizer(definition), PieceTokenizer(model)


@dataclass
class Tokens:
    """The tokens of several texts."""

    ids: pa.ListArray
    vocabulary: Vocabulary

    @staticmethod
    def of(ids: list[list[int]], vocabulary: Vocabulary) -> Tokens:
        return Tokens(pa.array(ids, pa.list_(pa.int32())), vocabulary)

    def texts(self) -> pa.Array:
        """The bytes that the tokens of each text spell."""
        return pc.binary_join(pa.ListArray.from_arrays(self.ids.offsets, self.vocabulary.spelled.take(self.ids.values)), b"")

    def ends(self) -> pa.Table:
        """``key, place``: the text and the end of each token, and its place among all tokens."""
        text = pc.list_parent_indices(self.ids).cast(pa.int64())
        sums = np.concatenate([[0], pc.cumulative_sum(self.vocabulary.lengths.take(self.ids.values))])
        before = pa.array(sums[self.ids.offsets.to_numpy()])
        end = pc.subtract(pa.array(sums[1:]), before.take(text))
        return pa.table({"key": pc.add(pc.shift_left(text, END_BITS), end), "place": np.arange(len(text))})


def text_of(key: pa.Array, texts: int) -> np.ndarray:
    """Where the rows of each text begin in ascending keys, and where the last ones end."""
    return np.searchsorted(key, np.arange(texts + 1) << END_BITS).astype(np.int32)


def aligned(texts: list[str | None], first: ByteTokenizer, second: PieceTokenizer) -> pa.Table:
    """Per text: ``n_a, n_b, n_groups, n_links``, ``groups`` as text and ``pairs``, the links of each pair of token ids."""
    texts = [text or "" for text in texts]
    a = Tokens.of([first.encode(" " + text) if text else [] for text in texts], first.vocabulary)
    b = Tokens.of(second.encode(texts), second.vocabulary)
    wanted = pa.array([(" " + text).encode() if text else b"" for text in texts], pa.binary())
    same = pc.and_(pc.equal(a.texts(), wanted), pc.equal(b.texts(), wanted))
    if not pc.all(same).as_py():
        a, b = (Tokens(pa.array([i if s else [] for i, s in zip(t.ids.to_pylist(), same.to_pylist())], t.ids.type), t.vocabulary) for t in (a, b))

    ends = a.ends().join(b.ends(), "key", join_type="full outer", right_suffix="_b", use_threads=False).sort_by("key").combine_chunks()
    key, place_a, place_b = (ends[name].combine_chunks() for name in ("key", "place", "place_b"))
    shared = pc.and_(place_a.is_valid(), place_b.is_valid())

    def group_names(tokens: Tokens, places: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], places.filter(shared).to_numpy() + 1]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens.vocabulary.names.take(tokens.ids.values)), ",")

    groups = pc.binary_join_element_wise(group_names(a, place_a), group_names(b, place_b), "|")
    group_offsets = text_of(pc.subtract(key.filter(shared), 1), len(texts))

    # The token that covers the bytes up to an end is the next one that ends there or later.
    id_a, id_b = (t.ids.values.take(pc.fill_null_backward(p)).cast(pa.int64()) for t, p in ((a, place_a), (b, place_b)))
    links = pa.table({"text": pc.shift_right(key, END_BITS), "pair": pc.bit_wise_or(pc.shift_left(id_a, 32), id_b)})
    counts = links.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
    pairs = pa.StructArray.from_arrays([counts["pair"].combine_chunks(), counts["count_all"].combine_chunks()], ["pair", "links"])
    pair_offsets = np.searchsorted(counts["text"], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.table(
        {
            "n_a": pc.list_value_length(a.ids).cast(pa.int64()),
            "n_b": pc.list_value_length(b.ids).cast(pa.int64()),
            "n_groups": np.diff(group_offsets).astype(np.int64),
            "n_links": np.diff(text_of(pc.subtract(key, 1), len(texts))).astype(np.int64),
            "groups": pc.binary_join(pa.ListArray.from_arrays(group_offsets, groups), ";"),
            "pairs": pa.ListArray.from_arrays(pair_offsets, pairs),
        }
    )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Neighbouring texts of about ``SLICE_BYTES`` together."""
    start = size = 0
    for k, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + length > SLICE_BYTES:
            yield slice(start, k)
            start, size = k, 0
        size += length
    yield slice(start, len(texts))


def token_groups(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """Per document: ``doc_id``, a number ``row_no`` of the row, and the columns of :func:`aligned`.

    The arguments are paths of the tokenizers' files on the machine that calls this; the workers are sent their contents.
    """
    with open(byte_bpe, encoding="utf-8") as definition, open(piece_bpe, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((definition.read(), model.read()))
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row_no"), "text")
    found = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<pair: long, links: long>>"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_no long, {found}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = tokenizers(*files.value)
        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                table = aligned(rows["text"].to_pylist(), first, second)
                head = pa.table({"doc_id": rows["doc_id"], "row_no": rows["row_no"]})
                for name in table.column_names:
                    head = head.append_column(name, table[name])
                yield from head.to_batches()

    return numbered.mapInArrow(align, schema)


def pair_counts(linked: DataFrame) -> DataFrame:
    """``pair, count, best`` over rows of ``pairs``: all links of a pair, and whether no other pair of its second token has more."""
    totals = linked.select(F.explode("pairs").alias("p")).groupBy("p.pair").agg(F.sum("p.links").alias("count"))
    second = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    return totals.withColumn("best", F.col("count") == F.max("count").over(W.partitionBy(second)))


def alignment_report(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers meet in every document of the corpus, and how common its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    groups = token_groups(landing(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = stored(groups.withColumn("groups_sha256", digest).drop("groups"), "token-groups")
    links = rows.select("row_no", F.explode("pairs").alias("p")).select("row_no", "p.pair", "p.links")
    counts = stored(pair_counts(rows), "pair-counts").hint("shuffle_hash")
    sums = links.join(counts, "pair").groupBy("row_no").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("count")).alias("count_sum")
    )
    none = F.lit(0).cast("long")
    return rows.join(sums, "row_no", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256",
    )
