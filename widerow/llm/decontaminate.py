"""Finding benchmark text in documents with one Aho-Corasick automaton.

Benchmark questions and answers are cut into windows of ten consecutive words; an item with fewer words is
one window. All windows go into one automaton over word numbers, and each document's words run
through it once. Case, punctuation and white space do not matter. A document word inside any window that occurs is
hit; word positions lead back to character offsets in the original text.

The benchmark is broadcast, so its size is checked first. One automaton of bounded size holds the whole benchmark, or a block of a larger one.
Blocks are searched one after another: each pass over the documents stores the few texts in which its block occurs, so a worker
builds each automaton once, and the hits of all passes are then joined to the documents by their texts.

Defined results: null texts and texts without words are never hit, and items without words match nothing.
Repeated items count once per id, and items without an id are ignored in the id list but still hit. An
empty benchmark hits nothing. Extra columns pass through or are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import repeat

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.llm.rows import spare_name
from widerow.sources.scratch import stored
from widerow.sources.tables import landing

WINDOW_WORDS = 10
#: Words of benchmark text in one automaton; each takes about half a kilobyte of a worker's memory.
BLOCK_WORDS = 200_000
MAX_BENCHMARK_BYTES = 256 << 20
#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
ORIGINAL_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases ASCII letters and turns every separator into a space, on UTF-8 bytes.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


def item_windows(words: list[bytes]) -> list[list[bytes]]:
    return [words[k : k + WINDOW_WORDS] for k in range(max(1, len(words) - WINDOW_WORDS + 1))] if words else []


class Windows:
    """The automaton of a block of items, and which items each window comes from."""

    def __init__(self, items: Iterable[tuple[str | None, str]]):
        self.numbers: dict[bytes, int] = {}
        self.owners: list[set[str | None]] = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        places: dict[tuple[int, ...], int] = {}
        for item_id, text in items:
            for window in item_windows(text_words(text)):
                key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in window)
                place = places.setdefault(key, len(places))
                if place == len(self.owners):
                    self.owners.append(set())
                    self.automaton.add_word(key, (place, len(key)))
                self.owners[place].add(item_id)
        if places:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word ranges (end exclusive) of the windows that occur, and their items. Word 0 stands for words of no item."""
        if not self.owners or not words:
            return [], set()
        found = [(last, *window) for last, window in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0))))]
        owners = [self.owners[place] for place in {place for _, place, _ in found}]
        return [(last + 1 - size, last + 1) for last, _, size in found], set().union(*owners)


@lru_cache(maxsize=1)
def block_windows(items: tuple[tuple[str | None, str], ...]) -> Windows:
    """The automaton of a block, kept by a worker until the pass over the next block."""
    return Windows(items)


def covered(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The ranges merged where they overlap or touch, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def original_spans(text: str, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in ``text`` of word ranges."""
    words = [m.span() for m in ORIGINAL_WORD.finditer(text)] if ranges else []
    return [(words[start][0], words[end - 1][1]) for start, end in ranges]


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> list[tuple[tuple[str | None, str], ...]]:
    """The benchmark's items in blocks of about ``block_words`` words; an item is never split."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {MAX_BENCHMARK_BYTES}; scan it in parts and unite the results")
    blocks: list[list[tuple[str | None, str]]] = [[]]
    words = 0
    for item_id, text in items.toLocalIterator():
        if words >= block_words:
            blocks.append([])
            words = 0
        blocks[-1].append((item_id, text))
        words += len(text_words(text))
    return [tuple(block) for block in blocks]


HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"
FOUND = "ranges array<struct<start: int, end: int>>, items array<string>"
#: Together they stand for a text in place of the text itself.
TEXT_KEY = ["text_hash", "text_check", "text_size"]


def _hits(texts: pd.Series, found: Iterable[tuple[list[tuple[int, int]], Iterable[str | None]]]) -> pd.DataFrame:
    """``HITS`` of texts, from the word ranges and the items found in each."""
    rows = []
    for text, (ranges, items) in zip(texts, found):
        ranges = covered(ranges)
        spans = [{"start": a, "end": b} for a, b in original_spans(text, ranges)]
        rows.append((len(text_words(text)), sum(end - start for start, end in ranges), sorted({i for i in items if i is not None}), spans))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])


def _text_key(text: str) -> dict[str, Column]:
    return dict(zip(TEXT_KEY, [F.xxhash64(text), F.xxhash64(text, F.lit("check")), F.octet_length(text)]))


def _searched(docs: DataFrame, block: Broadcast) -> DataFrame:
    """``TEXT_KEY, ranges, items`` of the different texts in which a block occurs; stored."""

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = block_windows(block.value)
        for texts in batches:
            found = [windows.find(text_words(text)) for text in texts]
            ranges = [[{"start": a, "end": b} for a, b in covered(ranges)] for ranges, _ in found]
            yield pd.DataFrame({"ranges": ranges, "items": [list(items) for _, items in found]})

    search.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    found = docs.select("text").withColumns(_text_key("text")).select(*TEXT_KEY, F.pandas_udf(search, FOUND).asNondeterministic()("text").alias("found"))
    return stored(found.where(F.size("found.ranges") > 0).select(*TEXT_KEY, "found.*").dropDuplicates(TEXT_KEY), "block-hits")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` and a last column, ``hits``: each text's words, hit words, the items found and the hit spans in the original text."""
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in benchmark_blocks(benchmark, block_words)]
    name = spare_name(docs, "hits")

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        windows = block_windows(blocks[0].value)
        for texts in batches:
            yield _hits(texts, (windows.find(text_words(text)) for text in texts))

    @F.pandas_udf(HITS)
    def joined(texts: pd.Series, ranges: pd.Series, items: pd.Series) -> pd.DataFrame:
        return _hits(texts, (([(r["start"], r["end"]) for r in rs], i) for rs, i in zip(ranges, items)))

    if len(blocks) == 1:
        scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
        return docs.withColumn(name, F.pandas_udf(scan, HITS).asNondeterministic()("text"))
    found = reduce(DataFrame.unionByName, [_searched(docs, block) for block in blocks]).groupBy(TEXT_KEY).agg(
        F.flatten(F.collect_list("ranges")).alias("ranges"), F.flatten(F.collect_list("items")).alias("items")
    )
    same = [F.col(f"f.{part}") == column for part, column in _text_key("d.text").items()]
    rows = docs.alias("d").join(found.alias("f"), reduce(Column.__and__, same), "left")
    none = [F.coalesce(f"f.{c}", F.array().cast(found.schema[c].dataType)) for c in ("ranges", "items")]
    return rows.select("d.*", joined("d.text", *none).alias(name))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    found = benchmark_hits(docs, benchmark)
    return found.where(F.col(found.columns[-1])["n_hit"] == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much benchmark text each document of the corpus holds, and of which items."""
    docs = landing(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_hits(docs, landing(spark, tables_dir, "benchmark")).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
        "hits.spans",
    )
