"""Secrets in texts: assignments, access keys, long hexadecimal strings, and anything that looks random.

Three patterns find secrets by their form. Beyond these, candidate strings are runs of the letters of a character class
(hexadecimal, or base 64 with its URL form) that are at least one window long. A window slides over each run, keeping the
count of every character and the Shannon entropy that follows from the counts, so each step costs the same.
Windows above the class's entropy become spans. Parts of a run that are on the allow-list of harmless strings, such as
UUIDs, alphabets, and names made of words, are left out, and the rest of the run is still read. The allow-list never removes a span that a pattern found.

Defined results: a null or empty text has no secrets. Texts are read whole. Repeated rows are scanned alike, an empty
table gives an empty result, and extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.sources.tables import landing

KINDS = ("assign", "access", "hex", "random")
Span = tuple[int, int, int]  # start, place of the kind in KINDS, end

ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Maximal runs of 20 or more characters that any of the strings below may use.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

WINDOW = 24
#: Per character class: its runs of a window or more, and the least bits a character of a suspicious window.
CLASSES = (
    (re.compile(r"(?=[0-9a-fA-F]*[a-fA-F])(?=[0-9a-fA-F]*[0-9])[0-9a-fA-F]{24,}"), 3.2),
    (re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 4.0),
)
#: Harmless parts of a run: UUIDs, and what calls itself an example or is an alphabet or number line, up to the next separators.
UUID = re.compile(r"(?i)(?<![0-9a-z])[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])")
HARMLESS = re.compile(r"(?i)example|placeholder|xxxxxx|abcdefgh|12345678")
PART = re.compile(r"[A-Za-z0-9+]+")
#: The words and numbers of a name such as getElementById; random strings have far shorter ones.
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|\+")
WORD_LETTERS = 3
LONG_HEX = re.compile(r"[0-9a-fA-F]{24,}")
#: A path of words is harmless, but for single parts of a window or more.
WORD_PATH = re.compile(r"(?i)/?(?:[a-z_-]+/){2,}[a-z_-]*")


def without(start: int, end: int, cuts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of a range beside ``cuts``, where it is a window or longer."""
    for cut, after in [*sorted(cuts), (end, end)]:
        if cut - start >= WINDOW:
            yield start, cut
        start = max(start, after)


def is_name(part: str) -> bool:
    """Whether a part of a run is made of words of ``WORD_LETTERS`` letters or more on average."""
    return len(part) >= WORD_LETTERS * len(WORDS.findall(part)) and not LONG_HEX.fullmatch(part)


def candidates(run: str) -> Iterator[tuple[int, int]]:
    """The ranges of a run that are not on the allow-list."""
    harmless = [m.span() for m in UUID.finditer(run)]
    harmless += [m.span() for m in PART.finditer(run) if is_name(m.group()) or HARMLESS.search(m.group())]
    in_path = WORD_PATH.fullmatch(run)
    for start, end in without(0, len(run), harmless):
        if in_path or WORD_PATH.fullmatch(run, start, end):
            yield from (m.span() for m in PART.finditer(run, start, end) if m.end() - m.start() >= WINDOW)
        else:
            yield start, end


def random_spans(run: str) -> Iterator[tuple[int, int]]:
    """Random-looking ranges of a run. Each class reads what the classes before it left."""
    ranges = list(candidates(run))
    for letters, least in CLASSES:
        left = []
        for start, end in ranges:
            taken = []
            for found in letters.finditer(run, start, end):
                spans = [(found.start() + a, found.start() + b) for a, b in suspicious_windows(found.group(), least)]
                if spans:
                    yield from spans
                    taken.append(found.span())
            left += without(start, end, taken)
        ranges = left


def suspicious_windows(run: str, least: float) -> Iterator[tuple[int, int]]:
    """Ranges of ``run`` covered by windows of ``least`` bits a character or more, merged where they overlap.

    The entropy of a window is ``log2(n) - sum(c * log2(c)) / n`` over its character counts ``c``; a step
    changes two counts and so two terms of the sum.
    """
    counts = Counter(run[:WINDOW])
    weight = sum(c * _LOG[c] for c in counts.values())
    most = (_LOG[WINDOW] - least) * WINDOW
    start = end = -1
    for last in range(WINDOW - 1, len(run)):
        if last >= WINDOW:
            gone, come = run[last - WINDOW], run[last]
            if gone != come:
                c, d = counts[gone], counts[come]
                weight += (c - 1) * _LOG[c - 1] - c * _LOG[c] + (d + 1) * _LOG[d + 1] - d * _LOG[d]
                counts[gone], counts[come] = c - 1, d + 1
        if weight <= most:
            if last - WINDOW + 1 > end:
                if end > 0:
                    yield start, end
                start = last - WINDOW + 1
            end = last + 1
    if end > 0:
        yield start, end


_LOG = [0.0] + [log2(n) for n in range(1, WINDOW + 2)]


def find_secrets(text: str | None) -> tuple[list[Span], list[Span]]:
    """The spans that patterns find, and random-looking ones outside of them; offsets count code points."""
    text = text or ""
    known: list[Span] = []
    random: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        known += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    for found in LONG_RUN.finditer(text):
        run, at = found.group(), found.start()
        known += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run)]
        known += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run)]
        if len(run) >= WINDOW:
            random += [(at + a, 3, at + b) for a, b in random_spans(run)]
    added = [span for span in random if not any(start <= span[0] and span[2] <= end for start, _, end in known)]
    return sorted(known), sorted(added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


SECRETS = "n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string"


def secrets():
    """A column function of a text: its secrets, counted by kind and written as ``kind:start:end``."""

    @F.pandas_udf(SECRETS)
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            known, random = find_secrets(text)
            kinds = Counter(kind for _, kind, _ in known)
            digest = hashlib.sha256(written(known).encode()).hexdigest()
            rows.append((kinds[0], kinds[1], kinds[2], len(random), digest, written(sorted(known + random))))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"], dtype=object)

    return of_texts.asNondeterministic()


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document of the corpus holds secrets, by kind."""
    docs: DataFrame = landing(spark, tables_dir, "documents")
    return docs.select("doc_id", secrets()("text").alias("found")).select("doc_id", "found.*")
