import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from corpus import documents, saved
from widerow.llm.token_alignment import aligned, alignment_report, byte_letters, tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [
    None,
    "",
    " ",
    "The quick brown fox, the lazy dog.",
    "The quick brown fox, the lazy dog.",
    "Donaudampfschifffahrtsgesellschaft über Größe\n\n\tund  Straße",
    "<|endoftext|> and </s> are plain text",
    "not kept: ▁",
    "\x00\x7f \U0001f600\U0001f600 日本語のテキスト",
    "a",
    "word " * 3000,
]


@pytest.fixture(scope="module")
def both():
    first = Tokenizer.from_file(BYTES)
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=PIECES)


def ranges(tokens):
    """``id, start, end`` of each token given as id and bytes."""
    found, at = [], 0
    for token, spelled in tokens:
        found.append((token, at, at + len(spelled)))
        at += len(spelled)
    return found


def plain(text, both):
    """Links and groups of one text by comparing every token with every other."""
    first, second = both
    letters = byte_letters()
    if not text:
        return [], [], [], ""
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([i - 3]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
    if any(b"".join(s for _, s in t) != (" " + text).encode() for t in (a, b)):
        return [], [], [], ""
    a, b = ranges(a), ranges(b)
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    cuts = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
    names = ["|".join(",".join(str(i) for i, s, e in t if s >= lo and e <= hi) for t in (a, b)) for lo, hi in zip(cuts, cuts[1:])]
    return a, b, links, ";".join(names)


def test_equals_comparing_all_tokens(spark, tmp_path, both):
    letters = random.Random(5)
    mixed = ["".join(letters.choice(["ab", " ", "  ", "é", "\n", "'s", "12", "Wort", " the", "#", "\x1c"]) for _ in range(60)) for _ in range(200)]
    texts = [t if t is None or len(t) < 2000 else t[:2000] for t in TEXTS] + mixed
    saved(documents(spark, texts).repartition(4), tmp_path, "documents")
    found = {r.doc_id: tuple(r)[1:] for r in alignment_report(spark, str(tmp_path)).collect()}
    whole = [plain(text, both) for text in texts]
    counts = collections.Counter(link for *_, links, _ in whole for link in links)
    best = collections.defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    for k, (a, b, links, groups) in enumerate(whole):
        n_best = sum(counts[link] == best[link[1]] for link in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        assert found[k] == (len(a), len(b), groups.count(";") + bool(groups), len(links), n_best, sum(map(counts.get, links)), digest), texts[k]


def test_long_white_space_and_words(both):
    with open(BYTES, encoding="utf-8") as definition, open(PIECES, "rb") as model:
        first, second = tokenizers(definition.read(), model.read())
    for text in (" " * 1_000_000 + "x", "\n" * 300_000, "x" * 300_000):
        counted = aligned([text], first, second).to_pylist()[0]
        assert counted["n_a"] == len(both[0].encode(" " + text, add_special_tokens=False).ids)
        assert counted["n_b"] == len(both[1].encode(text))


def test_empty_table_and_repeated_rows(spark, tmp_path):
    saved(documents(spark, []), tmp_path, "documents")
    assert alignment_report(spark, str(tmp_path)).collect() == []
    saved(documents(spark, ["a word", "a word", "a word"], ids=[1, 1, None]), tmp_path / "more", "documents")
    rows = alignment_report(spark, str(tmp_path / "more")).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {6}
