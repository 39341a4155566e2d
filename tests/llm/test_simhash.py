import numpy as np
import xxhash
from corpus import documents
from widerow.llm.golay import nearby_codewords
from widerow.llm.simhash import fingerprint, near_duplicates, search_keys, without_near_copies


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [words[k : k + 3] for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def flipped(rng, value, bits):
    for bit in rng.choice(64, bits, replace=False):
        value ^= 1 << int(bit)
    return value


def test_words_one_bit_apart_share_a_codeword():
    words = np.arange(0, 1 << 23, 997, dtype=np.uint32)
    near, used = nearby_codewords(words)
    for bit in range(23):
        nearest = nearby_codewords(words ^ np.uint32(1 << bit))[0][:, 0]
        assert ((near == nearest[:, None]) & used).any(1).all()


def test_keys_find_every_pair_up_to_three_bits_apart():
    rng = np.random.default_rng(1)
    for bits in (1, 2, 3):
        left = [int(x) for x in rng.integers(0, 1 << 63, 300)]
        right = [flipped(rng, x, bits) for x in left]
        keys = []
        for prints in (left, right):
            for asking in (False, True):
                key, row = search_keys(np.array(prints, dtype=np.uint64), asking)
                keys.append(set(zip(row.tolist(), key.tolist())))
        filed_left, asked_left, filed_right, asked_right = keys
        assert {row for row, _ in (filed_left & asked_right) | (filed_right & asked_left)} == set(range(300))


def test_fingerprint_reads_whole_texts_and_odd_ones():
    for text in (None, "", " \t", "One", "one two", "a b c d", "ÄRGER Über alles İ", "w1 w2 w3 w4 " * 200_000):
        assert fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = [" ".join(rng.choice(list("abcdefghijklmnop"), 400)) for _ in range(12)]
    texts = base + [t + " tail" for t in base] + [base[0]] * 5 + [None, "", "  "]
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    assert sorted(r.doc_id for r in without_near_copies(documents(spark, texts)).collect()) == sorted(set(group))


def test_one_row_of_a_group_stays_without_or_with_repeated_ids(spark):
    same = ["one two three", "ONE two three", "One  two three", "one two three"]
    for ids in ([None] * 4, [1] * 4, [1, 1, None, 2]):
        assert without_near_copies(documents(spark, same, ids=ids)).count() == 1
    assert without_near_copies(documents(spark, [*same, "quite another text"], ids=[None] * 5)).count() == 2


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
