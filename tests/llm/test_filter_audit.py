import itertools
import re

from corpus import saved
from widerow.llm.filter_audit import filter_audit_report

LONG = " ".join(f"w{k}" for k in range(120))
TEXTS = [
    None,
    "",
    "",
    "short",
    "SHOUTED " * 3,
    "a & b",
    LONG,
    LONG,
    LONG + " #",
    "same words " * 80,
    "SAME #words " * 80,
    "SAME #words " * 80,
    LONG.upper(),
    "w w " * 99 + " x",
    LONG.replace(" ", "\x0b\x1c") + " " + LONG,
    "long text " * 300_000,
]


def fails(name, row, rows):
    """Each filter as its definition says."""
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": row[0] is not None and any(r[0] is not None and r[0] < row[0] and (r[1] or "") == text for r in rows),
    }[name]


def plain(rows, good, toxic):
    """Every order run over every document."""
    found, shapley = {}, {}
    failed = [{f for f in "ABCDE" if fails(f, row, rows)} for row in rows]
    for part in {r[2] or "" for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [k for k, r in enumerate(rows) if (r[2] or "") == part]
            start = left
            for step, f in enumerate(order, 1):
                gone = [k for k in left if f in failed[k]]
                earlier = [k for k in start if k not in left and f in failed[k]]
                left = [k for k in left if k not in gone]
                ids = [rows[k][0] for k in gone]
                unique = sum(failed[k] == {f} for k in start)
                found[part, order, step] = (len(left), len(gone), len(earlier), unique, sum(i in good for i in ids), sum(i in toxic for i in ids))
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


def audit(spark, tmp_path, rows, labels):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, mask string")
    saved(docs.repartition(3), tmp_path, "documents")
    saved(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), tmp_path, "labels")
    return [tuple(r) for r in filter_audit_report(spark, str(tmp_path)).collect()]


def test_equals_running_every_order(spark, tmp_path):
    rows = [(k, text, ["en", None, "", "de"][k % 4]) for k, text in enumerate(TEXTS + TEXTS[::-1])]
    rows += [(None, "", "en"), (6, LONG, "en"), (40, "a & b", None)]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 30)] + [(4, 1, None), (None, 1, 1)]
    good, toxic = {d for d, q, _ in labels if q == 1 and d is not None}, {d for d, _, t in labels if t == 1 and d is not None}
    found = audit(spark, tmp_path, rows, labels)
    assert len(found) == 3 * 120 * 5
    assert {r[:3]: r[3:] for r in found} == plain(rows, good, toxic)


def test_empty_table(spark, tmp_path):
    assert audit(spark, tmp_path, [], []) == []
