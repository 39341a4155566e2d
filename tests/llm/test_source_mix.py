import pytest
from corpus import documents, saved
from widerow.llm.source_mix import mixed, source_mix_report


def plain_targets(sizes):
    """Targets by sharing what is left again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    targets, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] >= 3 * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def test_sources_come_near_their_targets(spark, tmp_path):
    texts, sources = [], []
    for source, count, words in (("a", 20, 30), ("b", 900, 40), (None, 400, 11), ("c", 1, 0), ("é", 300, 5)):
        texts += [" ".join(["w"] * words)] * count
        sources += [source] * count
    saved(documents(spark, [*texts, None], [*sources, "b"]), tmp_path, "documents")
    rows = source_mix_report(spark, str(tmp_path)).collect()
    sizes = {"a": 600, "b": 36000, None: 4400, "c": 0, "é": 1500}
    source_of = dict(enumerate([*sources, "b"]))
    targets = plain_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    assert len(rows) == len(texts) + 1
    for row in rows:
        source = source_of[row.doc_id]
        taken[source] += row.taken
        assert row.source_size == sizes[source] and row.taken <= 3 * row["size"]
        assert row.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.03)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, source_mix_report(spark, str(tmp_path)).collect()))


def test_copies_are_numbered_and_other_columns_kept(spark):
    docs = documents(spark, ["w w w w"] * 3 + ["w"] * 400, ["a"] * 3 + ["b"] * 400).withColumnRenamed("run", "Copy_No")
    rows = mixed(docs).where("source = 'a'").collect()
    assert sorted((r.doc_id, r.copy_no_) for r in rows) == [(i, k) for i in range(3) for k in (1, 2, 3)]
    assert mixed(documents(spark, [])).count() == 0
    assert mixed(documents(spark, [None, ""])).count() == 0
