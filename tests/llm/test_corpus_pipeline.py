import collections

import corpus_pipeline
from widerow.llm.exact_dedup import exact_duplicates
from widerow.llm.decontaminate import without_benchmark_text
from widerow.sources.tables import landing


def test_every_stage_takes_effect_on_odd_rows(spark, data_root):
    """The odd tables hold null and empty texts, repeated rows and repeated ids."""
    folder = f"{data_root}/odd"
    docs = landing(spark, folder, "documents")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == [*docs.columns, "copy_no"]
    rows = mix.collect()
    known = {tuple(r) for r in docs.collect()}
    assert rows and all(tuple(r)[:-1] in known for r in rows)
    copies = collections.defaultdict(list)
    for r in rows:
        copies[r.doc_id, r.text].append(r.copy_no)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in copies.values())
    left = mix.where("copy_no = 1")
    assert exact_duplicates(left).where("group_size > 1").isEmpty()
    assert without_benchmark_text(left, landing(spark, folder, "benchmark")).count() == left.count()
