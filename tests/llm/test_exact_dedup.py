import duckdb
from corpus import documents
from widerow.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicate_report, exact_duplicates, merge_runs, text_digests, without_exact_copies


def test_groups_by_text_without_regard_to_white_space(spark):
    docs = documents(spark, ["a  b", None, "a\tb", "", " ", "c", "a b"], ids=[5, 6, 2, 3, 4, None, 9]).repartition(5)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert found == {
        5: (2, 3, False), 2: (2, 3, True), 9: (2, 3, False), 6: (3, 2, False), 3: (3, 2, True), 4: (4, 1, True), None: (None, 1, True)
    }


def test_one_of_several_repeated_rows_stays(spark):
    docs = documents(spark, ["same", "same", "same", "other"], ids=[1, 1, 1, 2])
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_merge_needs_several_rounds_for_many_runs(spark):
    docs = documents(spark, ["x", "y"] * 40).repartition(40)
    assert sorted((r.first.doc_id, r["size"]) for r in merge_runs(text_digests(docs), fan_in_bits=1).collect()) == [(0, 40), (1, 40)]


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0


def test_report_equals_plain_sql(spark, small_dir):
    found = {tuple(r) for r in exact_duplicate_report(spark, small_dir).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()}
    base = duckdb.connect()
    base.execute(f"CREATE VIEW documents AS SELECT * FROM '{small_dir}/documents.parquet'")
    assert found == set(base.execute(EXACT_DUPLICATES_SQL).fetchall())
