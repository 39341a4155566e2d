import datetime

from widerow.plans import user_store

COLS = "user_id string, line_id bigint, country string, gender string, birth_year string, access string, received_at timestamp"


def ts(day, hour=0):
    return datetime.datetime(2020, 10, day, hour)


def test_merge_inserts_replaces_and_is_idempotent(spark, tmp_path):
    # Made-up profiles: u1 changes twice in the batch, u2 is untouched, u3 is new, u4 repeats its value.
    target = spark.createDataFrame(
        [("u1", 1, "US", "male", "1980", "paid", ts(1)), ("u2", 2, "FR", "", "", "free", ts(1)), ("u4", 4, "DE", "female", "1990", "trial", ts(1))],
        COLS,
    )
    batch = spark.createDataFrame(
        [
            ("u1", 10, "US", "male", "1980", "trial", ts(20)),
            ("u1", 12, "CA", "male", "1980", "trial", ts(21)),
            ("u1", 11, "GB", "male", "1980", "trial", ts(21)),
            ("u3", 13, "JP", "", "2001", "free", ts(22)),
            ("u4", 14, "DE", "female", "1990", "trial", ts(22)),
        ],
        COLS,
    )
    target.write.parquet(f"{tmp_path}/users")
    merged = {r["user_id"]: r for r in user_store.merge_user_batch(spark, f"{tmp_path}/users", batch, f"{tmp_path}/merged").collect()}
    assert {k: r["action"] for k, r in merged.items()} == {"u1": "updated", "u2": "unchanged", "u3": "inserted", "u4": "updated"}
    assert (merged["u1"]["line_id"], merged["u1"]["country"]) == (12, "CA")
    assert (merged["u4"]["line_id"], merged["u2"]["line_id"]) == (14, 2)

    again = {r["user_id"]: r for r in user_store.merge_user_batch(spark, f"{tmp_path}/merged", batch, f"{tmp_path}/again").collect()}
    assert {k: r["action"] for k, r in again.items()} == {"u1": "updated", "u2": "unchanged", "u3": "updated", "u4": "updated"}
    assert {k: r[:-1] for k, r in again.items()} == {k: r[:-1] for k, r in merged.items()}
    assert sorted(spark.read.parquet(f"{tmp_path}/users").collect()) == sorted(target.collect())


def test_merge_with_an_empty_side(spark):
    rows = spark.createDataFrame([("u1", 1, "US", "", "", "paid", ts(1))], COLS)
    empty = rows.limit(0)
    assert [r.action for r in user_store.merged_users(rows, empty).collect()] == ["unchanged"]
    assert [r.action for r in user_store.merged_users(empty, rows).collect()] == ["inserted"]
