import os

from widerow.sources.scratch import Rounds, new_folder, stored


def test_only_the_latest_round_is_kept(spark):
    other = stored(spark.range(3), "other")
    mark = os.path.basename(new_folder(spark, "round"))
    rounds = Rounds(mark)
    numbers = rounds.store(spark.range(5))
    folder = os.path.dirname(rounds.path)
    for _ in range(3):
        numbers = rounds.store(numbers.selectExpr("id + 1 AS id"))
    assert sorted(r.id for r in numbers.collect()) == [3, 4, 5, 6, 7]
    assert [name for name in os.listdir(folder) if name.startswith(mark)] == [os.path.basename(rounds.path)]
    assert other.count() == 3
