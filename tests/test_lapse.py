import collections
import datetime
import os

import numpy as np
import pytest

from widerow.plans import lapse
from widerow.plans.dimension_jobs import first_play_copies
from widerow.plans.play_jobs import typed_facts

DAY = datetime.timedelta(days=1)
AT = datetime.datetime(2020, 10, 26)


def ranks_right(scores, lapsed):
    """The share of pairs of a lapsed and a returning account in which the lapsed one scores higher; ties count half."""
    low, high = np.asarray(scores)[~lapsed], np.asarray(scores)[lapsed]
    return np.mean((high[:, None] > low) + (high[:, None] == low) / 2)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_beat_the_share_of_lapsed_accounts_and_rank_like_play_counts(spark, data_root, folder):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    tables = os.path.join(data_root, folder)
    rated = {r.user_id: r for r in lapse.predict_lapsing_accounts(spark, tables).collect()}
    before, after = collections.defaultdict(list), set()
    for r in typed_facts(first_play_copies(spark, tables)).where("user_id <> '' and played_at is not null").collect():
        if AT - 14 * DAY <= r.played_at < AT and r.received_at < AT:
            before[r.user_id].append(r.played_at)
        if AT <= r.played_at < AT + 7 * DAY:
            after.add(r.user_id)
    assert {u: (r.plays, r.last_played_at) for u, r in rated.items()} == {u: (len(t), max(t)) for u, t in before.items()}
    assert len(rated) >= 1000
    lapsed = np.array([u not in after for u in rated])
    chance = np.array([r.lapse_probability for r in rated.values()])
    assert chance.min() >= 0 and chance.max() <= 1
    assert np.mean((chance - lapsed) ** 2) < 0.95 * np.mean((lapsed.mean() - lapsed) ** 2)
    assert ranks_right(chance, lapsed) >= ranks_right([-r.plays for r in rated.values()], lapsed) - 0.01


def test_lines_received_later_change_nothing_and_thin_histories_get_a_rating(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    at = AT.replace(tzinfo=datetime.timezone.utc)

    def rate(plays):
        frame = spark.createDataFrame(plays, "user_id string, played_at timestamp, received_at timestamp")
        return {r.user_id: (r.plays, round(r.lapse_probability, 9)) for r in lapse.lapse_probabilities(frame, at).collect()}

    # Made-up accounts: half of them play daily, the others stopped after a single play; some start only in the last week.
    plays = [(f"daily{u}", AT - n * DAY, AT - n * DAY) for u in range(20) for n in range(1, 20)]
    plays += [(f"gone{u}", AT - 12 * DAY, AT - 12 * DAY) for u in range(20)] + [(f"new{u}", AT - 2 * DAY, AT - 2 * DAY) for u in range(5)]
    rated = rate(plays)
    assert len(rated) == 45 and rated["daily0"][1] < 0.1 and rated["gone0"][1] > 0.9
    assert rate(plays + [("gone0", AT - 3 * DAY, AT), ("late", AT - DAY, AT + DAY), ("gone1", AT + DAY, AT + DAY)]) == rated
    assert rate([p for p in plays if p[0].startswith("new")]) == {f"new{u}": (1, 0.5) for u in range(5)}
    assert rate([p for p in plays if p[0].startswith("daily")])["daily3"] == (14, round(1 / 22, 9))
    assert rate([("a", AT + DAY, AT + DAY)]) == {}
