import collections
import itertools
import random

import numpy as np
import pytest

from widerow.plans import cowatch
from widerow.plans.play_jobs import typed_play_facts


def plain_pairs(viewed, least=5):
    """Shared viewers by comparing the viewers of every two titles."""
    by_title = collections.defaultdict(set)
    for user, title in viewed:
        by_title[title].add(user)
    pairs = {(a, b): len(by_title[a] & by_title[b]) for a, b in itertools.combinations(sorted(by_title), 2)}
    return {pair: n for pair, n in pairs.items() if n >= least}, by_title


def frame(spark, viewed):
    return spark.createDataFrame(sorted(viewed), "user_id string, media_id string")


def graph(spark, edges):
    return cowatch.neighbours(spark.createDataFrame(edges, "media_a string, media_b string, users long"))


def made_up_viewers():
    """Accounts with a few titles each, and one shared account that has them all."""
    draw = random.Random(3)
    titles = [f"tt{k:03}" for k in range(60)] + [""]
    viewed = {(f"u{u}", draw.choice(titles)) for u in range(150) for _ in range(draw.randrange(1, 15))}
    return viewed | {("shared", t) for t in titles}


def test_pairs_equal_a_plain_count_in_blocks_of_any_size(spark):
    viewed = made_up_viewers()
    expected, _ = plain_pairs(viewed)
    assert expected
    for size in (1, 7, 500):
        found = cowatch.shared_viewers(frame(spark, viewed), block_titles=size).collect()
        assert {(r.media_a, r.media_b): r.users for r in found} == expected and len(found) == len(expected)


def test_tables(spark, small_dir):
    viewed = {(r.user_id, r.media_id) for r in typed_play_facts(spark, small_dir).collect() if r.user_id != ""}
    expected, by_title = plain_pairs(viewed)
    found = {(r.media_a, r.media_b): (r.common, r.jaccard) for r in cowatch.title_jaccard_similarity(spark, small_dir).collect()}
    assert found.keys() == expected.keys()
    for (a, b), (common, share) in found.items():
        assert common == expected[a, b] and share == pytest.approx(common / len(by_title[a] | by_title[b]))


def test_similar_titles_keep_their_error_bounds(spark):
    # Made-up titles in families whose members share between 30% and all of their viewers.
    draw = random.Random(9)
    viewed = set()
    for family in range(60):
        base = [f"u{family}-{k}" for k in range(draw.randrange(5, 120))]
        for member in range(4):
            kept = draw.uniform(0.6, 1)
            viewed |= {(u if draw.random() < kept else f"{u}-{member}", f"t{family}-{member}") for u in base}
    _, by_title = plain_pairs(viewed, 10**9)
    exact = {(a, b): len(by_title[a] & by_title[b]) / len(by_title[a] | by_title[b]) for a, b in itertools.combinations(sorted(by_title), 2)}
    found = {(r.media_a, r.media_b): r.jaccard_est for r in cowatch.similar_titles(frame(spark, viewed)).collect()}
    alike = [p for p, j in exact.items() if j >= 0.6]
    assert len(alike) > 50 and sum(p in found for p in alike) >= 0.9 * len(alike)
    assert sum(exact[p] >= 0.4 for p in found) >= 0.9 * len(found)
    assert sum(abs(exact[p] - j) <= 0.1 for p, j in found.items()) >= 0.95 * len(found)


def test_pagerank_agrees_with_a_dense_solution(spark):
    expected, _ = plain_pairs(made_up_viewers())
    ranks = {r.node: r.rank for r in cowatch.pagerank(graph(spark, [(*p, n) for p, n in expected.items()])).collect()}
    nodes = sorted({t for p in expected for t in p})
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in expected.items():
        weights[nodes.index(a), nodes.index(b)] = weights[nodes.index(b), nodes.index(a)] = n
    flow = weights / weights.sum(axis=0)
    solved = np.linalg.solve(np.eye(len(nodes)) - 0.85 * flow, np.full(len(nodes), 0.15 / len(nodes)))
    assert ranks.keys() == set(nodes)
    assert np.allclose([ranks[n] for n in nodes], solved, atol=1e-8) and sum(ranks.values()) == pytest.approx(1)


def test_components(spark):
    chain = [(f"a{k:02}", f"a{k + 1:02}", 5) for k in range(20)]
    found = cowatch.components(graph(spark, [*chain, ("z", "b", 9), ("c", "z", 9)])).collect()
    assert {r.node: (r.component, r["size"]) for r in found} == {f"a{k:02}": ("a00", 21) for k in range(21)} | dict.fromkeys("bcz", ("b", 3))


def test_communities_find_planted_groups(spark):
    # Made-up groups of titles, each closely tied, with weak ties between the groups.
    groups = [[f"{name}{k}" for k in range(8)] for name in "pqr"]
    edges = [(a, b, 20) for group in groups for a, b in itertools.combinations(group, 2)]
    edges += [(groups[k][0], groups[k + 1][0], 5) for k in range(2)]
    found = [sorted(map(tuple, cowatch.communities(graph(spark, edges)).collect())) for _ in range(2)]
    assert found[0] == found[1] == [(node, group[0]) for group in groups for node in group]


def test_no_pairs(spark):
    empty = spark.createDataFrame([], "user_id string, media_id string")
    assert cowatch.shared_viewers(empty).collect() == [] and cowatch.similar_titles(empty).collect() == []
    none = graph(spark, [])
    assert cowatch.pagerank(none).collect() == [] and cowatch.components(none).collect() == [] and cowatch.communities(none).collect() == []
