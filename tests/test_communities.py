"""Communities and centrality of the topic-unit graph against plain calculations on small graphs."""

import random

import numpy as np
import pytest

from tagscope.operators import communities

EDGES = "topic string, unit string, weight long"


def greedy(edges):
    """The definition, step by step: every pair of communities is looked at before each merge."""
    nodes = sorted({("topic", t) for t, _, _ in edges} | {("unit", u) for _, u, _ in edges})
    groups = [{n} for n in nodes]
    whole = sum(w for *_, w in edges)
    of = lambda g, kind: sum(w for t, u, w in edges if (kind, t if kind == "topic" else u) in g)
    between = lambda a, b: sum(w for t, u, w in edges if (("topic", t) in a and ("unit", u) in b) or (("topic", t) in b and ("unit", u) in a))
    gain = lambda a, b: whole * between(a, b) - of(a, "topic") * of(b, "unit") - of(b, "topic") * of(a, "unit")
    while len(groups) > 1:
        best, i, j = max((gain(groups[i], groups[j]), -i, -j) for j in range(len(groups)) for i in range(j))
        if best <= 0:
            break
        groups[-i] |= groups.pop(-j)
    return {(*n, k + 1) for k, g in enumerate(groups) for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_communities_against_the_definition(spark, seed):
    r = random.Random(seed)
    edges = [(f"t{t}", f"{'tu'[u % 2]}{u}", r.randint(1, 3)) for t in range(9) for u in range(6) if r.random() < 0.4]
    found = communities.communities(spark.createDataFrame(edges, EDGES)).collect()
    assert {tuple(x) for x in found} == greedy(edges)


def test_planted_communities(spark):
    # Two made-up programmes that share one weak link, with weights whose products exceed 64 bits.
    edges = [(f"{p}{t}", f"{p.upper()}{u}", 10**12) for p in "ab" for t in range(4) for u in range(3)] + [("a0", "B0", 1)]
    found = {r.name: r.community for r in communities.communities(spark.createDataFrame(edges, EDGES)).collect()}
    assert all((found[n] == 1) == (n[0] in "aA") for n in found) and set(found.values()) == {1, 2}
    assert communities.communities(spark.createDataFrame([], EDGES)).count() == 0
    with pytest.raises(ValueError):
        communities.communities(spark.createDataFrame(edges, EDGES), most_edges=5)


def test_centrality_against_a_dense_solution(spark):
    r = random.Random(5)
    edges = [(f"n{t}", f"n{u}", r.randint(1, 50)) for t in range(12) for u in range(7) if r.random() < 0.3]
    nodes = sorted({("topic", t) for t, _, _ in edges} | {("unit", u) for _, u, _ in edges})
    weights = np.zeros((len(nodes), len(nodes)))
    for t, u, w in edges:
        a, b = nodes.index(("topic", t)), nodes.index(("unit", u))
        weights[a, b] = weights[b, a] = w
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    found = {(r.kind, r.name): r.score for r in communities.centrality(spark.createDataFrame(edges, EDGES)).collect()}
    assert [found[n] for n in nodes] == pytest.approx(exact.tolist(), rel=1e-6) and len(found) == len(nodes)
    assert communities.centrality(spark.createDataFrame([], EDGES)).count() == 0
