"""Strongest chains against Dijkstra's algorithm."""

import heapq
import math
import random
from collections import Counter

import pytest

from rowcraft.operators.chains import strongest_chains


def _dijkstra(edges, source):
    links = {}
    for (u, v), n in Counter(edges).items():
        links.setdefault(u, []).append((v, 1 / n))
    costs, queue = {}, [(0.0, source)]
    while queue:
        cost, u = heapq.heappop(queue)
        if u not in costs:
            costs[u] = cost
            for v, w in links.get(u, ()):
                heapq.heappush(queue, (cost + w, v))
    return costs


@pytest.mark.parametrize("seed,hub_links,delta", [(1, 100, 0.5), (2, 4, 0.2)])
def test_costs_equal_dijkstra(spark, seed, hub_links, delta):
    rng = random.Random(seed)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(90)]
    edges += [e for e in edges[:30] for _ in range(rng.randint(0, 6))] + [(50, 3), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    rows = strongest_chains(spark, df, edges[0][0], delta, hub_links).collect()
    want, n = _dijkstra(edges, edges[0][0]), Counter(edges)
    got = {r.vertex: r.cost for r in rows}
    assert len(rows) == len(want) and got.keys() == want.keys()
    for r in rows:
        assert math.isclose(r.cost, want[r.vertex], abs_tol=1e-12)
        assert r.via is None if r.vertex == edges[0][0] else math.isclose(r.cost, got[r.via] + 1 / n[r.via, r.vertex], abs_tol=1e-12)


def test_a_source_without_links_reaches_itself(spark):
    df = spark.createDataFrame([(1, 2)], "src long, dst long")
    assert [tuple(r) for r in strongest_chains(spark, df, 9).collect()] == [(9, 0.0, None)]
