"""Property tests: small generated inputs against plain-Python brute force."""

import math
from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from rowcraft.operators import graph as G
from rowcraft.sources.text import adjacency_edges
from tests.oracle import rows_of_spark

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

rating_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(1, 6), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.0, 5.0, None])),
    min_size=1,
    max_size=40,
)


def _brute_cosine(rows):
    by_user = {}
    for u, i, r in rows:
        if r is not None:
            by_user.setdefault(u, []).append((i, r))
    acc = {}
    for hist in by_user.values():
        for ia, x in hist:
            for ib, y in hist:
                if ia < ib:
                    s = acc.setdefault((ia, ib), [0.0, 0.0, 0.0, 0])
                    s[0] += x * y
                    s[1] += x * x
                    s[2] += y * y
                    s[3] += 1
    out = {}
    for p, (sxy, sxx, syy, n) in acc.items():
        den = math.sqrt(sxx) * math.sqrt(syy)
        out[p] = (round(0.0 if den == 0 else sxy / den, 9), n)
    return out


graphs = st.lists(st.tuples(st.integers(1, 9), st.lists(st.integers(1, 9), max_size=4)), min_size=1, max_size=12)


def _brute_bfs(lines, source, max_depth):
    adj = {}
    for v, nbs in lines:
        adj.setdefault(v, []).extend(nbs)
    dist = {source: 0}
    q = deque([source])
    while q:
        v = q.popleft()
        if dist[v] == max_depth:
            continue
        for w in adj.get(v, []):
            if w not in dist:
                dist[w] = dist[v] + 1
                q.append(w)
    return dist


@SETTINGS
@given(graphs, st.integers(1, 9), st.integers(0, 4))
def test_bfs_matches_queue_search(spark, lines, source, depth):
    text = [" ".join(str(x) for x in [v, *nbs]) + " " for v, nbs in lines]
    edges = adjacency_edges(spark.createDataFrame([Row(line=t) for t in text]))
    got = dict(rows_of_spark(G.bfs_distances(spark, edges, source, depth)))
    assert got == _brute_bfs(lines, source, depth)


@SETTINGS
@given(graphs, st.lists(st.tuples(st.integers(1, 9), st.integers(1, 9)), min_size=1, max_size=4), st.integers(1, 4))
def test_separation_matches_queue_search(spark, lines, pairs, depth):
    text = [" ".join(str(x) for x in [v, *nbs]) for v, nbs in lines]
    edges = adjacency_edges(spark.createDataFrame([Row(line=t) for t in text]))
    got = {(s, t): (d, n) for s, t, d, n in rows_of_spark(G.degrees_of_separation(spark, edges, pairs, depth))}
    occurrences = [(v, w) for v, nbs in lines for w in nbs]
    want = {}
    for s, t in set(pairs):
        dist = _brute_bfs(lines, s, depth)
        if s == t:
            want[(s, t)] = (0, 0)
        elif t in dist:
            d = dist[t]
            want[(s, t)] = (d, sum(1 for v, w in occurrences if w == t and dist.get(v) == d - 1))
        else:
            want[(s, t)] = (None, 0)
    assert got == want
