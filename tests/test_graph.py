import numpy as np
import pytest
from pyspark.sql import Row

from rowcraft.operators import graph as G
from rowcraft.plans import graph as P
from rowcraft.sources.text import adjacency_edges, adjacency_rows
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (P.adjacency_text_ingest, P.ADJACENCY_TEXT_INGEST_SQL),
    (P.vertex_degrees, P.VERTEX_DEGREES_SQL),
    (P.bfs_distances, P.BFS_DISTANCES_SQL),
    (P.bfs_level_stats, P.BFS_LEVEL_STATS_SQL),
    (P.degrees_of_separation, P.DEGREES_OF_SEPARATION_SQL),
    (P.degrees_of_separation_batch, P.DEGREES_OF_SEPARATION_BATCH_SQL),
    (P.vertex_triangles, P.VERTEX_TRIANGLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_graph_jobs_match_sql(spark, sf001, odd, job, sql):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql)


def test_hub_reaches_weak_vertex(spark, sf001):
    (row,) = rows_of_spark(P.degrees_of_separation(spark, sf001))
    assert row[0] == 5306 and row[1] == 14 and row[2] is not None and row[3] > 0


# Adjacency lines of a small graph: vertex 4 spans two lines, 6 has no edges.
DIAMOND = ["1 2 3", "2 1 4", "3 1 4", "4 2 3", "4 5 ", "5 4", "6"]


def _edges(spark, lines=DIAMOND):
    return adjacency_edges(spark.createDataFrame([Row(line=s) for s in lines]))


@pytest.mark.parametrize(
    "source,target,depth,want",
    [(1, 4, 10, (2, 2)), (1, 5, 10, (3, 1)), (1, 5, 2, (None, 0)), (1, 6, 10, (None, 0)), (1, 1, 10, (0, 0))],
)
def test_separation_small_cases(spark, source, target, depth, want):
    (row,) = rows_of_spark(G.degrees_of_separation(spark, _edges(spark), [(source, target)], depth))
    assert (row[2], row[3]) == want


def test_separation_batch_equals_single_pairs(spark):
    pairs = [(1, 4), (1, 5), (1, 6), (1, 1), (5, 1), (2, 3)]
    batch = {(s, t): (d, n) for s, t, d, n in rows_of_spark(G.degrees_of_separation(spark, _edges(spark), pairs))}
    for p in pairs:
        (row,) = rows_of_spark(G.degrees_of_separation(spark, _edges(spark), [p]))
        assert batch[p] == (row[2], row[3])


def test_trailing_space_and_tab_separators(spark):
    got = sorted(rows_of_spark(_edges(spark, ["4 5 ", "7\t8  9\t"])))
    assert got == [(4, 5), (7, 8), (7, 9)]


def test_bad_token_fails(spark):
    with pytest.raises(Exception):
        _edges(spark, ["1 x"]).collect()


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        parent.setdefault(s, s)
        parent.setdefault(d, d)
    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    return {v: min(vs) for vs in groups.values() for v in vs}


def test_components_small(spark):
    lines = DIAMOND + ["9 8", "8 7", "10 10", "11"]
    heads = adjacency_rows(spark.createDataFrame([Row(line=s) for s in lines]))
    got = dict(rows_of_spark(G.connected_components(spark, _edges(spark, lines), heads)))
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 9: 7, 8: 7, 7: 7, 10: 10, 11: 11}


def test_components_long_chain(spark):
    lines = [f"{i + 1} {i}" for i in range(1, 60)]
    got = dict(rows_of_spark(G.connected_components(spark, _edges(spark, lines))))
    assert set(got.values()) == {1} and len(got) == 60


def test_components_match_union_find(spark, odd):
    edges = rows_of_sql(odd, f"WITH {P.EDGES_CTE} SELECT src, dst FROM edges")
    heads = rows_of_sql(odd, "SELECT CAST(regexp_split_to_array(trim(line), '\\s+')[1] AS BIGINT) FROM graph_lines")
    want = _components_brute(edges + [(h, h) for (h,) in heads])
    got = dict(rows_of_spark(P.connected_components(spark, odd)))
    assert got == want


def test_hub_split_gives_identical_results(spark, odd):
    edges = adjacency_edges(spark.read.parquet(f"{odd}/graph_lines.parquet"))
    plain = sorted(rows_of_spark(G.bfs(spark, edges, [5306], 10)))
    split = sorted(rows_of_spark(G.bfs(spark, edges, [5306], 10, hub_links=20)))
    assert plain == split and len(plain) > 1
    pairs = [(5306, 14), (14, 5306)]
    assert sorted(rows_of_spark(G.degrees_of_separation(spark, edges, pairs))) == sorted(
        rows_of_spark(G.degrees_of_separation(spark, edges, pairs, hub_links=20))
    )


def test_components_hub_split_identical(spark, odd):
    lines = spark.read.parquet(f"{odd}/graph_lines.parquet")
    edges, heads = adjacency_edges(lines), adjacency_rows(lines)
    plain = sorted(rows_of_spark(G.connected_components(spark, edges, heads)))
    split = sorted(rows_of_spark(G.connected_components(spark, edges, heads, hub_links=20)))
    assert plain == split


def _parsed(data_dir):
    edges = rows_of_sql(data_dir, f"WITH {P.EDGES_CTE} SELECT src, dst FROM edges")
    heads = rows_of_sql(data_dir, f"WITH {P.EDGES_CTE} SELECT CAST(t[1] AS BIGINT) FROM toks")
    return edges, {h for (h,) in heads} | {v for e in edges for v in e}


def test_shortest_path_counts_match_a_plain_search(spark, sf001, odd):
    for d in (sf001, odd):
        edges = set(_parsed(d)[0])
        want, level, depth = {5306: (0, 1)}, {5306: 1}, 0
        while level and depth < 10:
            depth, after = depth + 1, {}
            for a, b in edges:
                if a in level and b not in want:
                    after[b] = after.get(b, 0) + level[a]
            want |= {v: (depth, n) for v, n in after.items()}
            level = after
        plain = {v: (dist, int(n)) for v, dist, n in P.bfs_paths_count(spark, d).collect()}
        assert plain == want and len(plain) > 1
    lines = adjacency_edges(spark.read.parquet(f"{odd}/graph_lines.parquet"))
    split = {v: (dist, int(n)) for v, dist, n in G.shortest_path_counts(spark, lines, 5306, hub_links=20).collect()}
    assert split == want


def test_page_ranks_match_the_linear_solution(spark, odd):
    edges, vertices = _parsed(odd)
    at = {v: i for i, v in enumerate(sorted(vertices))}
    n, flow = len(at), np.zeros((len(at), len(at)))
    for a, b in edges:
        flow[at[b], at[a]] += 1
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))
    got = {v: r for v, r in P.vertex_page_rank(spark, odd).collect()}
    assert set(got) == vertices
    assert max(abs(got[v] / exact[i] - 1) for v, i in at.items()) < 1e-3


def test_page_rank_reads_edges_only_to_store_them(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(edge):
        read.add(1)
        return edge

    pairs = [(i, i % 7 + 100) for i in range(50)]
    edges = spark.createDataFrame(spark.sparkContext.parallelize(pairs, 2).map(counted), "src long, dst long")
    ranks = G.page_rank(spark, edges, spark.createDataFrame([(999,)], "vertex long"), tolerance=1e3)
    assert ranks.count() == 58
    assert read.value <= 2 * len(pairs)


def test_triangles_of_hubs_and_blocks_are_the_same(spark, odd):
    lines = spark.read.parquet(f"{odd}/graph_lines.parquet")
    edges, heads = adjacency_edges(lines), adjacency_rows(lines)
    split = sorted(rows_of_spark(G.vertex_triangles(spark, edges, heads, hub_links=20, block_rows=5)))
    assert split == sorted(rows_of_spark(G.vertex_triangles(spark, edges, heads)))


def test_links_are_stored_as_one_file_a_bucket(spark, tmp_path):
    edges = _edges(spark, [f"{i} {i + 1} {i + 2}" for i in range(300)]).repartition(20)
    with G.stored_links(spark, edges, f"{tmp_path}/links") as (links, hubs):
        assert hubs is None and links.count() == 600
    assert len(list((tmp_path / "links").glob("*.parquet"))) <= 8
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("rowcraft_links")]
