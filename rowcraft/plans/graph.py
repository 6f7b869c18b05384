"""Jobs over the adjacency text of the co-appearance graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.operators import chains as C
from rowcraft.operators import graph as G
from rowcraft.session import work_path
from rowcraft.sources.tables import read_table
from rowcraft.sources.text import adjacency_edges, adjacency_rows


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjacency_edges(read_table(spark, data_dir, "graph_lines"))


def adjacency_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse adjacency lines into directed edge occurrences and save them as a table."""
    out = work_path(spark, "edges")
    return G.materialize(_edges(spark, data_dir), out)


# Edge occurrences parsed from the adjacency text, in SQL.
EDGES_CTE = """
toks AS (SELECT regexp_split_to_array(regexp_replace(line, '\\s+$', ''), '\\s+') AS t FROM graph_lines),
edges AS (SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM toks)
"""

ADJACENCY_TEXT_INGEST_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM edges"


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, link occurrences and distinct neighbours per vertex heading a line."""
    lines = read_table(spark, data_dir, "graph_lines")
    return G.vertex_degrees(adjacency_rows(lines), adjacency_edges(lines))


VERTEX_DEGREES_SQL = """
WITH toks AS (SELECT regexp_split_to_array(regexp_replace(line, '\\s+$', ''), '\\s+') AS t FROM graph_lines),
rows AS (SELECT CAST(t[1] AS BIGINT) AS vertex, t[2:] AS nb FROM toks),
l AS (SELECT vertex, count(*) AS n_lines, sum(len(nb)) AS n_links FROM rows GROUP BY vertex),
d AS (SELECT vertex, count(DISTINCT CAST(x AS BIGINT)) AS n_neighbors FROM (SELECT vertex, unnest(nb) AS x FROM rows) GROUP BY vertex)
SELECT vertex, n_lines, CAST(n_links AS BIGINT) AS n_links, coalesce(n_neighbors, 0) AS n_neighbors
FROM l LEFT JOIN d USING (vertex)
"""


def bfs_distances(spark: SparkSession, data_dir: str, source: int = 5306, max_depth: int = 10) -> DataFrame:
    """Least hop distance from ``source`` to every vertex reachable within ``max_depth``."""
    return G.bfs_distances(spark, _edges(spark, data_dir), source, max_depth)


def _bfs_sql(source: int, max_depth: int) -> str:
    return f"""
WITH RECURSIVE {EDGES_CTE},
links AS (SELECT DISTINCT src, dst FROM edges),
walk(vertex, distance) AS (
  SELECT CAST({source} AS BIGINT), 0
  UNION
  SELECT l.dst, w.distance + 1 FROM walk w JOIN links l ON l.src = w.vertex WHERE w.distance < {max_depth}
)
"""


BFS_DISTANCES_SQL = _bfs_sql(5306, 10) + "SELECT vertex, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY vertex"


def bfs_level_stats(spark: SparkSession, data_dir: str, source: int = 5306, max_depth: int = 10) -> DataFrame:
    """Vertices first reached at each level from ``source`` and their outgoing edge occurrences."""
    return G.bfs_level_stats(spark, _edges(spark, data_dir), source, max_depth)


BFS_LEVEL_STATS_SQL = _bfs_sql(5306, 10) + """,
dist AS (SELECT vertex, min(distance) AS distance FROM walk GROUP BY vertex),
deg AS (SELECT src AS vertex, count(*) AS d FROM edges GROUP BY src)
SELECT CAST(distance AS INTEGER) AS distance, count(*) AS n_vertices, CAST(coalesce(sum(d), 0) AS BIGINT) AS n_out_edges
FROM dist LEFT JOIN deg USING (vertex) GROUP BY distance
"""


def degrees_of_separation(
    spark: SparkSession, data_dir: str, source: int = 5306, target: int = 14, max_depth: int = 10
) -> DataFrame:
    """Hops from ``source`` to ``target`` and the edge occurrences that reach the target."""
    return G.degrees_of_separation(spark, _edges(spark, data_dir), [(source, target)], max_depth)


def _separation_sql(pairs: list[tuple[int, int]], max_depth: int) -> str:
    values = ", ".join(f"({s}, {t})" for s, t in pairs)
    sources = ", ".join(f"({s})" for s in sorted({s for s, _ in pairs}))
    return f"""
WITH RECURSIVE {EDGES_CTE},
links AS (SELECT DISTINCT src, dst FROM edges),
pairs(source, target) AS (SELECT DISTINCT CAST(s AS BIGINT), CAST(t AS BIGINT) FROM (VALUES {values}) v(s, t)),
walk(source, vertex, distance) AS (
  SELECT CAST(s AS BIGINT), CAST(s AS BIGINT), 0 FROM (VALUES {sources}) v(s)
  UNION
  SELECT w.source, l.dst, w.distance + 1 FROM walk w JOIN links l ON l.src = w.vertex WHERE w.distance < {max_depth}
),
dist AS (SELECT source, vertex, min(distance) AS d FROM walk GROUP BY 1, 2),
deg AS (SELECT p.source, p.target, dt.d AS degrees FROM pairs p LEFT JOIN dist dt ON dt.source = p.source AND dt.vertex = p.target),
dirs AS (SELECT g.source, g.target, count(*) AS n FROM deg g
         JOIN dist f ON f.source = g.source AND f.d = g.degrees - 1
         JOIN edges e ON e.src = f.vertex AND e.dst = g.target
         WHERE g.degrees > 0 GROUP BY 1, 2)
SELECT g.source, g.target, CAST(g.degrees AS INTEGER) AS degrees, CAST(coalesce(dirs.n, 0) AS BIGINT) AS directions
FROM deg g LEFT JOIN dirs USING (source, target)
"""


DEGREES_OF_SEPARATION_SQL = _separation_sql([(5306, 14)], 10)

# Source and target pairs searched together by the batch job: the hub to the weak
# vertex and back, both to themselves, and the weak vertex to a far id.
BATCH_PAIRS = [(5306, 14), (14, 5306), (5306, 5306), (14, 14), (14, 6500), (5306, 1)]


def degrees_of_separation_batch(
    spark: SparkSession, data_dir: str, pairs: list[tuple[int, int]] | None = None, max_depth: int = 10
) -> DataFrame:
    """Hops and target-reaching edge occurrences for many (source, target) pairs in one search."""
    return G.degrees_of_separation(spark, _edges(spark, data_dir), pairs or BATCH_PAIRS, max_depth)


DEGREES_OF_SEPARATION_BATCH_SQL = _separation_sql(BATCH_PAIRS, 10)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex with the smallest vertex id of its undirected component."""
    lines = read_table(spark, data_dir, "graph_lines")
    return G.connected_components(spark, adjacency_edges(lines), adjacency_rows(lines))


def bfs_paths_count(spark: SparkSession, data_dir: str, source: int = 5306, max_depth: int = 10) -> DataFrame:
    """How many different shortest paths lead from ``source`` to each vertex within ``max_depth`` hops."""
    return G.shortest_path_counts(spark, _edges(spark, data_dir), source, max_depth)


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles around each vertex and how tightly its neighbours are linked."""
    lines = read_table(spark, data_dir, "graph_lines")
    return G.vertex_triangles(spark, adjacency_edges(lines), adjacency_rows(lines))


VERTEX_TRIANGLES_SQL = f"""
WITH {EDGES_CTE},
vertices AS (SELECT CAST(t[1] AS BIGINT) AS vertex FROM toks UNION SELECT dst FROM edges),
links AS (SELECT src AS v, dst AS w FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
sizes AS (SELECT v AS vertex, count(*) AS n FROM links GROUP BY 1),
closed AS (SELECT a.v AS vertex, count(*) AS n FROM links a JOIN links b ON a.v = b.v AND a.w < b.w
           JOIN links c ON c.v = a.w AND c.w = b.w GROUP BY 1)
SELECT vertex, coalesce(s.n, 0) AS n_neighbors, coalesce(c.n, 0) AS n_triangles,
       CASE WHEN s.n > 1 THEN coalesce(c.n, 0) / (s.n * (s.n - 1) / 2) END AS clustering
FROM vertices LEFT JOIN sizes s USING (vertex) LEFT JOIN closed c USING (vertex)
"""


def vertex_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vertex's importance by the importance of those linking to it."""
    # The text is parsed once, as edges and vertices are read several times.
    rows = G.materialize(adjacency_rows(read_table(spark, data_dir, "graph_lines")), f"{work_path(spark, 'adjacency')}/rows")
    edges = rows.select(F.col("vertex").alias("src"), F.explode("neighbors").alias("dst"))
    return G.page_rank(spark, edges, rows)


def strongest_chains(spark: SparkSession, data_dir: str, source: int = 5306) -> DataFrame:
    """The strongest chain of co-appearances from one vertex to every other, where frequent links cost less."""
    return C.strongest_chains(spark, _edges(spark, data_dir), source)
