"""Near-duplicate embeddings by search in a robust-pruned graph.

Vectors are compared only within their label.  Equal vectors are merged first.
The rest is dealt to clusters around sampled centres, each vector to its
``overlap`` nearest ones.  A task builds a graph over one cluster: every vector
gets edges to near vectors and some random ones, pruned so that no edge leads
where a kept neighbour already leads.  The edge lists that a vector has in its
clusters are united.  Then each vector is searched for in its nearest cluster: a
greedy walk starts at the cluster's medoid and at the vector's own place in the
graph, and from every vector found in or just outside the range it expands to all
of that one's neighbours, until nothing new turns up.  What is found is verified in
double precision.

An audit compares a sample of vectors with all others by brute force.  As links may be
rare, probes take part in the search: near copies of some vectors, which count for no
result but each have a link to be found.  If the graphs missed too many links, the work is
repeated with twice the overlap.  Where that does not help, as in groups that fill many
clusters, all pairs of vectors of a label are compared, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm.groups import Groups
from rowcraft.operators.components import HOT_ROWS, component_labels
from rowcraft.operators.skew import look_up
from rowcraft.session import work_path

NEAR, RANDOM, LINES, ALPHA = 40, 12, 6, 1.2


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pruned_graph(x: np.ndarray, degree: int = 24, seed: int = 5) -> np.ndarray:
    """For each unit vector the numbers of its neighbours, padded with its own number."""
    n = len(x)
    rng, near, out = np.random.default_rng(seed), min(NEAR, n - 1), np.tile(np.arange(n)[:, None], degree)
    for at in range(0, n if n > 1 else 0, 512):
        own = np.arange(at, min(at + 512, n))
        like = x[own] @ x.T
        like[np.arange(len(own)), own] = -np.inf
        picks = np.concatenate([np.argpartition(-like, near - 1, axis=1)[:, :near], rng.integers(0, n, (len(own), RANDOM))], axis=1)
        far = 1 - np.take_along_axis(like, picks, axis=1)
        order = np.argsort(far, axis=1, kind="stable")
        picks, far = np.take_along_axis(picks, order, axis=1), np.take_along_axis(far, order, axis=1)
        between = 1 - np.einsum("nid,njd->nij", x[picks], x[picks], optimize=True)
        open_, kept = np.isfinite(far), np.zeros(len(own), np.int64)
        for j in range(picks.shape[1]):
            take = open_[:, j] & (kept < degree)
            out[own[take], kept[take]] = picks[take, j]
            kept += take
            # What a kept neighbour is much nearer to needs no edge of its own.
            open_ &= ~(take[:, None] & (ALPHA * between[:, j] <= far))
    # Each vector also gets edges back from the nearest of those that chose it.
    start, end = np.repeat(np.arange(n), degree), out.ravel()
    order = np.lexsort([-np.einsum("ij,ij->i", x[start], x[end]), end])
    start, end = start[order], end[order]
    rank = np.arange(len(end)) - np.searchsorted(end, end)
    back = np.tile(np.arange(n)[:, None], degree)
    back[end[rank < degree], rank[rank < degree]] = start[rank < degree]
    # Popular vectors cannot answer all that chose them.  In the order along a random direction every vector has
    # two neighbours, mostly near ones, so these edges leave no vector of a dense group out of reach.
    lines = []
    for along in (x @ rng.normal(size=(x.shape[1], LINES)).astype(x.dtype)).T:
        order = np.argsort(along, kind="stable")
        sides = np.empty((n, 2), np.int64)
        sides[order] = np.stack([np.roll(order, 1), np.roll(order, -1)], axis=1)
        lines.append(sides)
    return np.concatenate([out, back, *lines], axis=1)


def found_in_range(x: np.ndarray, edges: list[np.ndarray], queries: np.ndarray, least: float, beam: int = 16, slack: float = 0.05) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) numbers with a cosine of about ``least`` or more that the search reaches, block by block."""
    width = max(map(len, edges))
    table = np.array([np.resize(e, width) if len(e) else np.full(width, i) for i, e in enumerate(edges)])
    medoid = int(np.argmax(x @ x.mean(axis=0)))
    for at in range(0, len(queries), 256):
        own = queries[at : at + 256]
        rows = np.arange(len(own))
        like = np.full((len(own), len(x)), -np.inf, np.float32)
        fresh = np.ones(like.shape, bool)
        like[:, medoid] = x[own] @ x[medoid]
        like[rows, own] = 1
        for step in range(beam + len(x)):
            q, node = np.nonzero(fresh & (like >= least - slack))
            if step < beam:
                best = np.where(fresh, like, -np.inf).argmax(axis=1)
                more = np.isfinite(like[rows, best]) & fresh[rows, best] & (like[rows, best] < least - slack)
                q, node = np.concatenate([q, rows[more]]), np.concatenate([node, best[more]])
            if not len(q):
                break
            fresh[q, node] = False
            for i in range(0, len(q), 4096):
                to = table[node[i : i + 4096]]
                who = np.repeat(q[i : i + 4096], width)
                to = to.ravel()
                new = np.isneginf(like[who, to])
                who, to = who[new], to[new]
                like[who, to] = np.einsum("ij,ij->i", x[own[who]], x[to])
        q, node = np.nonzero(like >= least)
        yield own[q], node


def _merged_vectors(vectors: DataFrame) -> DataFrame:
    """[label, dims, rep, copies, embedding]: each comparable vector once per label."""
    plain = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
    good = good.where(plain & F.exists("embedding", lambda v: v != 0))
    merged = good.groupBy("label", "embedding").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    return merged.select("label", F.size("embedding").alias("dims"), "rep", "copies", "embedding")


def _dealt(merged: DataFrame, cluster: int, overlap: int) -> DataFrame:
    """``merged`` with ``shard`` and ``home``, once for each of the ``overlap`` nearest centres."""
    centres: dict[tuple, list] = {}
    # About one vector in ``cluster`` becomes a centre, so dense regions get more of them.
    sampled = merged.where(F.pmod(F.xxhash64("rep"), F.lit(cluster)) == 0)
    for r in sampled.select("label", "dims", "embedding").collect():
        centres.setdefault((r.label, r.dims), []).append(r.embedding)
    known = {k: unit(np.array(v, np.float64)).astype(np.float32) for k, v in centres.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, own in b.groupby(["label", "dims"]):
                middle = known.get(key)
                if middle is None:
                    yield own.assign(shard=0, home=True)
                    continue
                like = unit(np.stack(own["embedding"]).astype(np.float64)) @ middle.T
                near = np.argsort(-like, axis=1, kind="stable")[:, :overlap]
                for i in range(near.shape[1]):
                    yield own.assign(shard=near[:, i], home=i == 0)

    kinds = ", ".join(f"{n} {t}" for n, t in merged.dtypes)
    return merged.mapInPandas(run, f"{kinds}, shard int, home boolean")


def _searched(dealt: DataFrame, least: float) -> DataFrame:
    """[rep, n_links, src, dst]: link counts of all vectors, and links that join the same groups as all links do."""
    key = ["label", "dims", "shard"]

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["rep"].to_numpy()
        edges = pruned_graph(unit(np.stack(pdf["embedding"]).astype(np.float64)).astype(np.float32))
        return pd.DataFrame({"rep": ids, "edges": list(ids[edges])})

    graph = dealt.groupBy(*key).applyInPandas(build, "rep long, edges array<long>")
    # At most ``overlap`` lists of bounded length meet for each vector.
    united = graph.groupBy("rep").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges"))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rep", ignore_index=True)
        ids, copies = pdf["rep"].to_numpy(), pdf["copies"].to_numpy()
        exact = unit(np.stack(pdf["embedding"]).astype(np.float64))
        edges = []
        for own in pdf["edges"]:
            at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            edges.append(at[ids[at] == own])
        links, groups = np.maximum(copies - 1, 0), Groups(len(ids))
        for q, node in found_in_range(exact.astype(np.float32), edges, np.flatnonzero(pdf["home"]), least - 1e-4):
            for i in range(0, len(q), 65_536):
                a, b = q[i : i + 65_536], node[i : i + 65_536]
                true = (np.einsum("ij,ij->i", exact[a], exact[b]) >= least) & (a != b)
                np.add.at(links, a[true], copies[b[true]])
                true &= (copies[a] > 0) & (copies[b] > 0)
                groups.link(a[true], b[true])
        home = pdf["home"].to_numpy()
        moved, root = groups.links()
        counts = pd.DataFrame({"rep": ids[home], "n_links": links[home]})
        return pd.concat([counts, pd.DataFrame({"src": ids[root], "dst": ids[moved]})]).astype("Int64")

    return dealt.join(united, "rep").groupBy(*key).applyInPandas(search, "rep long, n_links long, src long, dst long")


def _compared(merged: DataFrame, least: float, block: int = 4_000) -> DataFrame:
    """What ``_searched`` gives, from all pairs of vectors: every two blocks of a label meet in one task."""
    sizes = merged.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("parts"))
    own = merged.join(sizes, ["label", "dims"]).withColumn("part", F.pmod(F.xxhash64("rep"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = own.withColumn("other", other).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rep", ignore_index=True)
        ids, copies, part = (pdf[c].to_numpy() for c in ("rep", "copies", "part"))
        x, links, groups = unit(np.stack(pdf["embedding"]).astype(np.float64)), np.zeros(len(pdf), np.int64), Groups(len(pdf))
        a, b = np.flatnonzero(part == pdf["low"][0]), np.flatnonzero(part == pdf["high"][0])
        within = pdf["low"][0] == pdf["high"][0]
        for at in range(0, len(a), 256):
            some = a[at : at + 256]
            near = x[some] @ x[b].T >= least
            if within:
                near[np.arange(len(some)), np.arange(at, at + len(some))] = False
            links[some] += near @ copies[b]
            if not within:
                links[b] += copies[some] @ near
            i, j = np.nonzero(near)
            groups.link(some[i], b[j])
        moved, root = groups.links()
        return pd.concat([pd.DataFrame({"rep": ids, "n_links": links}), pd.DataFrame({"src": ids[root], "dst": ids[moved]})]).astype("Int64")

    cells = met.select("label", "dims", "low", "high", "part", "rep", "copies", "embedding").groupBy("label", "dims", "low", "high")
    return cells.applyInPandas(compare, "rep long, n_links long, src long, dst long")


def probes(picked: list[Row], least: float, first_id: int, seed: int = 3) -> list[tuple]:
    """Rows like ``picked``, each with a cosine between ``least`` and 1 to its original, no copies and an own ``rep``."""
    rng, out = np.random.default_rng(seed), []
    for i, r in enumerate(picked):
        x = unit(np.array([r.embedding], np.float64))[0]
        aside = rng.normal(size=len(x))
        aside -= (aside @ x) * x
        like = least + (1 - least) * rng.uniform(0.05, 0.95)
        moved = like * x + (1 - like**2) ** 0.5 * aside / max(np.linalg.norm(aside), 1e-9) if len(x) > 1 else x
        out.append((r.label, r.dims, first_id + i, 0, moved.tolist()))
    return out


def _audited(merged: DataFrame, found: DataFrame, picked: list[Row], least: float) -> float:
    """Share of the true links of the ``picked`` rows, some of them probes, that were found."""
    asked: dict[tuple, tuple] = {}
    for key in {(r.label, r.dims) for r in picked}:
        own = [r for r in picked if (r.label, r.dims) == key]
        asked[key] = np.array([r.rep for r in own]), unit(np.array([r.embedding for r in own], np.float64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for key, own in b.groupby(["label", "dims"]):
                if key in asked:
                    ids, x = asked[key]
                    others, copies = unit(np.stack(own["embedding"]).astype(np.float64)), own["copies"].to_numpy()
                    parts = [slice(i, i + 1_000) for i in range(0, len(own), 1_000)]
                    yield pd.DataFrame({"rep": ids, "n": sum((x @ others[p].T >= least) @ copies[p] for p in parts)})

    itself = {r.rep: min(r.copies, 1) for r in picked}
    true = merged.mapInPandas(run, "rep long, n long").groupBy("rep").agg(F.sum("n").alias("n")).collect()
    true = {r.rep: r.n - itself[r.rep] for r in true}
    asked_for = found.sparkSession.createDataFrame([(rep,) for rep in true], "rep long")
    got = found.join(F.broadcast(asked_for), "rep").select("rep", "n_links").collect()
    every = sum(true.values())
    return sum(min(r.n_links, true[r.rep]) for r in got) / every if every else 1.0


def near_duplicate_vectors(
    spark: SparkSession, vectors: DataFrame, least: float = 0.93, cluster: int = 2_000, recall: float = 0.97, sample: int = 500,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """[vec_id, n_links, component, recall]: links to other vectors with a cosine of ``least`` or more.

    One row for each row of ``vectors`` [vec_id, embedding, label]; ``component`` is
    the smallest vec_id that links lead to.  Vectors of different labels or lengths
    are not compared.  A vector that is null, empty, zero, or holds a null or
    non-finite number links with nothing, nor does one with a null label; it is its
    own component.  Equal vectors are linked.  ``recall`` is the audited share of
    true links found, those of the probes included.  It is at least ``recall``: the search
    widens up to 48 clusters for each vector, then all pairs are compared.
    """
    root = work_path(spark, "embeddings")
    # Summed rows of equal vectors are stored, so all steps see the same representatives.
    _merged_vectors(vectors).write.parquet(f"{root}/merged")
    merged = spark.read.parquet(f"{root}/merged")
    # The sample's size is fixed, so its vectors may pass through the driver.
    picked = merged.orderBy(F.xxhash64("rep", F.lit(1)), "rep").limit(sample).collect()
    highest = merged.agg(F.max("rep")).first()[0]
    planted = spark.createDataFrame(probes(picked, least, (highest or 0) + 1), merged.schema)
    picked += planted.collect()
    searched, overlap = merged.unionByName(planted), 3
    while True:
        _searched(_dealt(searched, cluster, overlap), least).write.parquet(f"{root}/found={overlap}")
        found = spark.read.parquet(f"{root}/found={overlap}")
        counts = found.where("rep is not null")
        share = _audited(merged, counts, picked, least)
        if share >= recall:
            break
        if overlap >= 48:
            _compared(merged, least).write.parquet(f"{root}/compared")
            found = spark.read.parquet(f"{root}/compared")
            others = found.where("rep is not null").groupBy("rep").agg(F.sum("n_links").alias("_n"))
            counts = merged.join(others, "rep").select("rep", (F.col("_n") + F.col("copies") - 1).alias("n_links"))
            share = 1.0
            break
        overlap *= 2
    labels = component_labels(spark, found.where("src is not null").select("src", "dst"))
    known = counts.select("rep", "n_links").join(labels.withColumnRenamed("vertex", "rep"), "rep", "left")
    same = F.struct("label", "embedding").alias("_same")
    by_vector = merged.join(known, "rep").select(
        same, "n_links", F.coalesce("component", "rep").alias("component")
    )
    rows = vectors.select("vec_id", same)
    out = look_up(rows, by_vector, "_same", F.col("vec_id"), hot_rows, rows.count())
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component"),
        F.lit(float(share)).alias("recall"),
    )
