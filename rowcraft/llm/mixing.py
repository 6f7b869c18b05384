"""Mixing sources to target weights in fixed-length blocks.

Each source's words are packed into blocks of ``block`` words, in an order that
a hash of the doc_id gives.  The mix is a list of output shards; how many blocks
a shard takes from each source is drawn from a multinomial distribution over
what the sources still owe, so every source ends at exactly its number of
blocks.  A source's slots are numbered through all shards and mapped to its
blocks by pseudorandom permutations, a new one each time the source has been
used up, so no block is taken a second time before all were taken once.  Blocks
and slots then meet in a join on the block number.

Only sums per source and counts per (shard, source) pass through the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcraft.llm.words import WORD
from rowcraft.session import work_path

MOST_REPEATS = 3


def target_sizes(sizes: Sequence[float], weights: Sequence[float], most: float = MOST_REPEATS) -> np.ndarray:
    """Shares of the total by weight; none above ``most`` times its size, the excess shared among the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        above = open_ & (targets > most * sizes)
        if not above.any():
            break
        targets[above] = most * sizes[above]
        open_ &= ~above
    return targets


def shard_draws(owed: np.ndarray, shard: int, seed: int) -> np.ndarray:
    """Blocks of each source in each output shard of ``shard`` blocks; the columns add up to ``owed``."""
    rng, rows, owed = np.random.default_rng(seed), [], owed.copy()
    while (left := int(owed.sum())) > 0:
        row = np.zeros_like(owed)
        while (need := min(shard, left) - int(row.sum())) > 0:
            rest = owed - row
            row += np.minimum(rng.multinomial(need, rest / rest.sum()), rest)
        rows.append(row)
        owed -= row
    return np.array(rows, np.int64).reshape(len(rows), len(owed))


def permuted(i: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where the pseudorandom permutation of 0..n-1 named ``key`` puts i (a four-round Feistel network, walked into range)."""
    half = np.maximum(1, np.ceil(np.ceil(np.log2(np.maximum(n, 2))) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = i.astype(np.uint64), np.ones(len(i), bool)
    n, key = n.astype(np.uint64), key.astype(np.uint64)
    while todo.any():
        a, b, m, h = out[todo] >> half[todo], out[todo] & low[todo], low[todo], half[todo]
        for r in range(1, 5):
            x = (b + np.uint64(r)) * np.uint64(0x9E3779B97F4A7C15) ^ key[todo] * np.uint64(0xD6E8FEB86659FD93)
            a, b = b, a ^ (((x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(33)) & m
        out[todo] = (a << h) | b
        todo = out >= n
    return out.astype(np.int64)


def source_targets(docs: DataFrame, weights: Sequence[float], most: float = MOST_REPEATS) -> pd.DataFrame:
    """One row per source of [source, size, ...]: its number ``sid``, ``source_size`` and ``target``.

    ``weights`` repeat over the sources in code point order, null last.  There
    must be few enough sources for the driver to list them.
    """
    rows = docs.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    sizes = [r.n for r in rows]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(rows))], most)
    columns = {"sid": range(len(rows)), "source": [r.source for r in rows], "source_size": sizes, "target": targets}
    return pd.DataFrame(columns)


def mixed(
    spark: SparkSession,
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    block: int = 128,
    shard: int = 8_192,
    seed: int = 11,
    key: str | None = None,
) -> DataFrame:
    """[doc_id, source, size, source_size, target, pieces]: what the mix takes of every document.

    ``pieces`` is an array of [start, end, times]: words start to end (counted
    from 0, end exclusive) are taken ``times`` times, 0 to 3.  ``size`` counts
    the words of ``text``; texts without words, null ones included, have no
    pieces.  The same rows give the same mix.  ``docs`` needs ``doc_id``,
    ``text`` and ``source``; rows with repeated or null ids are separate documents.
    ``key`` names a column of whole numbers that tells rows apart; the result keeps it.
    """
    path = work_path(spark, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = F.col(key) if key else F.monotonically_increasing_id()
    docs.select("doc_id", "source", size.alias("size"), row.alias("_row")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    sources = source_targets(sizes, weights)
    kinds = "sid int, source string, source_size long, target double"
    listed = [tuple(r) for r in sources.astype(object).itertuples(index=False)]
    table = spark.createDataFrame(listed, kinds)

    # Where each document's words begin within its source: groups of documents first, then the documents of a group.
    groups = max(1, -(-sizes.count() // 10_000))
    named = sizes.join(table, sizes.source.eqNullSafe(table.source)).drop(table.source)
    named = named.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    before = Window.partitionBy("sid").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = named.groupBy("sid", "_group").agg(F.sum("size").alias("_n"))
    first = first.select("sid", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("sid", "_group").orderBy("doc_id", "size", "_row").rowsBetween(Window.unboundedPreceding, 0)
    placed = named.withColumn("_end", F.sum("size").over(within)).join(first, ["sid", "_group"])
    placed = placed.withColumn("_at", F.col("_first") + F.col("_end") - F.col("size"))
    last = F.floor((F.col("_at") + F.greatest("size", F.lit(1)) - 1) / block)
    cut = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("_at") / block), last)))

    taken = block_counts(spark, sources, block, shard, seed)
    start = F.greatest(F.col("block") * block - F.col("_at"), F.lit(0))
    end = F.least((F.col("block") + 1) * block - F.col("_at"), F.col("size"))
    piece = F.struct(start.alias("start"), end.alias("end"), F.coalesce("times", F.lit(0)).cast("int").alias("times"))
    met = cut.join(taken, ["sid", "block"], "left").withColumn("piece", F.when(F.col("size") > 0, piece))
    whole = met.groupBy("doc_id", "source", "size", "source_size", "target", "_row")
    # A document's blocks are as many as its own length allows; null pieces of empty documents are left out.
    pieces = whole.agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    return pieces.withColumnRenamed("_row", key) if key else pieces.drop("_row")


def block_counts(spark: SparkSession, sources: pd.DataFrame, block: int, shard: int, seed: int) -> DataFrame:
    """[sid, block, times]: how often the mix takes each block that it takes at all."""
    sizes, targets = sources["source_size"].to_numpy(np.int64), sources["target"].to_numpy(float)
    blocks = -(-sizes // block)
    # A source's last block may be short, so its targets are counted in blocks of mean length.
    mean = sizes / np.maximum(blocks, 1)
    owed = np.minimum(np.rint(targets / np.maximum(mean, 1)), MOST_REPEATS * blocks).astype(np.int64)
    draws = shard_draws(owed, max(shard, int(owed.sum()) // 10_000 + 1), seed)
    ends = np.cumsum(draws, axis=0)
    slots = [
        (s, int(blocks[s]), int(ends[k, s] - draws[k, s]), int(ends[k, s]))
        for k, s in zip(*(x.tolist() for x in np.nonzero(draws)))
    ]
    drawn = spark.createDataFrame(slots, "sid int, blocks long, first long, end long")
    slot = drawn.select("sid", "blocks", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot"))

    @F.arrow_udf("long")
    def block_of(sid: pa.Array, n: pa.Array, slot: pa.Array) -> pa.Array:
        sid, n, slot = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (sid, n, slot))
        return pa.array(permuted(slot % n, n, (slot // n) * 1_000_003 + sid * 7_919 + seed))

    return slot.select("sid", block_of("sid", "blocks", "slot").alias("block")).groupBy("sid", "block").agg(
        F.count(F.lit(1)).alias("times")
    )


def words_taken() -> Column:
    """Words that the mix takes of a document, repeats counted, from its ``pieces``."""
    each = lambda total, p: total + (p["end"] - p["start"]) * p["times"]
    return F.aggregate("pieces", F.lit(0).cast("long"), each)


def mixed_texts(docs: DataFrame, mix: DataFrame, key: str = "doc_id") -> DataFrame:
    """The mix as documents: for each repeat of a document a row with the words taken that time.

    All columns of ``docs`` stay; ``n_chars``, if there, follows the new text.
    ``key`` must be unique and never null in both tables.  Text between taken words stays as it was; where
    words are left out, a newline stands.
    """
    has_chars, fields = "n_chars" in docs.columns, docs.schema.fields
    wanted = mix.where(F.exists("pieces", lambda p: p["times"] > 0)).select(key, F.col("pieces").alias("_pieces"))
    word = re.compile(WORD)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, texts = [], []
            for i, (text, pieces) in enumerate(zip(b.column("text").to_pylist(), b.column("_pieces").to_pylist())):
                spans = [m.span() for m in word.finditer(text)]
                for repeat in range(max(p["times"] for p in pieces)):
                    runs: list[list[int]] = []
                    for p in pieces:
                        if p["times"] > repeat:
                            if runs and runs[-1][1] == p["start"]:
                                runs[-1][1] = p["end"]
                            else:
                                runs.append([p["start"], p["end"]])
                    rows.append(i)
                    texts.append("\n".join(text[spans[a][0] : spans[e - 1][1]] for a, e in runs))
            out = b.select([f.name for f in fields]).take(pa.array(rows, pa.int64()))
            out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            if has_chars:
                at = out.schema.get_field_index("n_chars")
                out = out.set_column(at, "n_chars", pa.array(map(len, texts), out.schema.field(at).type))
            yield out

    return docs.join(wanted, key).select(*docs.columns, "_pieces").mapInArrow(run, StructType(fields))
