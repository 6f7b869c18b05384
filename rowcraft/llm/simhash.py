"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Every text gets a 64-bit fingerprint from its word shingles: a bit is set if it
is set in over half of the shingles' hashes.  Two fingerprints are linked when
they differ in at most ``max_bits`` bits, and linked documents form groups.

Equal fingerprints are merged first, so copies cost one row.  Two fingerprints
that differ in at most k bits agree on at least two of any k + 2 blocks of
bits.  For each pair of blocks the fingerprints are therefore shuffled by their
value there, and each task joins what it gets with itself as a binary trie:
it walks pairs of nodes downwards together, adds up the bits in which their
branches differ, and drops a pair once the sum exceeds the budget.  Within one
task only links that join two groups are kept, so a large group of near copies
leaves as many links as it has members, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm.groups import Groups
from rowcraft.operators.components import HOT_ROWS, component_labels
from rowcraft.operators.skew import look_up
from rowcraft.session import work_path

SEED = 42


def text_fingerprint(text: bytes | None, shingle: int = 4) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no words.

    A-Z count as a-z.  A text with fewer words than ``shingle`` has one
    shingle, all its words; repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, n: a + 1 + n))
    starts = [0, *(e + 1 for e in ends)]
    hashed = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return hashed(joined, SEED)
    spans = zip(starts, ends[shingle - 1 :])
    values = np.fromiter((hashed(joined[a:b], SEED) for a, b in spans), "<u8", len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(values), 65_536):
        bits = np.unpackbits(values[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(values), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """[doc_id, fp]: the fingerprint of every document as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([text_fingerprint(t, shingle) for t in b.column("text").to_pylist()], np.uint64)
            yield pa.record_batch({"doc_id": b.column("doc_id"), "fp": pa.array(fps.view(np.int64))})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id {ids}, fp long")


def block_masks(max_bits: int) -> list[int]:
    """For each pair of ``max_bits + 2`` blocks of a fingerprint, the bits of both blocks."""
    n = max_bits + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def trie_links(values: np.ndarray, starts: np.ndarray, max_bits: int, most: int = 1 << 20) -> Groups:
    """Group values that differ in at most ``max_bits`` bits, within each bucket.

    ``values`` holds distinct 64-bit numbers, ascending within each bucket;
    ``starts`` says where buckets begin, and where the last one ends.  A trie
    node is a range of values that agree on all bits so far.  A pair of nodes
    [a0, a1), [b0, b1) carries the number of bits in which they differ; a node
    is also paired with itself.  More than ``most`` pairs at once are walked in
    two halves, which bounds the memory.
    """
    groups = Groups(len(values))

    def walk(pairs: np.ndarray, bit: int) -> None:
        while pairs.shape[1] and bit >= 0:
            if pairs.shape[1] > most:
                half = pairs.shape[1] // 2
                walk(pairs[:, :half], bit)
                pairs = pairs[:, half:]
                continue
            ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            a0, a1, b0, b1, diff = pairs
            am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            other = a0 != b0
            below = np.concatenate(
                [
                    [a0, am, b0, bm, diff],
                    [am, a1, bm, b1, diff],
                    [a0, am, bm, b1, diff + 1],
                    np.array([am, a1, b0, bm, diff + 1])[:, other],
                ],
                axis=1,
            )
            a0, a1, b0, b1, diff = below
            own = a0 == b0
            below = below[:, (a1 > a0) & (b1 > b0) & (diff <= max_bits) & ~(own & (a1 - a0 == 1))]
            # Two single values need no further walk: their remaining bits are counted at once.
            a0, a1, b0, b1, diff = below
            single = (a1 - a0 == 1) & (b1 - b0 == 1)
            x, y = a0[single], b0[single]
            near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
            groups.link(x[near], y[near])
            pairs, bit = below[:, ~single], bit - 1

    lo, hi = starts[:-1], starts[1:]
    many = hi - lo > 1
    walk(np.array([lo[many], hi[many], lo[many], hi[many], np.zeros(many.sum(), np.int64)]), 63)
    return groups


def fingerprint_links(distinct: DataFrame, max_bits: int = 4) -> DataFrame:
    """[src, dst] that join the ``rep`` of all distinct ``fp`` within ``max_bits`` bits into the right groups."""
    masks = np.array(block_masks(max_bits), np.uint64)
    signed = masks.view(np.int64).tolist()
    keyed = distinct.select(
        "fp",
        "rep",
        F.explode(F.array(*(F.struct(F.lit(i).alias("way"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))).alias("_k"),
    ).select("_k.way", "_k.key", "fp", "rep")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for way, key, fp, rep in whole_buckets(batches):
            new = np.concatenate([[True], (way[1:] != way[:-1]) | (key[1:] != key[:-1]), [True]])
            # Signed order puts the top bit the other way round; flipping it keeps ranges and distances.
            values = fp.view(np.uint64) ^ np.uint64(1 << 63)
            moved, least = trie_links(values, np.flatnonzero(new), max_bits).links()
            yield pa.record_batch({"src": rep[least], "dst": rep[moved]})

    spread = keyed.repartition("way", "key").sortWithinPartitions("way", "key", "fp")
    return spread.mapInArrow(run, "src long, dst long")


def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted [way, key, ...] batches, cut so that no (way, key) is torn apart."""
    held: list[np.ndarray] | None = None
    for b in batches:
        cols = [c.to_numpy(zero_copy_only=False) for c in b.columns]
        if held is not None:
            cols = [np.concatenate(x) for x in zip(held, cols)]
        if not len(cols[0]):
            continue
        last = np.flatnonzero((cols[0] != cols[0][-1]) | (cols[1] != cols[1][-1]))
        cut = last[-1] + 1 if len(last) else 0
        if cut:
            yield [c[:cut] for c in cols]
        held = [c[cut:] for c in cols]
    if held is not None and len(held[0]):
        yield held


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, shingle: int = 4, max_bits: int = 4, hot_rows: int = HOT_ROWS
) -> DataFrame:
    """[doc_id, fp, component]: every document's fingerprint and the smallest doc_id of its group.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    ignored.  Texts without words, null ones included, have fingerprint 0 and
    are linked like any other.  Rows that share a doc_id are one document; a
    null doc_id keeps its row and names no group.  An empty table gives none.
    """
    root = work_path(spark, "simhash")
    fingerprints(docs, shingle).write.parquet(f"{root}/fingerprints")
    fps = spark.read.parquet(f"{root}/fingerprints")
    fps = fps.withColumn("doc_id", F.col("doc_id").cast("long"))
    distinct = fps.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    merged = component_labels(spark, fingerprint_links(distinct.where("rep is not null"), max_bits), hot_rows)
    named = distinct.join(merged.withColumnRenamed("vertex", "rep"), "rep", "left")
    named = named.select("fp", F.coalesce("component", "rep").alias("component"))
    return look_up(fps, named, "fp", F.col("doc_id"), hot_rows, fps.count()).select("doc_id", "fp", "component")
