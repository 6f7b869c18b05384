"""Passages that documents share, found with an FM-index for each shard of the text.

A passage is repeated if ``window`` consecutive words of a document also stand in
a document with a smaller doc_id.  Comparing every document with every shard
would cost the square of the corpus, so text is dealt to shards by content:

1. Each window of words has an anchor, the run of five words in it with the least
   hash.  Equal windows have equal anchors.  Anchors are compared across
   documents, packed into one row per batch and shard; those of a single document go.
2. Neighbouring windows with the same remaining anchor form a segment.  Equal
   segments are merged, keeping the smallest doc_id, so a passage that a third of
   all documents share costs one row.  All others go to their anchor's shard.
   An anchor that many different segments share, such as a very common phrase, gives
   way to their single windows, each an anchor of its own.
3. Each shard builds a compressed FM-index over its segments and streams them through
   it from the right.  Matching statistics lead from one window's places in the index
   to those of the window before it, and the smallest doc_id among them says whether
   a window is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm.fmindex import FMIndex
from rowcraft.llm.words import WordHashes, mix
from rowcraft.operators.components import HOT_ROWS
from rowcraft.operators.skew import hot_key_parts, look_up
from rowcraft.session import shuffles_dropped, work_path

ANCHOR_WORDS = 5
# Texts handled at once within a task, and words in one index.
SLICE, INDEX_WORDS = 500, 2_000_000
# Different segments of one anchor that are judged together.
ANCHOR_SEGMENTS = 2_000


def anchors(flat: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document number, window start, anchor place) of all windows, and the hash at each anchor place."""
    if len(flat) < window:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64)
    size = min(ANCHOR_WORDS, window)
    grams = np.zeros(len(flat) - size + 1, np.uint64)
    for i in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + flat[i : i + len(grams)]
    grams = mix(grams)
    # The least of each run of grams in a window, the first of equal ones.
    n = len(flat) - window + 1
    least, where = grams[:n].copy(), np.arange(n)
    for i in range(1, window - size + 1):
        lower = grams[i : i + n] < least
        np.copyto(least, grams[i : i + n], where=lower)
        np.copyto(where, np.arange(i, i + n), where=lower)
    inside = np.zeros(len(flat) + 1, bool)
    doc = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside[:n] = doc[:n] == doc[window - 1 :]
    at = np.flatnonzero(inside)
    return at, where[at], grams


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for at in range(0, b.num_rows, SLICE):
            yield b.slice(at, SLICE)


def _packed_anchors(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """[shard, hashes, ids]: each document's anchors as packed 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for b in batches:
            found, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for part in _slices([b]):
                flat, starts = hashed.flat([(t or b"").split() for t in part.column("text").to_pylist()])
                at, where, grams = anchors(flat, starts, window)
                new = np.flatnonzero(np.diff(where, prepend=-1))
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                found.append(grams[where[new]])
                owners.append(ids[np.searchsorted(starts, at[new], side="right") - 1])
            value, owner = np.concatenate(found), np.concatenate(owners)
            yield _packed(value, owner, value, shards)

    return docs.mapInArrow(run, PACKED)


PACKED = "shard int, hashes binary, ids binary"


def _packed(value: np.ndarray, owner: np.ndarray, dealt_by: np.ndarray, shards: int) -> pa.RecordBatch:
    """Hashes and their documents as one row of packed numbers for each shard."""
    shard = (mix(dealt_by.view(np.uint64)) >> np.uint64(20)) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    pack = lambda x: pa.array([x[order[cuts[s] : cuts[s + 1]]].tobytes() for s in full], pa.binary())
    return pa.record_batch({"shard": pa.array(full, pa.int32()), "hashes": pack(value), "ids": pack(owner)})


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    whole = lambda name: b"".join(batch.column(name).to_pylist())
    return np.frombuffer(whole("hashes"), np.uint64), np.frombuffer(whole("ids"), np.int64)


def _shared_anchors(packed: DataFrame, shards: int) -> DataFrame:
    """[doc_id, hashes]: the anchors that a document has in common with another one, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One entry for each hash so far: the first document with it, and whether a second one was met.
        known, first, shared = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
        for b in batches:
            value, owner = _unpacked(b)
            told = np.concatenate([shared, np.zeros(len(value), bool)])
            fresh = np.concatenate([~shared, np.ones(len(value), bool)])
            value, owner = np.concatenate([known, value]), np.concatenate([first, owner])
            order = np.argsort(value, kind="stable")
            value, owner, told, fresh = value[order], owner[order], told[order], fresh[order]
            start = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])[: len(value)])
            if not len(start):
                continue
            many = np.minimum.reduceat(owner, start) != np.maximum.reduceat(owner, start)
            many |= np.logical_or.reduceat(told, start)
            known, first, shared = value[start], owner[start], many
            out = fresh & np.repeat(many, np.diff(start, append=len(value)))
            yield _packed(value[out], owner[out], owner[out], shards)

    def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpacked(b) for b in batches]
        if not parts:
            return
        value, owner = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(owner, kind="stable")
        ids, cuts = np.unique(owner[order], return_index=True)
        for at in range(0, len(ids), 10_000):
            ends = np.append(cuts, len(order))[at : at + 10_001]
            lists = [value[order[a:b]].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.record_batch({"doc_id": pa.array(ids[at : at + 10_000]), "hashes": pa.array(lists, pa.binary())})

    shared = packed.repartition("shard").mapInArrow(run, PACKED)
    return shared.repartition("shard").mapInArrow(by_document, "doc_id long, hashes binary")


def _segments(docs: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """[doc_id, start, anchor, words]: runs of windows with a shared anchor, as words joined by spaces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = WordHashes()
        for b in _slices(batches):
            split = [(t or b"").split() for t in b.column("text").to_pylist()]
            flat, starts = hashed.flat(split)
            at, where, grams = anchors(flat, starts, window)
            common = np.frombuffer(b"".join(b.column("hashes").to_pylist()), np.uint64)
            new = np.flatnonzero(np.diff(where, prepend=-1))
            last = np.append(new[1:], len(where))[: len(new)] - 1
            keep = np.isin(grams[where[new]], common)
            new, last = new[keep], last[keep]
            doc = np.searchsorted(starts, at[new], side="right") - 1
            begin, end = at[new] - starts[doc], at[last] - starts[doc] + window
            texts = [b" ".join(split[d][s:e]) for d, s, e in zip(doc.tolist(), begin.tolist(), end.tolist())]
            yield pa.record_batch(
                {
                    "doc_id": b.column("doc_id").take(pa.array(doc)),
                    "start": pa.array(begin, pa.int32()),
                    "anchor": pa.array(grams[where[new]].view(np.int64)),
                    "words": pa.array(texts, pa.binary()),
                }
            )

    return docs.join(shared, "doc_id").mapInArrow(run, "doc_id long, start int, anchor long, words binary")


def without_hot_anchors(segments: DataFrame, window: int, most: int = ANCHOR_SEGMENTS) -> DataFrame:
    """``segments`` with those of anchors that have over ``most`` different ones cut into single windows."""
    different = segments.select("anchor", F.xxhash64("words").alias("_words"))
    hot = hot_key_parts(different, "anchor", most, distinct=True)
    if hot is None:
        return segments
    words = F.split(F.col("words").cast("string"), " ")
    each = F.transform(
        F.sequence(F.lit(0), F.size(words) - window),
        lambda i: F.struct((F.col("start") + i).alias("start"), F.array_join(F.slice(words, i + 1, window), " ").alias("words")),
    )
    cut = segments.join(hot, "anchor", "left_semi").select("doc_id", F.explode(each).alias("_w"))
    single = cut.select("doc_id", "_w.start", F.xxhash64("_w.words").alias("anchor"), F.col("_w.words").cast("binary").alias("words"))
    return segments.join(hot, "anchor", "left_anti").select(single.columns).unionByName(single)


def first_documents(texts: list[bytes], ids: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each text the smallest of the ``ids`` of texts that hold the same words."""
    split = [t.split() for t in texts]
    numbers: dict[bytes, int] = {}
    flat = np.array([numbers.setdefault(w, len(numbers) + 1) for words in split for w in (*words, b" ")], np.int64)
    lengths = np.array([len(words) + 1 for words in split])
    begins, counts = np.cumsum(lengths) - lengths, lengths - window
    index = FMIndex(flat, window, np.repeat(ids, lengths))
    ends = np.cumsum(counts)
    found = np.empty(int(ends[-1]), np.int64)
    # The last window of each text is searched for; the others follow from the one after them.
    last = begins + counts - 1
    group = np.empty(len(texts), np.int64)
    for i in range(0, len(texts), 100_000):
        group[i : i + 100_000] = index.groups(flat[last[i : i + 100_000, None] + np.arange(window)])
    found[ends - 1] = group
    open_ = np.arange(len(texts))
    for back in range(1, int(counts.max())):
        more = counts[open_] > back
        open_, group = open_[more], group[more]
        group = index.further_left(group, flat[last[open_] - back])
        found[ends[open_] - 1 - back] = group
    return np.split(index.least[found], ends[:-1])


def _judged_segments(merged: DataFrame, window: int) -> DataFrame:
    """[words, firsts]: for each window of a segment the smallest doc_id that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def judge(table: pa.Table) -> pa.RecordBatch:
            firsts = first_documents(table["words"].to_pylist(), table["first"].to_numpy(), window)
            ends = np.concatenate([[0], np.cumsum([len(f) for f in firsts])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(firsts)))
            return pa.record_batch({"words": table["words"].combine_chunks(), "firsts": lists})

        for b in batches:
            held.append(b)
            size += b.column("words").nbytes
            if size < 6 * INDEX_WORDS:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            # The last anchor may go on in the next batch.
            anchor = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield judge(table.slice(0, cut).combine_chunks())
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(x.column("words").nbytes for x in held)
        if held and (table := pa.Table.from_batches(held).combine_chunks()).num_rows:
            yield judge(table)

    spread = merged.repartition("anchor").sortWithinPartitions("anchor")
    return spread.mapInArrow(run, "words binary, firsts array<long>")


def repeated_windows(
    spark: SparkSession, docs: DataFrame, window: int = 13, hot_rows: int = HOT_ROWS, anchor_segments: int = ANCHOR_SEGMENTS
) -> DataFrame:
    """[doc_id, starts]: where windows begin that also stand in a document with a smaller id, counted in words from 0.

    Documents without any have no row.  ``docs`` needs ``doc_id`` (unique, a whole
    number) and ``text``; rows where either is null take no part.
    """
    root = work_path(spark, "passages")
    texts = docs.where("doc_id is not null and text is not null")
    texts = texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = _shared_anchors(_packed_anchors(texts, window, shards), shards)
    with shuffles_dropped(spark):
        _segments(texts, shared, window).write.parquet(f"{root}/segments")
        segments = without_hot_anchors(spark.read.parquet(f"{root}/segments"), window, anchor_segments)
        _starts(segments, window, hot_rows).write.parquet(f"{root}/starts")
    return spark.read.parquet(f"{root}/starts")


def _starts(segments: DataFrame, window: int, hot_rows: int) -> DataFrame:
    """[doc_id, starts] of the windows whose first document is an earlier one."""
    named = F.struct(F.xxhash64("words").alias("a"), F.xxhash64("words", F.lit(1)).alias("b")).alias("segment")
    merged = segments.groupBy("anchor", "words").agg(F.min("doc_id").alias("first"))
    judged = _judged_segments(merged, window).select(named, "firsts")
    own = segments.select("doc_id", "start", named)
    places = look_up(own, judged, "segment", F.col("doc_id"), hot_rows, segments.count(), "inner")
    later = F.transform("firsts", lambda first, i: F.when(first < F.col("doc_id"), F.col("start") + i))
    found = places.select("doc_id", F.filter(later, lambda s: s.isNotNull()).alias("starts")).where(F.size("starts") > 0)
    # No more than a document has windows.
    return found.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def without_windows(text: Column, starts: Column, window: int = 13) -> Column:
    """struct<n_words, n_removed, kept>: the text without the words of the windows at ``starts``.

    ``kept`` has the other words joined by one space.  A null text has no words.
    """

    @F.arrow_udf("struct<n_words:long,n_removed:long,kept:string>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        total, removed, kept = [], [], []
        for t, s in zip(texts, found):
            words = (t.as_py() or b"").split()
            total.append(len(words))
            if s.is_valid and len(s):
                edge = np.zeros(len(words) + 1, np.int64)
                at = s.values.to_numpy(zero_copy_only=False)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"]
        )

    return cut(text.cast("binary"), starts)
