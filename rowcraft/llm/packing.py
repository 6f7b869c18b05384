"""Packing documents' tokens into sequences of one length, with a bounded number of sequences open at once.

Every task fills its own sequences: a document goes where it leaves the least
room, into a new sequence if it fits in none and fewer than ``opened`` are open.
If none may be opened, the fullest is finished first.  It is topped up with the
document's beginning, unless the room is so small that the cut is not worth it.
What is open at a task's end is merged into full sequences; the single unfinished
one that remains is merged with those of other tasks.  Sequences are padded to
their length, except where the number of their tokens is a power of two, so the
very last tokens are cut at powers of two.
"""

from __future__ import annotations

import os
import re
import struct
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, islice
from operator import attrgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowcraft.session import work_path

END = 1
# Unfinished sequences, one from each task, that are merged by one task.
MERGED_AT_ONCE = 64
# Rows of finished sequences handed to Spark at once.
ROWS = 2_000


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``start`` of its ``doc_tokens`` tokens come before them."""

    doc_id: Any
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Open sequences of ``length`` tokens, at most ``opened`` of them; at most ``spare`` places of a finished one stay free."""

    def __init__(self, length: int, opened: int, spare: int):
        self.length, self.opened, self.spare = length, opened, spare
        self.room: list[tuple[int, int]] = []  # of the open sequences, the fullest first
        self.held: dict[int, list[Piece]] = {}
        self.begun = 0

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Take a document in; yields the sequences that are finished by it."""
        while len(piece.ids) >= self.length:
            full, piece = piece.cut(self.length)
            yield [full]
        while n := len(piece.ids):
            fits = bisect_left(self.room, (n, -1))
            if fits == len(self.room) and len(self.room) == self.opened:
                room, number = self.room.pop(0)
                pieces = self.held.pop(number)
                if room > self.spare:
                    head, piece = piece.cut(room)
                    pieces.append(head)
                yield pieces
                continue
            if fits == len(self.room):
                self.begun += 1
                room, number = self.length, self.begun
                self.held[number] = []
            else:
                room, number = self.room.pop(fits)
            self.held[number].append(piece)
            if room > n:
                insort(self.room, (room - n, number))
            else:
                yield self.held.pop(number)
            return

    def rest(self) -> list[Piece]:
        """All pieces of the open sequences, which are closed."""
        pieces = [p for _, number in self.room for p in self.held[number]]
        self.room, self.held = [], {}
        return pieces


def filled(pieces: Iterator[Piece], length: int) -> Iterator[list[Piece]]:
    """``pieces`` one after another in sequences of ``length`` tokens; only the last may be shorter."""
    now, room = [], length
    for piece in pieces:
        while len(piece.ids) >= room:
            head, piece = piece.cut(room)
            yield [*now, head]
            now, room = [], length
        if len(piece.ids):
            now.append(piece)
            room -= len(piece.ids)
    if now:
        yield now


def unpadded(pieces: list[Piece], length: int, spare: int) -> Iterator[list[Piece]]:
    """An unfinished sequence as it is if at most ``spare`` places are free, else cut at powers of two."""
    n = sum(len(p.ids) for p in pieces)
    if length - n <= spare:
        yield pieces
        return
    for bit in reversed(range(n.bit_length())):
        if n >> bit & 1:
            first, *others = filled(iter(pieces), 1 << bit)
            yield first
            pieces = [p for part in others for p in part]


# Words of western letters, single digits and runs of other signs, as the tokenizer takes them apart.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PARTS = re.compile(rf"'(?:[sStTmMdD]|[rR][eE]|[vV][eE]|[lL][lL])|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
# Text that may be split in that way; text with any other letter, mark or sign is left to the tokenizer.
SIMPLE = re.compile(f"[!-~{LETTERS}]*")


class Memory(dict):
    """What ``make`` gives for each key, remembered for short keys met lately."""

    def __init__(self, make: Callable[[Any], bytes], limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key: Any) -> bytes:
        made = self.make(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                for old in list(islice(self, self.limit // 2)):
                    del self[old]
            self[key] = made
        return made


class TokenIds:
    """Token ids of texts, found once for each word.

    For tokenizers that lower-case the text, drop white space, split the rest as
    ``PARTS`` does and merge bytes.  No token depends on what lies beyond white space.
    """

    def __init__(self, tokenizer: bytes, limit: int = 700_000):
        # One task, one thread: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.merge = self.tokenizer.model.tokenize
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.shown = {c: shown(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.parts, self.chunks = Memory(self._part, limit), Memory(self._chunk, limit)

    def _part(self, part: str) -> bytes:
        ids = list(map(attrgetter("id"), self.merge(part.lower().translate(self.shown))))
        return struct.pack(f"<{len(ids)}I", *ids)

    def _chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if SIMPLE.fullmatch(text):
            return b"".join(map(self.parts.__getitem__, PARTS.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: bytes, step: int = 1 << 20) -> np.ndarray:
        """The ids of UTF-8 ``text``, and ``END``."""
        found, at = [], 0
        while at < len(text):
            end = text.find(b" ", at + step)
            end = len(text) if end < 0 else end
            found.extend(map(self.chunks.__getitem__, text[at:end].split()))
            at = end
        return np.frombuffer(b"".join([*found, struct.pack("<I", END)]), "<u4")


@lru_cache(maxsize=1)
def token_ids(tokenizer: bytes) -> TokenIds:
    """One memory of words for all tasks that a Python worker runs one after another."""
    return TokenIds(tokenizer)


def _rows(sequences: Iterator[tuple[int | None, list[Piece]]], schema: pa.Schema, task: int | None) -> Iterator[pa.RecordBatch]:
    """Numbered sequences as rows, one for each piece; those without a number are unfinished and carry their ``task``."""
    rows: list[tuple] = []
    for number, pieces in sequences:
        offset = 0
        for p in pieces:
            rows.append((p.doc_id, p.start, p.ids.tobytes(), p.doc_tokens, number, offset, task if number is None else None))
            offset += len(p.ids)
        if len(rows) >= ROWS:
            yield _batch(rows, schema)
            rows = []
    if rows:
        yield _batch(rows, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def packed(
    spark: SparkSession, docs: DataFrame, tokenizer: bytes, length: int = 2_048, opened: int = 64, spare: int = 16
) -> DataFrame:
    """[doc_id, start, ids, doc_tokens, sequence_id, offset]: the documents' tokens, packed into sequences.

    A document's tokens are the ids of ``text`` by ``tokenizer`` (a JSON file that
    drops white space) and ``END``; a null text counts as empty and has only that.
    Each token lies in exactly one piece, and there is a row for each piece:
    ``ids`` has its tokens as little-endian 32-bit numbers, ``start`` of the
    document's ``doc_tokens`` tokens come before it, and it begins at ``offset`` of
    its sequence.  Rows with equal or null ids are separate documents.  Other columns
    of ``docs`` are left out.  The result is stored in the session's shared folder.
    """
    path = work_path(spark, "packing")
    fields = [("start", LongType()), ("ids", BinaryType()), ("doc_tokens", LongType()), ("sequence_id", LongType()), ("offset", LongType())]
    columns = [docs.schema["doc_id"], *(StructField(n, t) for n, t in fields)]
    schema = StructType([*columns, StructField("left_by", IntegerType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer, task = token_ids(tokenizer), Packer(length, opened, spare), TaskContext.get().partitionId()
        arrow = None

        numbers = count(task << 32)

        def sequences(batch: pa.RecordBatch) -> Iterator[tuple[int, list[Piece]]]:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = tokens.of(text.as_py() or b"")
                for pieces in packer.place(Piece(doc_id.as_py(), 0, ids, len(ids))):
                    yield next(numbers), pieces

        for batch in batches:
            arrow = arrow or _arrow_schema(batch.schema.field("doc_id").type)
            yield from _rows(sequences(batch), arrow, task)
        if arrow:
            rest = filled(iter(packer.rest()), length)
            whole = lambda pieces: sum(len(p.ids) for p in pieces) == length
            yield from _rows(((next(numbers) if whole(s) else None, s) for s in rest), arrow, task)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, first = None, (1 << 62) + (TaskContext.get().partitionId() << 32)
        pieces = []
        for batch in batches:
            arrow = arrow or _arrow_schema(batch.schema.field("doc_id").type)
            for r in batch.to_pylist():
                pieces.append(Piece(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"]))
        if arrow:
            done = (s for whole in filled(iter(pieces), length) for s in unpadded(whole, length, spare))
            yield from _rows(enumerate(done, first), arrow, None)

    docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(pack, schema).write.parquet(f"{path}/packed")
    stored = spark.read.parquet(f"{path}/packed")
    left = stored.where(F.col("left_by").isNotNull())
    tasks = left.agg(F.max("left_by")).first()[0] or 0
    together = left.repartition(tasks // MERGED_AT_ONCE + 1, "left_by").sortWithinPartitions("left_by", "offset")
    names = [c.name for c in columns]
    return stored.where(F.col("left_by").isNull()).select(names).unionByName(together.mapInArrow(merge, schema).select(names))


def _arrow_schema(doc_id: pa.DataType) -> pa.Schema:
    long = pa.int64()
    named = [("start", long), ("ids", pa.binary()), ("doc_tokens", long), ("sequence_id", long), ("offset", long), ("left_by", pa.int32())]
    return pa.schema([("doc_id", doc_id), *named])
