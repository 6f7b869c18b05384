"""Byte-level BPE encoding as a reduction over a binary tree, and decoding.

A long text is halved until a piece is short enough to be encoded at once.  Two
neighbours are then joined by encoding anew only a window around their border.
The window grows on both sides to the next place where a white-space character
follows another character.  No match of the split pattern spans such a place,
and matching looks only forwards, so the tokens outside the window cannot
depend on what lies beyond it.  Decoding concatenates up the same kind of tree.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BORDER = re.compile(r"(?<=\S)[ \t\r\n]")


class Codec:
    """Encodes and decodes by the ranks of a vocabulary, without special tokens.

    Up to ``leaf`` characters are encoded at once; windows reach ``width`` characters to both sides at first.
    """

    def __init__(self, ranks: bytes, pattern: str = PATTERN, leaf: int = 512, width: int = 16):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in table.items()}
        self.leaf, self.width = leaf, width
        self.once = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.once(text)
        mid = len(text) // 2
        left, right = self.encode(text[:mid]), self.encode(text[mid:])
        a, b = self.window(text, mid)
        redone_left, redone_right = len(self.once(text[a:mid])), len(self.once(text[mid:b]))
        return left[: len(left) - redone_left] + self.once(text[a:b]) + right[redone_right:]

    def window(self, text: str, mid: int) -> tuple[int, int]:
        """The nearest places on either side of ``mid`` where tokens end whatever surrounds them."""
        width = self.width
        while True:
            low, high = max(0, mid - width), min(len(text), mid + width)
            before = [m.start() for m in BORDER.finditer(text, low, mid)]
            # A border at ``mid`` itself is not one for the right half, which begins there.
            after = BORDER.search(text, mid + 1, high)
            if (before or not low) and (after or high == len(text)):
                return before[-1] if before else 0, after.start() if after else len(text)
            width *= 2

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids))
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file (under a few MB), from this machine or from any store that Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).first().content)


def _encode(codec: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in small parts, with ``ids`` after the other columns."""
    for b in batches:
        for at in range(0, b.num_rows, 64):
            part = b.slice(at, 64)
            ids = pa.array([codec.encode(t.as_py() or "") for t in part.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])


def _decode(codec: Codec, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``decoded`` after the other columns."""
    for b in batches:
        data = pa.array([codec.decode(t.as_py() or []) for t in b.column("ids")], pa.binary())
        yield pa.RecordBatch.from_arrays([*b.columns, data], [*b.schema.names, "decoded"])


def _with(docs: DataFrame, ranks: bytes, steps: list, new: dict[str, DataType]) -> DataFrame:
    kept = docs.select(*(c for c in docs.columns if c not in new))
    schema = StructType([*kept.schema.fields, *(StructField(n, t) for n, t in new.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(ranks)
        for step in steps:
            batches = step(codec, batches)
        return batches

    return kept.mapInArrow(run, schema)


def encoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``; a null text counts as empty and has none.

    A column named ``ids`` is replaced.
    """
    return _with(docs, ranks, [_encode], {"ids": ArrayType(IntegerType())})


def decoded(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that its ``ids`` stand for; null ids give none.

    A column named ``decoded`` is replaced.
    """
    return _with(docs, ranks, [_decode], {"decoded": BinaryType()})


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded``: both steps in one pass, so the ids travel once."""
    return _with(docs, ranks, [_encode, _decode], {"ids": ArrayType(IntegerType()), "decoded": BinaryType()})
