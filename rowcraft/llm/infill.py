"""Fill-in-the-middle training texts from a piece table.

A document is never copied while it is rearranged.  It becomes a list of
descriptors [buffer, start, size], counted in code points, over two buffers that
never change: its text and the three sentinels.  Cutting splits the text's
descriptor in three, an arrangement is a permutation of the descriptors, and the
inverse permutation restores the text.  Digests read the buffers piece by piece;
only ``written`` puts the pieces together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
TEXT, MARKS = 0, 1

# Order of the pieces [<P>, prefix, <M>, middle, <S>, suffix] in each form.
ARRANGEMENTS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}

PIECES = "array<struct<buffer:int,start:int,size:int>>"


def _piece(buffer: int, start: Column, size: Column) -> Column:
    return F.struct(F.lit(buffer).alias("buffer"), start.cast("int").alias("start"), size.cast("int").alias("size"))


def _sentinel(mark: str) -> Column:
    return _piece(MARKS, F.lit(SENTINELS.index(mark)), F.lit(len(mark)))


def cut(n: Column, first: Column, last: Column) -> Column:
    """The pieces of a text of ``n`` code points cut after ``first`` and ``last`` of them, each behind its sentinel."""
    prefix, middle, suffix = _piece(TEXT, F.lit(0), first), _piece(TEXT, first, last - first), _piece(TEXT, last, n - last)
    return F.array(_sentinel(PREFIX), prefix, _sentinel(MIDDLE), middle, _sentinel(SUFFIX), suffix)


def permuted(pieces: Column, order: tuple[int, ...]) -> Column:
    return F.array(*(pieces[i] for i in order))


def arranged(n: Column, first: Column, last: Column, form: Column) -> Column:
    """The pieces of the training text in ``form``: psm, spm, or plain for the text as it is."""
    whole, pieces = F.array(_piece(TEXT, F.lit(0), n)), cut(n, first, last)
    return F.when(form == "psm", permuted(pieces, ARRANGEMENTS["psm"])).when(
        form == "spm", permuted(pieces, ARRANGEMENTS["spm"])
    ).otherwise(whole)


def text_pieces(output: Column, form: Column) -> Column:
    """Pieces of a training text ``output`` that make up the original text, found by its sentinels and ``form``."""

    def restored(order: tuple[int, ...]) -> Column:
        marks = [(PREFIX, MIDDLE, SUFFIX)[i // 2] for i in order[::2]]
        at = [F.instr(output, m) - 1 for m in marks] + [F.length(output)]
        parts = [_piece(TEXT, a + len(m), b - a - len(m)) for a, b, m in zip(at, at[1:], marks)]
        # The inverse permutation, for the text's own pieces only.
        return F.array(*(parts[order.index(i) // 2] for i in (1, 3, 5)))

    whole = F.array(_piece(TEXT, F.lit(0), F.length(output)))
    return F.when(form == "psm", restored(ARRANGEMENTS["psm"])).when(form == "spm", restored(ARRANGEMENTS["spm"])).otherwise(whole)


def written(text: Column, pieces: Column) -> Column:
    """The text that ``pieces`` describe."""
    read = lambda p: F.when(p["buffer"] == TEXT, F.substring(text, p["start"] + 1, p["size"])).otherwise(
        F.substring(F.lit(SENTINELS), p["start"] + 1, p["size"])
    )
    return F.array_join(F.transform(pieces, read), "")


def byte_offset(data: np.ndarray, point: int, step: int = 1 << 20) -> int:
    """Where the code point numbered ``point`` begins in UTF-8 ``data``; its length if there are no more."""
    for at in range(0, len(data), step):
        begins = (data[at : at + step] & 0xC0) != 0x80
        n = int(np.count_nonzero(begins))
        if point < n:
            return at + int(np.flatnonzero(begins)[point])
        point -= n
    return len(data)


def digest(text: Column, pieces: Column) -> Column:
    """SHA-256 (lowercase hex) of what ``pieces`` describe, read from the buffers one piece after another."""

    @F.arrow_udf("string")
    def streamed(texts: pa.Array, tables: pa.Array) -> pa.Array:
        marks, out = SENTINELS.encode(), []
        for text, table in zip(texts, tables):
            buffer = text.as_buffer()
            data, digest = np.frombuffer(buffer, np.uint8), hashlib.sha256()
            for p in table.as_py():
                if p["buffer"] == MARKS:
                    digest.update(marks[p["start"] : p["start"] + p["size"]])
                else:
                    begin = byte_offset(data, p["start"])
                    digest.update(data[begin : begin + byte_offset(data[begin:], p["size"])])
            out.append(digest.hexdigest())
        return pa.array(out, pa.string())

    return streamed(text, pieces)


def infilled(docs: DataFrame, seed: int = 1, infill: int = 90, suffix_first: int = 20) -> DataFrame:
    """[doc_id, text, n, form, first, last, pieces]: each document's training text as pieces.

    ``written`` turns the pieces into text.  Of 100 documents about ``infill`` are cut
    in three at random places; about ``suffix_first`` of 100 such texts have their
    suffix in front (spm), the others their prefix (psm).  ``first`` and ``last`` are
    the places of the cuts in code points, null where the form is plain.  Places and
    form depend only on ``seed``, doc_id and ``n``, the text's length, so repeated
    rows are cut alike.  A null text counts as empty.  Empty texts, and texts that
    hold a sentinel and could not be restored, stay plain.  Other columns of
    ``docs`` are left out.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("n", F.length("text").cast("long"))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = rows.withColumn("_hash", F.sha2(name, 256))
    h = [F.conv(F.substring("_hash", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("n") == 0) | marked | (h[2] % 100 >= infill)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    a, b, cut_up = h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1), F.col("form") != "plain"
    rows = rows.withColumn("form", form)
    rows = rows.withColumn("first", F.when(cut_up, F.least(a, b))).withColumn("last", F.when(cut_up, F.greatest(a, b)))
    pieces = arranged(F.col("n"), F.col("first"), F.col("last"), F.col("form")).cast(PIECES)
    return rows.select("doc_id", "text", "n", "form", "first", "last", pieces.alias("pieces"))
