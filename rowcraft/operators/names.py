"""Finding many names in lines of text in one pass.

All names form an Aho-Corasick automaton, which reads a line once however many names
there are.  Names are sent to the tasks in blocks of checked size; each block reads
the lines once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_names(people: DataFrame) -> DataFrame:
    """[name]: the different names without surrounding white space; empty and null ones are left out."""
    name = F.regexp_replace("name", r"(?U)^\s+|\s+$", "").alias("name")
    return people.select(name).where(F.col("name") != "").distinct()


def lines_with_names(lines: DataFrame, names: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
    """``lines`` [.., line] with ``name`` in place of ``line``: one row for each line and name that it holds.

    A name counts wherever its characters stand, also inside a word or another name.
    """
    kept = lines.drop("line")
    sizes = names.agg(F.sum(F.octet_length("name") + 64)).first()[0] or 0
    blocks, found = max(1, math.ceil(sizes / block_bytes)), []
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in kept.schema)}, name string"

    for b in range(blocks):
        block = [r.name for r in names.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == b).collect()]
        shared = names.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            if not shared.value:
                return
            automaton = ahocorasick.Automaton()
            for name in shared.value:
                automaton.add_word(name, name)
            automaton.make_automaton()
            for batch in batches:
                rows, hits = [], []
                for i, line in enumerate(batch.column("line")):
                    for name in {name for _, name in automaton.iter(line.as_py() or "")}:
                        rows.append(i)
                        hits.append(name)
                out = batch.drop_columns(["line"]).take(pa.array(rows, pa.int64()))
                yield out.append_column("name", pa.array(hits, pa.string()))

        found.append(lines.mapInArrow(search, schema))
    return reduce(DataFrame.unionByName, found)
