"""Readers for line-oriented text: plain lines, positional delimited records,
adjacency lists and '|' or '::' separated movie catalogs.

All parsing is column expressions over ``spark.read.text`` (or over a column of
lines already in a table), so it runs in the scan's own codegen stage.  A malformed
number fails the job instead of becoming NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.functions.tokens import without_trailing

# Runs of white space as the JDK's \s matches them.
WHITESPACE_RUN = r"\s+"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """[line]: one row per line of the text files at ``path`` (local or object-store URI)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def split_literal(line: Column, sep: str) -> Column:
    """Fields of a line split on a literal separator, trailing empty fields dropped as the JDK does."""
    # Few lines end with a separator, and only those have anything to drop.
    stripped = F.when(line.endswith(sep), without_trailing(line, f"(?:{re.escape(sep[::-1])})+")).otherwise(line)
    return F.split(stripped, re.escape(sep), -1)


def whole_number(text: Column, kind: str, name: str) -> Column:
    """``text`` as a number of type ``kind``; anything else raises an error that calls it ``name``."""
    number = F.trim(text).try_cast(kind)
    return F.when(number.isNull(), F.raise_error(F.concat(F.lit(f"bad {name}: "), F.coalesce(text, F.lit("<none>"))))).otherwise(number)


def parse_delimited(lines: DataFrame, sep: str, fields: Mapping[str, tuple[int, str]], line_col: str = "line") -> DataFrame:
    """Typed columns picked by position from separator-split lines.

    ``fields`` maps a name to (position, Spark type).  White space around a
    number is allowed and extra fields are ignored.  A missing field or a value
    that does not parse raises an error and fails the job, whatever the
    session's ANSI setting.
    """
    parts = split_literal(F.col(line_col), sep)
    cols = []
    for name, (pos, typ) in fields.items():
        raw = F.get(parts, pos)
        if typ == "string":
            value = F.when(raw.isNull(), F.raise_error(F.lit(f"missing field {name}"))).otherwise(raw)
        else:
            # White space is looked for only where the plain text is no number.
            parsed = F.coalesce(raw.try_cast(typ), F.regexp_replace(raw, r"^\s+|\s+$", "").try_cast(typ))
            message = F.concat(F.lit(f"bad or missing {name}: "), F.coalesce(raw, F.lit("<none>")), F.lit(" in: "), F.col(line_col))
            value = F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)
        cols.append(value.alias(name))
    return lines.select(*cols)


def scan_delimited(spark: SparkSession, path: str, sep: str, fields: Mapping[str, tuple[int, str]]) -> DataFrame:
    """Headerless delimited records at ``path`` with fields picked by position and cast."""
    return parse_delimited(scan_text_lines(spark, path), sep, fields)


def adjacency_ids(line: Column) -> Column:
    """The ids of an adjacency line as array<bigint>: trailing white space removed, split at runs."""
    tokens = F.split(without_trailing(line, WHITESPACE_RUN), WHITESPACE_RUN, -1)
    return F.transform(tokens, lambda t: whole_number(t, "bigint", "vertex id"))


def adjacency_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """[vertex, neighbors]: one row per adjacency line."""
    ids = adjacency_ids(F.col(line_col))
    return lines.select(
        F.element_at(ids, 1).alias("vertex"),
        F.slice(ids, 2, F.greatest(F.size(ids) - 1, F.lit(0))).alias("neighbors"),
    )


def adjacency_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """[src, dst]: one row per edge occurrence; lines of a vertex combine, nothing is deduplicated."""
    rows = adjacency_rows(lines, line_col)
    return rows.select(F.col("vertex").alias("src"), F.explode("neighbors").alias("dst"))


def scan_text_lines_lenient(spark: SparkSession, path: str) -> DataFrame:
    """[line, line_order]: lines decoded as UTF-8 with each invalid byte becoming U+FFFD.

    ``line_order`` orders lines as they stand in the files: by file path, then
    split offset, then position within the split.
    """
    raw = spark.read.text(path)
    order = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    return raw.select(F.make_valid_utf8("value").alias("line"), order.alias("line_order"))


def scan_item_catalog(spark: SparkSession, path: str, sep: str, with_genres: bool = False) -> DataFrame:
    """[item_id, title(, genres)] from catalog text files; a repeated id takes its later line."""
    return parse_catalog(scan_text_lines_lenient(spark, path), sep, with_genres, order_col="line_order")


def parse_catalog(lines: DataFrame, sep: str, with_genres: bool, line_col: str = "line", order_col: str | None = None) -> DataFrame:
    """[item_id, title(, genres)] from catalog lines; lines with fewer than two fields are skipped.

    With ``with_genres`` the fields from position 5 on are genre flags and
    ``genres`` lists the zero-based positions of those above 0.  An id on
    several lines keeps its last line, the one with the greatest ``order_col``.
    """
    from rowcraft.functions.catalog import flagged_positions

    parts = split_literal(F.col(line_col), sep)
    kept = lines.select("*", parts.alias("_p")).where(F.size("_p") >= 2)
    cols = [whole_number(F.col("_p")[0], "bigint", "item id").alias("item_id"), F.col("_p")[1].alias("title")]
    if with_genres:
        flags = F.transform(F.slice("_p", 6, F.greatest(F.size("_p") - 5, F.lit(0))), lambda f: whole_number(f, "int", "genre flag"))
        cols.append(flagged_positions(flags).alias("genres"))
    parsed = kept.select(*cols, F.col(order_col).alias("_o"))
    payload = F.struct("title", "genres") if with_genres else F.col("title")
    latest = parsed.groupBy("item_id").agg(F.max_by(payload, "_o").alias("_v"))
    if with_genres:
        return latest.select("item_id", "_v.title", "_v.genres")
    return latest.select("item_id", F.col("_v").alias("title"))


def scan_adjacency_list(spark: SparkSession, path: str) -> DataFrame:
    """[src, dst] edge occurrences from adjacency text files at ``path``."""
    return adjacency_edges(scan_text_lines(spark, path))
