"""Text operators: token streams, word counts, substring line counts, sketches.

Tokenising is a JVM expression followed by ``explode``; counts are partial
aggregates, so a very common word is combined map-side and never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcraft.functions.tokens import space_tokens, word_tokens
from rowcraft.operators.ranking import number_rows, top_k, top_k_per_group
from rowcraft.operators.skew import look_up
from rowcraft.session import work_path


def tokenize(lines: DataFrame, mode: str = "word", keep_empty: bool = True, line_col: str = "line") -> DataFrame:
    """One row per token of each line, keeping the other columns.

    mode 'word': lower-cased tokens split at runs of non-word characters.
    mode 'space': tokens split at single spaces, case and punctuation kept.
    """
    tokens = word_tokens(F.col(line_col)) if mode == "word" else space_tokens(F.col(line_col))
    if not keep_empty:
        tokens = F.filter(tokens, lambda t: t != "")
    others = [c for c in lines.columns if c != line_col]
    return lines.select(*others, F.explode(tokens).alias("word"))


def word_counts(lines: DataFrame, mode: str = "word", keep_empty: bool = True) -> DataFrame:
    """[word, n]: occurrences of each distinct token over all lines."""
    words = tokenize(lines.select("line"), mode, keep_empty)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by_key(lines: DataFrame, key: str, mode: str = "word") -> DataFrame:
    """[key, word, n]: occurrences of each token within each key (such as a book)."""
    words = tokenize(lines.select(key, "line"), mode)
    return words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_ranked(lines: DataFrame) -> DataFrame:
    """[position, word, n, line]: word counts rarest first, ties by word, numbered densely."""
    counts = word_counts(lines)
    numbered = number_rows(counts, [F.asc("n"), F.asc("word")], "position")
    report = F.concat(F.col("word"), F.lit(": "), F.col("n").cast("string"))
    return numbered.select("position", "word", "n", report.alias("line")).orderBy("position")


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """[rank, word, n]: the k most frequent non-empty words, ties by word."""
    counts = word_counts(lines, keep_empty=False)
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n").orderBy("rank")


def frequent_words(lines: DataFrame, phi: float = 0.001) -> DataFrame:
    """[word, n_est]: every non-empty word making up at least ``phi`` of all tokens.

    Counts are exact (partial aggregation keeps them cheap), which satisfies any
    counting-error bound; the token total is a scalar subquery, not a join.
    """
    counts = word_counts(lines, keep_empty=False)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(phi) * total).select("word", F.col("n").alias("n_est"))


def distinct_words_by_key(lines: DataFrame, key: str, lg_config_k: int = 14) -> DataFrame:
    """[key, n_words, n_distinct_est]: exact non-empty token count and HLL distinct estimate.

    Lines without tokens still produce their key (``explode_outer``), so every
    key with a line appears, with 0 for both numbers if it has no words.
    """
    toks = F.filter(word_tokens(F.col("line")), lambda t: t != "")
    words = lines.select(key, F.explode_outer(toks).alias("word"))
    return words.groupBy(key).agg(
        F.count("word").alias("n_words"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)), F.lit(0)).alias("n_distinct_est"),
    )


def count_lines_containing(lines: DataFrame, needles: Sequence[str] = ("a", "e")) -> DataFrame:
    """[needle, n_lines]: lines containing each case-sensitive substring, in one pass."""
    aggs = [F.count_if(F.col("line").contains(n)).alias(f"_n{i}") for i, n in enumerate(needles)]
    one_row = lines.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(n).alias("needle"), F.col(f"_n{i}").alias("n_lines")) for i, n in enumerate(needles)])
    return one_row.select(F.inline(pairs))


def keywords_by_key(lines: DataFrame, key: str, k: int = 10, hot_rows: int = 1_000_000) -> DataFrame:
    """[key, rank, word, score, n, n_keys]: the k words that set each key (such as a book) apart from the others.

    A word's score is its number of occurrences times ln((N + 1) / (n_keys + 1)),
    rounded to 6 places; N keys have words and n_keys of them have this one.  Equal
    scores are ranked by occurrences, then by word.  The counts per key and word
    are written once, since totals, scores and the number of keys all come from them.
    """
    spark, path = lines.sparkSession, work_path(lines.sparkSession, "keywords")
    tokenize(lines.select(key, "line"), keep_empty=False).groupBy(key, "word").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    counts = spark.read.parquet(path)
    n_rows, total = counts.agg(F.count(F.lit(1)), F.countDistinct(key)).first()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_keys"))
    found = look_up(counts, spread, "word", F.col(key), hot_rows, n_rows, "inner")
    score = F.round(F.col("n") * F.log(F.lit(total + 1.0) / (F.col("n_keys") + 1)), 6)
    order = [F.desc("score"), F.desc("n"), F.asc("word")]
    best = top_k_per_group(found.withColumn("score", score), [key], order, k, F.col("word"))
    return best.select(key, "rank", "word", "score", "n", "n_keys")
