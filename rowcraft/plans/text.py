"""Jobs over book_lines: word counts, rankings, substring counts and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowcraft.operators import names as N
from rowcraft.operators import text as T
from rowcraft.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


# SQL building blocks: the same JDK split rules in DuckDB's dialect.
WORD_TOKENS_SQL = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
     ELSE list_transform(string_split_regex(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+'),
                         lambda t: lower(t)) END
"""
SPACE_TOKENS_SQL = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END
"""


def word_counts_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of space-separated tokens, case and punctuation kept."""
    return T.word_counts(_lines(spark, data_dir), mode="space")


WORD_COUNTS_RAW_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({SPACE_TOKENS_SQL}) AS word FROM book_lines) GROUP BY word
"""


def word_counts_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of lower-cased word tokens, the empty token included."""
    return T.word_counts(_lines(spark, data_dir))


WORD_COUNTS_NORMALIZED_SQL = f"""
SELECT word, count(*) AS n FROM (SELECT unnest({WORD_TOKENS_SQL}) AS word FROM book_lines) GROUP BY word
"""


def word_counts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts from rarest to most common, numbered, with report lines."""
    return T.word_counts_ranked(_lines(spark, data_dir))


WORD_COUNTS_SORTED_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest({WORD_TOKENS_SQL}) AS word FROM book_lines) GROUP BY word)
SELECT row_number() OVER (ORDER BY n, word) AS position, word, n, word || ': ' || CAST(n AS VARCHAR) AS line
FROM c ORDER BY position
"""


def word_counts_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased word counts per book."""
    return T.word_counts_by_key(_lines(spark, data_dir), "book_id")


WORD_COUNTS_BY_BOOK_SQL = f"""
SELECT book_id, word, count(*) AS n
FROM (SELECT book_id, unnest({WORD_TOKENS_SQL}) AS word FROM book_lines) GROUP BY book_id, word
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty lower-cased words."""
    return T.top_words(_lines(spark, data_dir), k)


TOP_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM (SELECT unnest({WORD_TOKENS_SQL}) AS word FROM book_lines)
           WHERE word <> '' GROUP BY word)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c)
WHERE rank <= 20 ORDER BY rank
"""


def approx_top_words(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Words making up at least a fraction ``phi`` of all non-empty tokens."""
    return T.frequent_words(_lines(spark, data_dir), phi)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per book: exact non-empty token count and an estimate of distinct words."""
    return T.distinct_words_by_key(_lines(spark, data_dir), "book_id")


def line_substring_counts(spark: SparkSession, data_dir: str, needles=("a", "e")) -> DataFrame:
    """Lines containing each of the given substrings."""
    return T.count_lines_containing(_lines(spark, data_dir), needles)


LINE_SUBSTRING_COUNTS_SQL = """
SELECT 'a' AS needle, count(*) FILTER (WHERE contains(line, 'a')) AS n_lines FROM book_lines
UNION ALL
SELECT 'e', count(*) FILTER (WHERE contains(line, 'e')) FROM book_lines
"""


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k words that set each book apart from the others."""
    return T.keywords_by_key(_lines(spark, data_dir), "book_id", k).withColumnRenamed("n_keys", "n_books")


BOOK_KEYWORDS_SQL = f"""
WITH c AS (SELECT book_id, word, count(*) AS n FROM (SELECT book_id, unnest({WORD_TOKENS_SQL}) AS word FROM book_lines)
           WHERE word <> '' GROUP BY 1, 2),
scored AS (SELECT *, count(*) OVER (PARTITION BY word) AS n_books, (SELECT count(DISTINCT book_id) FROM c) AS total FROM c),
ranked AS (SELECT *, round(n * ln((total + 1) / (n_books + 1)), 6) AS score FROM scored)
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY score DESC, n DESC, word) AS INTEGER) AS rank,
       word, score, n, n_books FROM ranked
QUALIFY rank <= 10
"""


def lines_naming_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """[book_id, line_no, name]: which book lines hold the name of someone in the list of people."""
    lines = read_table(spark, data_dir, "book_lines").select("book_id", "line_no", "line")
    return N.lines_with_names(lines, N.distinct_names(read_table(spark, data_dir, "people")))


LINES_NAMING_PEOPLE_SQL = r"""
WITH names AS (SELECT DISTINCT regexp_replace(name, '^\s+|\s+$', '', 'g') AS name FROM people)
SELECT book_id, line_no, name FROM book_lines JOIN names ON contains(line, name) WHERE name <> ''
"""
