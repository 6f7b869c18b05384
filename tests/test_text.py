import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rowcraft.functions.tokens import space_tokens, word_tokens
from rowcraft.operators import text as T
from rowcraft.plans import text as P
from tests.oracle import assert_same, rows_of_spark, rows_of_sql

CASES = [
    (P.word_counts_raw, P.WORD_COUNTS_RAW_SQL, False),
    (P.word_counts_normalized, P.WORD_COUNTS_NORMALIZED_SQL, False),
    (P.word_counts_by_book, P.WORD_COUNTS_BY_BOOK_SQL, False),
    (P.word_counts_sorted, P.WORD_COUNTS_SORTED_SQL, True),
    (P.book_keywords, P.BOOK_KEYWORDS_SQL, False),
    (P.top_words, P.TOP_WORDS_SQL, True),
    (P.line_substring_counts, P.LINE_SUBSTRING_COUNTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_text_jobs_match_sql(spark, sf001, odd, job, sql, ordered):
    for d in (sf001, odd):
        assert_same(job(spark, d), d, sql, ordered=ordered)


LINES = ["a  b ", " a", "", "   ", "Hi, hi!", "don't café_1", "\t"]


def _tokens(spark, mode):
    df = spark.createDataFrame([Row(i=i, line=s) for i, s in enumerate(LINES)])
    rows = T.tokenize(df, mode).collect()
    out = {i: [] for i in range(len(LINES))}
    for r in rows:
        out[r.i].append(r.word)
    return out


def test_space_tokens_follow_jdk_split(spark):
    got = _tokens(spark, "space")
    assert got == {0: ["a", "", "b"], 1: ["", "a"], 2: [""], 3: [], 4: ["Hi,", "hi!"], 5: ["don't", "café_1"], 6: ["\t"]}


def test_word_tokens_follow_jdk_split(spark):
    got = _tokens(spark, "word")
    assert got == {0: ["a", "b"], 1: ["", "a"], 2: [""], 3: [], 4: ["hi", "hi"], 5: ["don", "t", "caf", "_1"], 6: []}


def test_substring_counts_are_case_sensitive(spark):
    df = spark.createDataFrame([Row(line=s) for s in ["banana", "Apple", "tree", "á"]])
    got = dict(rows_of_spark(T.count_lines_containing(df, ["a", "e", "zz"])))
    assert got == {"a": 1, "e": 2, "zz": 0}


def _exact_counts(d):
    sql = f"SELECT word, count(*) FROM (SELECT unnest({P.WORD_TOKENS_SQL}) AS word FROM book_lines) WHERE word <> '' GROUP BY 1"
    return dict(rows_of_sql(d, sql))


def test_frequent_words_meet_error_bounds(spark, odd):
    exact = _exact_counts(odd)
    total = sum(exact.values())
    phi = 0.001
    got = dict(rows_of_spark(P.approx_top_words(spark, odd, phi)))
    for w, n in exact.items():
        if n >= phi * total:
            assert w in got
        if n < phi * total / 2:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= phi * total / 2


def test_distinct_words_per_book_within_five_percent(spark, odd):
    sql = f"""SELECT book_id, count(word), count(DISTINCT word) FROM
              (SELECT book_id, unnest(list_filter({P.WORD_TOKENS_SQL}, lambda t: t <> '')) AS word FROM book_lines)
              GROUP BY 1"""
    want = {b: (n, d) for b, n, d in rows_of_sql(odd, sql)}
    got = {b: (n, d) for b, n, d in rows_of_spark(P.approx_distinct_words(spark, odd))}
    books = {r[0] for r in rows_of_sql(odd, "SELECT DISTINCT book_id FROM book_lines")}
    assert set(got) == books
    for b, (n, d) in got.items():
        wn, wd = want.get(b, (0, 0))
        assert n == wn
        assert abs(d - wd) <= 0.05 * wd


def test_distinct_words_book_without_words_gives_zero(spark):
    df = spark.createDataFrame([Row(book_id=1, line="..."), Row(book_id=1, line=" "), Row(book_id=2, line="x y x")])
    got = dict((r[0], (r[1], r[2])) for r in rows_of_spark(T.distinct_words_by_key(df, "book_id")))
    assert got == {1: (0, 0), 2: (3, 2)}


def test_long_lines_take_time_in_proportion(spark):
    line = "漢" * 100_000 + "a" + " " * 100_000 + "b" + "é" * 100_000
    df = spark.createDataFrame([(line,)], "line string")
    df.select(F.size(word_tokens(F.col("line")))).first()
    began = time.perf_counter()
    assert df.select(word_tokens(F.col("line"))).first()[0] == ["", "a", "b"]
    assert df.select(F.size(space_tokens(F.col("line")))).first()[0] == 100_001
    assert time.perf_counter() - began < 2
