"""Fill-in-middle texts against a plain version, on rows made up for the tests."""

import hashlib

from pyspark.sql import functions as F

from rowcraft.llm import infill, jobs

TEXTS = [
    "plain words only", "", None, "x", "é漢字🙂 mixed ünicode " * 40, "holds a <S> mark", "ends with <", "<P", "a\nb\r\n\tc", "word " * 50_000,
]
ROWS = [(i, TEXTS[i % len(TEXTS)]) for i in range(400)] + [(7, TEXTS[7])] * 2 + [(None, "no id"), (-3, "below zero")]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_version(doc_id, text):
    text, n = text or "", len(text or "")
    digest = _sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return (doc_id, n, "plain", None, None, _sha(text), _sha(text))
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    form = "spm" if h[3] % 100 < 20 else "psm"
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, form, a, b - a, _sha(out), _sha(text))


def test_texts_equal_a_plain_version_and_are_restored(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("form", F.lit(0))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in jobs.infill_texts(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted((_plain_version(*r) for r in ROWS), key=str)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


def test_no_rows_from_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.infill_texts(spark, str(tmp_path)).count() == 0


def test_digest_equals_that_of_the_written_text(spark):
    text = "aé漢🙂" * 300_000
    row = spark.createDataFrame([(text,)], "text string").withColumn("n", F.length("text"))
    pieces = infill.arranged(F.col("n"), F.lit(262_143), F.lit(700_001), F.lit("spm")).cast(infill.PIECES)
    got = row.select(infill.written(F.col("text"), pieces), infill.digest(F.col("text"), pieces)).first()
    assert got[0] == f"<S>{text[700_001:]}<P>{text[:262_143]}<M>{text[262_143:700_001]}" and got[1] == _sha(got[0])
