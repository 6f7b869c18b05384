"""Prepare a text corpus for training: five stages over the ``documents`` table.

1. Documents that the toxicity model rejects go.
2. Of each group of near duplicates one row stays, one with the smallest id.
3. Secrets in the texts are replaced by a mark.
4. The sources are mixed to their target weights; a document may repeat or lose passages.
5. The texts become token ids, which are decoded again to prove that nothing was lost.

Each stage takes (spark, docs, data folder) and works on all that the one before
it kept.  ``run`` writes every stage's result and reads it back, so a lost
executor never costs more than the stage at work.

    spark-submit --py-files rowcraft.zip corpus_pipeline.py <data folder> <output folder>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm import bpe, mixing, secrets, simhash, toxicity
from rowcraft.llm.batches import limit_batches
from rowcraft.llm.jobs import TOKENIZER_FILE
from rowcraft.session import recommended_builder, work_path
from rowcraft.sources.tables import read_table

REJECTED_FROM = 0.5


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number ``_row`` for each row, stored so that it never changes; ids may repeat or be null."""
    path = work_path(spark, "corpus-rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below ``REJECTED_FROM``; texts without words, null ones included, stay.

    All documents stay if the labels teach no word's weight, as then nothing tells one text from another.
    """
    limit_batches(spark)
    model = toxicity.fit_on(docs, read_table(spark, data_dir, "labels"))
    if not len(model.slots):
        return docs
    return docs.where(~toxicity.has_words(F.col("text")) | (toxicity.toxicity_score(F.col("text"), model) < REJECTED_FROM))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group that SimHash links: one with the smallest doc_id, null ids last."""
    limit_batches(spark)
    keyed = with_row_keys(spark, docs)
    groups = simhash.near_duplicate_groups(spark, keyed.select(F.col("_row").alias("doc_id"), "text"), shingle=4, max_bits=4)
    named = groups.select(F.col("doc_id").alias("_row"), "component").join(keyed.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = named.groupBy("component").agg(first.alias("_first")).select("_first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with ``[secret]`` in place of each secret and ``n_chars`` to match."""
    limit_batches(spark)
    found = docs.withColumn("_secret_spans", secrets.secret_spans(F.col("text")))
    masked = found.withColumn("text", secrets.redacted(F.col("text"), F.col("_secret_spans")))
    changed = F.when(F.size("_secret_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", changed).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix of all sources with weights 1, 2, 3: a row for each repeat of a document, with the words taken."""
    limit_batches(spark)
    keyed = with_row_keys(spark, docs)
    mix = mixing.mixed(spark, keyed, weights=(1, 2, 3), key="_row")
    return mixing.mixed_texts(keyed, mix, "_row").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """[doc_id, lang, source, ids, n_tokens, exact]: token ids, and whether they decode to the very text."""
    limit_batches(spark)
    ranks = bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    both = bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return both.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs, root = read_table(spark, data_dir, "documents"), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{root}/stage={number}")
        docs = spark.read.parquet(f"{root}/stage={number}")
    return docs


if __name__ == "__main__":
    run(recommended_builder("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
