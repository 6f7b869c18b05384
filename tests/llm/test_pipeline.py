"""Stages of the corpus pipeline on rows made up for the tests."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, source string, n_chars long"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or "")) for i, t, s in rows], COLUMNS)


def _text(seed, words=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5_000)}" for _ in range(words))


def test_all_documents_stay_when_there_is_nothing_to_learn_from(spark, tmp_path):
    docs = _docs(spark, [(1, "some words", "a"), (2, None, "a"), (3, "", "b")])
    for name, labels in {"empty": [], "null": [(1, None)], "unknown": [(9, 1)]}.items():
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, f"{tmp_path}/{name}").count() == 3


def test_texts_without_words_stay_whatever_the_bias(spark, tmp_path):
    # Mostly "toxic" labels, so that the model's bias alone would reject a text.
    rows = [(i, f"{'vile' if i % 5 else 'kind'} {_text(i, 5)}", "a") for i in range(300)]
    docs = _docs(spark, [*rows, (900, None, "a"), (901, "", "a"), (902, " !?", "a")])
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert {900, 901, 902} <= kept and not kept & {i for i in range(300) if i % 5}


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    rows = [(5, _text(1), "a")] * 3 + [(4, _text(1), "a"), (None, _text(1), "b"), (None, _text(2), "a"), (None, _text(3), "b")]
    kept = corpus_pipeline.drop_near_duplicates(spark, _docs(spark, rows).repartition(3), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(4, _text(1)), (0, _text(2)), (0, _text(3))])


def test_repeated_and_null_ids_are_mixed_as_separate_documents(spark):
    rows = [(1, _text(i, 200), "a") for i in range(4)] + [(None, _text(i, 200), "a") for i in range(4, 8)]
    mixed = corpus_pipeline.mix_sources(spark, _docs(spark, rows).repartition(3), "").collect()
    # A single source is taken whole, once.
    assert sorted(r.text for r in mixed) == sorted(t for _, t, _ in rows)
