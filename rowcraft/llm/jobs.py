"""The corpus operators with production parameters, applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.llm import bpe, embeddings, infill, language, merkle, mixing, packing, passages, secrets, simhash, toxicity, urls
from rowcraft.llm.batches import limit_batches
from rowcraft.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"

# (host, path, verdict); a rule also covers the host's subdomains.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def fold(parts: int) -> Column:
    """The part (0 to parts - 1) a document belongs to, for holding some out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, held_out, lang_pred, score]: each document's language, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the network never saw.  Texts without a
    letter are ``und``, and so are all texts if no document has a language to learn
    from.  Repeated rows are judged alike; an empty table gives no rows.
    """
    docs = read_table(spark, data_dir, "documents")
    net = language.train_on(docs.where(fold(4) != 2))
    found = docs.select("doc_id", (fold(4) == 2).alias("held_out"), language.language(F.col("text"), net).alias("_l"))
    return found.select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), F.col("_l.score").alias("score"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_novel]: secrets found in each document.

    ``spans`` lists all as kind:start:end in code points; ``base_sha256`` is the
    digest of the same list without those found by their novelty alone.
    """
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    base = listed(F.filter("found", lambda s: s["kind"] != "novel"))
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
        of("novel").alias("n_novel"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, fingerprint, component_id]: near-duplicate documents by SimHash over 4-word shingles.

    Fingerprints of at most 4 differing bits are linked; component_id is the
    smallest doc_id that links lead to.
    """
    groups = simhash.near_duplicate_groups(spark, read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, n_words, n_removed, kept_sha256]: each document without passages of 13 words that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.join(passages.repeated_windows(spark, docs, window=13), "doc_id", "left")
    kept = found.select("doc_id", passages.without_windows(F.col("text"), F.col("starts"), 13).alias("_k"))
    return kept.select("doc_id", "_k.n_words", "_k.n_removed", F.sha2(F.col("_k.kept").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, size, source_size, target, taken]: how many words of each document a weighted mix of all sources takes."""
    mix = mixing.mixed(spark, read_table(spark, data_dir, "documents"), weights=(1, 2, 3))
    return mix.select("doc_id", "size", "source_size", "target", mixing.words_taken().alias("taken"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """[page_id, host, path, rule, verdict]: whether ``URL_RULES`` allow or block each page's url."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judged(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, held_out, score, predicted]: each document's toxicity, learned from four fifths of the labels.

    ``held_out`` marks the fifth whose labels the model never saw.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_on(docs, labels.where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """[vec_id, n_links, component_id, kept, recall]: embeddings of one label with a cosine of 0.93 or more.

    ``kept`` marks the one vector of each group to keep; ``recall`` is the share of
    true links found, audited on a sample.
    """
    groups = embeddings.near_duplicate_vectors(spark, read_table(spark, data_dir, "embeddings"), least=0.93)
    kept = F.col("vec_id") == F.col("component")
    return groups.select("vec_id", "n_links", F.col("component").alias("component_id"), kept.alias("kept"), "recall")


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """[doc_id, n_tokens, ids_sha256, decoded_sha256]: each document encoded to token ids and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = bpe.read_ranks(spark, os.path.join(folder, TOKENIZER_FILE))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = bpe.round_trip(docs, ranks)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def infill_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """[doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256]: fill-in-middle training texts.

    ``output_sha256`` is the digest of the rearranged text, ``restored_sha256`` that of
    the text rebuilt from it.  ``infill.infilled`` says how texts are cut.
    """
    limit_batches(spark)
    made = infill.infilled(read_table(spark, data_dir, "documents"))
    made = made.withColumn("output", infill.written(F.col("text"), F.col("pieces")))
    restored = infill.text_pieces(F.col("output"), F.col("form")).cast(infill.PIECES)
    return made.select(
        "doc_id",
        "n",
        "form",
        F.col("first").alias("prefix_chars"),
        (F.col("last") - F.col("first")).alias("middle_chars"),
        infill.digest(F.col("text"), F.col("pieces")).alias("output_sha256"),
        infill.digest(F.col("output"), restored).alias("restored_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """[doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset]: all documents packed into sequences of 2,048 tokens.

    One row for each piece of a document, with the checksum of its token ids.
    """
    limit_batches(spark)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = bpe.read_ranks(spark, os.path.join(folder, PACKING_TOKENIZER_FILE))
    pieces = packing.packed(spark, read_table(spark, data_dir, "documents"), tokenizer, length=2_048)
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select(
        "doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


# A document's values in the order in which its digest takes them.
MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def verified_manifest(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """[doc_id, leaf, subroot, root, proof_sha256, folded_root, verified]: which documents were received whole.

    ``docs`` are the documents with ``received_n_chars`` beside ``n_chars``: the value
    that a received copy holds.  The manifest covers the documents themselves, with a
    tree for each language.
    """
    limit_batches(spark)
    own = [F.col(c) for c in MANIFEST_COLUMNS]
    copy = [F.col("received_n_chars" if c == "n_chars" else c) for c in MANIFEST_COLUMNS]
    changed = ~F.col("received_n_chars").eqNullSafe(F.col("n_chars"))
    rows = docs.select(
        "lang", "doc_id", merkle.row_digest(*own).alias("leaf"), F.when(changed, merkle.row_digest(*copy)).alias("received")
    )
    entries = merkle.manifest(spark, rows, "lang", "doc_id")
    return entries.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2("proof", 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
