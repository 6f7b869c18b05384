"""Packed sequences: every token once, in order, with little padding.  The rows are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowcraft.llm import jobs, packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _rows(n=300):
    rng = random.Random(4)
    words = ["Tree", "house,", "naïve", "Ünïcode's", "漢字", "it's", "42nd", "\tTab\n", "é", "́x", "<|endoftext|>", "", "🙂!!", "IT'S", "I'LL'd", "Ñandú", "a\xa0b", "ΌΣΟΣ", "×÷", "x\x1cy", "ﬁne", "'''st", "e\u0301a", "µª", "İx"]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 30, 400]))) for _ in range(n)]
    rows = [*enumerate(texts), (3, texts[3]), (3, texts[3]), (None, "no id"), (n, None), (n + 1, ""), (n + 2, " \n ")]
    return [*rows, (n + 3, "long " * 30_000), (n + 4, "x" * 10_000)]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_every_token_lies_in_one_piece_and_padding_is_small(spark, tokenizer, tmp_path):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' ids", "1 AS start").repartition(5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = jobs.packed_sequences(spark, str(tmp_path)).collect()

    want = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows]
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, ids in want:
        if sum(i == doc_id for i, _ in want) > 1:
            continue
        at = 0
        for p in sorted(documents[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.length > 0
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    # Repeated rows are separate documents.
    assert sum(p.length for p in pieces) == sum(len(ids) for _, ids in want)

    padding = 0
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2_048
        padding += 0 if at & (at - 1) == 0 else 2_048 - at
    assert padding < 0.01 * sum(p.length for p in pieces)


def test_no_rows_from_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.packed_sequences(spark, str(tmp_path)).count() == 0


def test_few_sequences_are_open_and_documents_are_rarely_cut():
    rng, packer, cut = random.Random(1), packing.Packer(100, opened=8, spare=3), 0
    for i in range(2_000):
        n = rng.randint(1, 60)
        for pieces in packer.place(packing.Piece(i, 0, np.zeros(n, "<u4"), n)):
            assert 97 <= sum(len(p.ids) for p in pieces) <= 100
            cut += sum(0 < p.start for p in pieces)
        assert len(packer.room) == len(packer.held) <= 8
    assert cut < 200
    assert sum(len(p.ids) for p in packer.rest()) < 800 and not packer.room


def test_last_tokens_are_cut_at_powers_of_two():
    piece = packing.Piece(1, 10, np.arange(77, dtype="<u4"), 87)
    parts = list(packing.unpadded([piece], 128, 16))
    assert [sum(len(p.ids) for p in s) for s in parts] == [64, 8, 4, 1]
    assert np.concatenate([p.ids for s in parts for p in s]).tolist() == list(range(77))
    assert [s[0].start for s in parts] == [10, 74, 82, 86]
    assert len(list(packing.unpadded([piece], 80, 16))) == 1


def test_ids_equal_those_of_the_tokenizer(tokenizer):
    rng = random.Random(9)
    signs = [chr(c) for c in (*range(1, 0x250), *range(0x300, 0x310), 0x3A3, 0x3C2, 0x2003, 0x2019, 0x4E00, 0x1F642)] + ["'s", "'LL", " ", " ", "\n"] * 9
    tokens = packing.TokenIds(open(FILE, "rb").read(), limit=500)
    for _ in range(3_000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 40)))
        assert tokens.of(text.encode(), step=20).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], ascii(text)
