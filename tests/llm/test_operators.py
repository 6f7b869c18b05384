"""Corpus operators against brute force, exact round trips and held-out rows, on rows made up for the tests."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from rowcraft.llm import bpe, embeddings, jobs, language, mixing, passages, secrets, simhash, spotsigs, toxicity, urls
from rowcraft.llm.fmindex import FMIndex

COLUMNS = "doc_id long, text string, source string"


def _texts(n, seed=1, words=60):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "of", "and", "É", "ñu"]
    out = [" ".join(rng.choices(vocabulary, k=rng.randint(1, words))) for _ in range(n)]
    # Copies, a near copy, a shared passage, and odd rows.
    return [*out, out[0], out[1] + " end", out[2] + "\n" + out[3], None, "", " \t\n", "x", "!!", "a " * 5_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(_texts(60))]
    return spark.createDataFrame(rows, COLUMNS).withColumn("fp", F.lit("clash")).repartition(3)


def _empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_simhash_groups_equal_brute_force(spark, docs):
    got = {r.doc_id: (r.fp & (2**64 - 1), r.component) for r in simhash.near_duplicate_groups(spark, docs, 4, 14).collect()}
    root = {i: i for i in got}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in got:
        for b in got:
            if (got[a][0] ^ got[b][0]).bit_count() <= 14:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    assert {i: c for i, (_, c) in got.items()} == {i: find(i) for i in got}
    assert len(got) == docs.count()
    assert simhash.near_duplicate_groups(spark, _empty(spark)).count() == 0


def test_fm_index_finds_the_least_value_of_each_window():
    rng = np.random.default_rng(2)
    for depth in (1, 3, 6, 13):
        symbols, values = np.append(rng.integers(0, 3, 600), 3), rng.permutation(601)
        index, at = FMIndex(symbols, depth, values), np.arange(600 - depth + 1)
        windows = symbols[at[:, None] + np.arange(depth)]
        group = index.groups(windows)
        want = [values[at[(windows == w).all(axis=1)]].min() for w in windows]
        assert index.least[group].tolist() == want
        # One step to the left leads from each window to the one before it.
        assert index.further_left(group[1:], symbols[at[1:] - 1]).tolist() == group[:-1].tolist()


def _repeated(docs, window):
    first, want = {}, {}
    for r in sorted(docs.collect()):
        words = (r.text or "").split()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i : i + window]), r.doc_id) < r.doc_id:
                want.setdefault(r.doc_id, set()).add(i)
    return want


def test_repeated_windows_equal_brute_force(spark, docs):
    want = _repeated(docs, 6)
    for most in (passages.ANCHOR_SEGMENTS, 1):
        got = {r.doc_id: r.starts for r in passages.repeated_windows(spark, docs, 6, anchor_segments=most).collect()}
        assert {i: set(s) for i, s in got.items()} == want and got
        assert all(len(set(s)) == len(s) for s in got.values())
    assert passages.repeated_windows(spark, _empty(spark), 6).count() == 0


def test_a_common_phrase_is_judged_window_by_window(spark):
    rng = random.Random(5)
    phrase = "all rights are reserved by law"
    rows = [(i, " ".join([*rng.choices("abcdefg", k=9), phrase, *rng.choices("ab", k=9)]), "s") for i in range(400)]
    docs = spark.createDataFrame(rows, COLUMNS)
    got = {r.doc_id: set(r.starts) for r in passages.repeated_windows(spark, docs, 8, anchor_segments=50).collect()}
    assert got == _repeated(docs, 8) and got


def test_kept_words_equal_brute_force(spark, tmp_path):
    rng = random.Random(6)
    shared = [" ".join(rng.choices("abcdefghij", k=20)) for _ in range(5)]
    texts = [f"{' '.join(rng.choices('klmnop', k=7))}\t{rng.choice(shared)}  {rng.choice(shared)} é" for _ in range(80)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate([*texts, None, "", "few words"])], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    repeated, want = _repeated(docs, 13), []
    for doc_id, text, _ in docs.collect():
        words = (text or "").split()
        gone = {i + k for i in repeated.get(doc_id, ()) for k in range(13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert sorted(map(tuple, jobs.shared_passages(spark, str(tmp_path)).collect())) == want
    assert sum(n for _, _, n, _ in want) > 1_000


def test_mix_reaches_targets_and_repeats_itself(spark, docs):
    mix = mixing.mixed(spark, docs, (1, 2, 3), block=8, shard=16)
    rows = mix.withColumn("taken", mixing.words_taken()).collect()
    assert len(rows) == docs.count()
    assert all(r.taken <= 3 * r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 16
    again = mixing.mixed(spark, docs, (1, 2, 3), block=8, shard=16).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix.collect()))
    assert mixing.mixed(spark, _empty(spark)).count() == 0
    total = mixing.mixed_texts(docs, mix).select(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0]
    assert total == sum(r.taken for r in rows)


def test_mix_keeps_every_row_without_words(spark):
    rows = [(1, "", "a"), (1, "", "a"), (None, None, "a"), (None, None, "a"), (2, "some words", "a")]
    assert mixing.mixed(spark, spark.createDataFrame(rows, COLUMNS)).count() == 5


def test_permutation_hits_every_place_once():
    for n in (1, 2, 7, 100, 1_000):
        i = np.arange(n)
        assert sorted(mixing.permuted(i, np.full(n, n), np.full(n, 9))) == i.tolist()


def test_excess_is_shared_by_weight():
    assert mixing.target_sizes([10, 100, 90], [3, 1, 1]).tolist() == [30, 85, 85]


def test_bpe_equals_the_library_and_decodes(spark, docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=table, special_tokens={})
    codec, rng = bpe.Codec(ranks, leaf=8), random.Random(3)
    for _ in range(2_000):
        text = "".join(rng.choices("ab 's\n\té1'll,. don't\u00a0\x1c\u4e2d😀", k=rng.randint(0, 80)))
        assert codec.encode(text) == library.encode_ordinary(text)
    for r in bpe.round_trip(docs, ranks).collect():
        assert bytes(r.decoded).decode() == (r.text or "") and r.fp == "clash"


def test_secrets_are_found_and_masked(spark):
    # Invented credentials; none of them was ever valid.
    rows = ["token = 'abcdef123456'", "AKIA" + "A1" * 8, "f0" * 20, "plain text", None, "",
            "bearer qX7vR2mK9pLz4TnW8sYb3HcJ6dFg", "password: short", "bearer configuration2configuration"]
    df = spark.createDataFrame([(t,) for t in rows], "text string").withColumn("s", secrets.secret_spans(F.col("text")))
    got = df.select("text", "s", secrets.redacted(F.col("text"), F.col("s")).alias("m")).collect()
    kinds = [[s.kind for s in r.s] for r in got]
    assert kinds == [["assign"], ["access"], ["hex"], [], [], [], ["novel"], [], []]
    assert [r.m for r in got][3:7] == ["plain text", None, "", "bearer [secret]"]


def test_secrets_in_several_pieces_are_masked_whole(spark):
    # An invented key block and signed token; neither was ever valid.
    rng = random.Random(12)
    piece = lambda n: base64.b64encode(rng.randbytes(n)).decode().replace("/", "_").replace("+", "-").rstrip("=")
    lines = [base64.b64encode(rng.randbytes(48)).decode() for _ in range(25)] + ["q8Zr5A=="]
    key = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----\nplain words follow"
    token = "Authorization: Bearer {} and more"
    rows = [key.format("\n".join(lines)), key.format("\r\n".join(lines)), key.format("\\n".join(lines)),
            token.format(".".join([piece(60), piece(150), piece(32)]))]
    df = spark.createDataFrame([(t,) for t in rows], "text string")
    got = [r[0] for r in df.select(secrets.redacted(F.col("text"), secrets.secret_spans(F.col("text")))).collect()]
    marks = ["[secret]"] * len(lines)
    assert got == [key.format("\n".join(marks)), key.format("\r\n".join(marks)), key.format("\\n".join(marks)),
                   token.format("[secret].[secret].[secret]")]


def test_url_rules_equal_direct_matching(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("net", "/", "block")]
    links = ["http://a.b.com/x/1?q", "http://B.com/y", "https://net/", "http://xnet/", "http://b.com", None, "", "b.com/x/", "x://y.net/#f"]
    pages = spark.createDataFrame([(u, "clash") for u in links], "url string, rule string")
    got = [(r.rule, r.verdict) for r in urls.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()]
    none = (None, "allow")
    assert got == [("b.com/x/", "block"), ("com/", "allow"), ("net/", "block"), none, none, none, none, none, ("net/", "block")]


def test_signatures_tell_edits_from_other_texts(spark):
    rng = random.Random(8)
    make = lambda: " ".join(f"{rng.choice(['the', 'of', 'und'])} w{rng.randrange(500)} w{rng.randrange(500)}" for _ in range(40))
    rows = [(t, t + " more", make()) for t in (make() for _ in range(20))] + [(None, "", "some words"), ("x", "x", "y")]
    sets = spark.createDataFrame(rows, "own string, edit string, other string").select(
        *(spotsigs.signatures(F.col(c)).alias(c) for c in ("own", "edit", "other"))
    )
    near = sets.select(spotsigs.likeness(F.col("own"), F.col("edit")), spotsigs.likeness(F.col("own"), F.col("other"))).collect()
    assert all(edit > 0.9 and other < 0.1 for edit, other in near)


def test_texts_with_few_anchors_stay_like_their_longer_copies(spark):
    words = [f"w{i}" for i in range(60)]
    prose = lambda anchors: " ".join(f"the {w}" if i < anchors else w for i, w in enumerate(words))
    sets = spark.createDataFrame([(prose(n), prose(n + 1)) for n in range(12)], "own string, edit string")
    near = sets.select(spotsigs.likeness(spotsigs.signatures(F.col("own")), spotsigs.signatures(F.col("edit")))).collect()
    assert all(likeness > 0.9 for (likeness,) in near)


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:15] + rng.normal(scale=0.05, size=(15, 16)), base[:2]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(90, None, 0), (91, [0.0] * 16, 0), (92, [float("nan")] * 16, 0), (93, x[0].tolist(), None), (94, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(spark, table, 0.93).collect()}
    unit = embeddings.unit(x)
    near = (unit @ unit.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    assert got == {**dict(enumerate((near.sum(1) - 1).tolist())), 90: 0, 91: 0, 92: 0, 93: 0, 94: 0}


def test_dense_groups_over_many_clusters_are_linked_whole(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=16) + rng.normal(scale=0.05, size=(1_500, 16))
    x = np.concatenate([x, x[:5]])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    # Clusters of about 10 vectors: the widest search sees only a third of the group.
    got = embeddings.near_duplicate_vectors(spark, table, 0.93, cluster=10, sample=50).collect()
    unit = embeddings.unit(x)
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(((unit @ unit.T >= 0.93).sum(1) - 1).tolist()))
    assert {(r.component, r.recall) for r in got} == {(0, 1.0)}


def test_rare_links_are_found_without_comparing_all_pairs(spark, monkeypatch):
    def fail(*args):
        raise AssertionError("all pairs were compared")

    monkeypatch.setattr(embeddings, "_compared", fail)
    rng = np.random.default_rng(11)
    x = rng.normal(size=(6_000, 32))
    x[:20] = x[20:40] + 0.2 * rng.normal(size=(20, 32))
    x[100:400] = x[100]  # one vector that many rows hold
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark, table, 0.93, cluster=200, sample=100, hot_rows=50).collect()}
    unit = embeddings.unit(x)
    true = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert len(got) == len(x) and all(r.n_links <= true[i] for i, r in got.items())
    assert sum(got[i].n_links for i in range(40)) >= 0.9 * true[:40].sum() > 0
    assert all(got[i].n_links == true[i] and got[i].component == 100 for i in range(100, 400))


def test_vectors_without_anything_to_compare(spark):
    kinds = "vec_id long, embedding array<double>, label int"
    assert embeddings.near_duplicate_vectors(spark, spark.createDataFrame([], kinds)).collect() == []
    odd = [(1, None, 0), (2, [0.0, 0.0], 0), (3, [1.0, None], 0), (4, [1.0, 2.0], None), (5, [1.0, float("nan")], 0)]
    got = embeddings.near_duplicate_vectors(spark, spark.createDataFrame(odd, kinds)).collect()
    assert sorted((r.vec_id, r.n_links, r.component) for r in got) == [(i, 0, i) for i in range(1, 6)]


def test_block_comparison_equals_brute_force(spark):
    rng = np.random.default_rng(10)
    x = np.repeat(rng.normal(size=(40, 8)), 3, axis=0) + rng.normal(scale=0.1, size=(120, 8))
    rows = [(0, 8, i, 1 + i % 2, v.tolist()) for i, v in enumerate(x)]
    merged = spark.createDataFrame(rows, "label int, dims int, rep long, copies long, embedding array<double>")
    found = embeddings._compared(merged, 0.93, block=25).where("rep is not null").groupBy("rep").agg(F.sum("n_links")).collect()
    near = embeddings.unit(x) @ embeddings.unit(x).T >= 0.93
    np.fill_diagonal(near, False)
    assert dict(map(tuple, found)) == dict(enumerate((near @ (1 + np.arange(120) % 2)).tolist()))


def test_toxicity_on_held_out_texts():
    rng = random.Random(5)
    make = lambda toxic: " ".join(rng.choices([f"w{i}" for i in range(200)], k=60) + (["vile", "rotten"] if toxic else []))
    labels = [i % 4 == 0 for i in range(600)]
    texts = [make(t).encode() for t in labels]
    model = toxicity.fit(texts[:500], labels[:500])
    scores = model.scores([*texts[500:], None, b""], toxicity.WordHashes())
    assert np.mean((scores[:100] >= 0.5) == labels[500:]) > 0.95
    assert scores[100] == scores[101] and 0 < scores[100] < 1


def test_language_on_held_out_texts():
    rng = random.Random(6)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["sch", "ung", "der"]}
    make = lambda lang: "".join(rng.choice(parts[lang]) + rng.choice(["", " "]) for _ in range(40))
    langs = ["aa", "bb"] * 150
    texts = [make(x) for x in langs]
    net = language.train(language.windows([t.encode() for t in texts[:200]])[0], langs[:200], epochs=4)
    names, scores = net.predict([*texts[200:], None, "123 !", ""])
    assert names == [*langs[200:], "und", "und", "und"] and ((0 <= scores) & (scores <= 1)).all()


def test_without_known_languages_all_texts_are_undetermined(spark, tmp_path):
    schema = "doc_id long, text string, lang string"
    for name, rows in {"empty": [], "unknown": [(1, "some text", None), (2, None, "en"), (3, " ", "en")]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        got = jobs.document_languages(spark, f"{tmp_path}/{name}").collect()
        assert sorted((r.doc_id, r.lang_pred, r.score) for r in got) == [(i, "und", 0.0) for i, _, _ in rows]
