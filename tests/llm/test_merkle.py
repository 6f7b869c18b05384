"""The manifest against a plain version with small and large trees, on rows made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rowcraft.llm import jobs, merkle

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, received_n_chars long"


def _h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return _h("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(nodes):
    """(root, for each node the list of (sibling, whether it comes first) on its way up)."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, members in enumerate(below):
            if i ^ 1 < len(nodes):
                for m in members:
                    paths[m].append((nodes[i ^ 1], i % 2 == 1))
            else:
                for m in members:
                    paths[m].append(("", False))
        nodes = [_h("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
        below = [sum(below[i : i + 2], []) for i in range(0, len(below), 2)]
    return nodes[0], paths


def _plain_version(rows):
    langs = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {}
    for lang in langs:
        group = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, _leaf(*r[:5])))
        trees[lang] = (group, *_tree([_leaf(*r[:5]) for r in group]))
    root, upper = _tree([trees[lang][1] for lang in langs])
    out = []
    for lang, above in zip(langs, upper):
        group, subroot, paths = trees[lang]
        for r, path in zip(group, paths):
            proof = path + above
            node = _leaf(*r[:4], r[5])
            for other, first in proof:
                node = _h(other + node if first else node + other)
            out.append((r[0], _leaf(*r[:5]), subroot, root, _h("".join(o for o, _ in proof)), node, node == root))
    return out


def _row(i, lang, rng):
    n = rng.randint(0, 9)
    return (i, rng.choice(["é" * n, "a" * n, None, ""]), lang, rng.choice([None, "web"]), n, n + 1 if i % 7 == 0 else n)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 1, None: 1, "fr": 1}, {"en": 2_500, "fr": 7, None: 3, "zh": 1_024, "de": 1, "": 1_025}])
def test_manifest_equals_a_plain_version(spark, sizes):
    rng = random.Random(3)
    ids = iter(rng.sample(range(100_000), sum(sizes.values())))
    rows = [_row(next(ids), lang, rng) for lang, n in sizes.items() for _ in range(n)]
    got = jobs.verified_manifest(spark, spark.createDataFrame(rows, COLUMNS).withColumn("leaf", F.lit("clash")).repartition(3))
    assert sorted(map(tuple, got.collect())) == sorted(_plain_version(rows))


def test_repeated_and_null_ids_have_leaves_of_their_own(spark):
    rows = [(5, "a", "en", None, 1, 1)] * 3 + [(None, "b", "en", None, None, None), (None, None, None, None, None, None), (5, "c", "en", None, 1, 2)]
    got = jobs.verified_manifest(spark, spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _plain_version(rows)))


def test_no_entries_for_an_empty_table(spark):
    assert jobs.verified_manifest(spark, spark.createDataFrame([], COLUMNS)).count() == 0


def test_proofs_of_three_superblock_levels():
    nodes = [_h(str(i)) for i in range(1_027)]
    root, paths = _tree(nodes)
    above = merkle.levels(nodes[1_024:], 1_027)
    assert len(above) == merkle.LEVELS + 1 and len(above[-1]) == 1
    proof, sides = merkle.siblings(above, 2)
    assert merkle.folded(nodes[1_026], proof, sides) == above[-1][0]
    top = merkle.levels([merkle.levels(nodes[:1_024], 1_027)[-1][0], above[-1][0]], 2)
    assert top[-1] == [root]
    assert proof + merkle.siblings(top, 1)[0] == "".join(o for o, _ in paths[1_026])
