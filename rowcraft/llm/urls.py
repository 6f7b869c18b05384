"""URL filters: rule lists held in Bloom filter cascades.

A cascade answers exactly, for every key of a known universe, whether the key is
listed.  Its first filter holds the listed keys.  The universe's other keys that
this filter takes for listed go into a second filter, the listed keys that the
second one takes for those go into a third, and so on until nothing is mistaken.
The universe is all keys that the corpus's urls could match: each ending of the
host at a dot, with each beginning of the path that is as long as a rule's path.

The first filter's error rate is set to the number of listed keys over the size
of the universe.  All filters together then take some 1.5 * log2(universe /
listed) + 6 bits for each listed key, however large the corpus is.  They are
constants of the query, so urls are judged without a join or shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcraft.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A longer list should be split by host and filtered part by part.
MOST_BITS = 1 << 30


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys (host ending + path beginning) by which a rule with a path of one of these lengths could fit."""
    ends = F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))), lambda i: F.call_function("substring_index", host, F.lit("."), -i))
    starts = F.transform(F.filter(F.lit(lengths), lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.array_distinct(F.flatten(F.transform(ends, lambda e: F.transform(starts, lambda s: F.concat(e, s)))))


@dataclass(frozen=True)
class Filter:
    """A Bloom filter: its bits in 64-bit words, and how many bits each key sets."""

    words: list[int]
    hashes: int

    @staticmethod
    def bits_of(key: Column, level: int, hashes: int, n_bits: int) -> list[Column]:
        a, b = F.xxhash64(key, F.lit(2 * level)), F.xxhash64(key, F.lit(2 * level + 1))
        # Halves of the hashes, so that their sums never overflow.
        a, b = F.shiftrightunsigned(a, 2), F.shiftrightunsigned(b, 8)
        return [F.pmod(a + b * i, F.lit(n_bits)) for i in range(hashes)]

    @classmethod
    def build(cls, keys: DataFrame, n_keys: int, level: int, error: float) -> Filter:
        """``keys`` has one column ``key``; bits are merged by ``bit_or`` before they reach the driver."""
        hashes = max(1, round(-math.log2(error)))
        n_words = -(-max(64, math.ceil(n_keys * hashes / math.log(2))) // 64)
        if n_words * 64 > MOST_BITS:
            raise ValueError(f"a filter for {n_keys} keys would take over {MOST_BITS} bits")
        bits = keys.select(F.explode(F.array(*cls.bits_of(F.col("key"), level, hashes, n_words * 64))).alias("bit"))
        word = F.expr("shiftleft(1L, cast(bit % 64 as int))")
        merged = bits.groupBy(F.floor(F.col("bit") / 64).alias("at")).agg(F.bit_or(word).alias("word"))
        words = [0] * n_words
        for r in merged.collect():
            words[r["at"]] = r["word"]
        return cls(words, hashes)

    def may_hold(self, key: Column, level: int) -> Column:
        # One text constant that the optimiser turns into an array once.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        found = F.lit(True)
        for bit in self.bits_of(key, level, self.hashes, 64 * len(self.words)):
            found = found & (F.getbit(F.get(words, F.floor(bit / 64).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1)
        return found


@dataclass(frozen=True)
class Cascade:
    filters: list[Filter]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, n_universe: int) -> Cascade:
        """``listed`` and ``universe`` have one column ``key``; the universe may repeat keys and hold listed ones."""
        members = listed.distinct()
        count, filters = members.count(), []
        error = min(0.5, max(count, 1) / max(n_universe, 1))
        others = universe
        while count:
            level = len(filters)
            filters.append(Filter.build(members, count, level, error))
            mistaken = others.where(filters[-1].may_hold(F.col("key"), level))
            if not level:
                mistaken = mistaken.distinct().join(members, "key", "left_anti")
            # Each set is a small multiple of the list at most; checkpoints keep the plans short.
            mistaken = mistaken.checkpoint()
            members, others, count, error = mistaken, members, mistaken.count(), 0.5
        return cls(filters)

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the level of the first filter that does not know it decides."""
        answer = F.lit(len(self.filters) % 2 == 1)
        for level in reversed(range(len(self.filters))):
            answer = F.when(self.filters[level].may_hold(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judged(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has [host, path, verdict] with the verdicts ``allow`` and
    ``block``.  A rule fits urls of its host and all subdomains whose path begins
    with the rule's; the longest rule (host and path together) wins, and of two
    equally long ones a blocking rule.  ``rule`` is that rule's host and path; it
    is null where none fits, and such urls are allowed, as no list names them.
    A null url, or one without ``://``, has an empty host and path.  Columns of
    ``pages`` that carry the new names are replaced.
    """
    checkpoint_root(pages.sparkSession)
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict")
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()] or [0]
    split = pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    keys = url_keys(F.col("host"), F.col("path"), sorted(lengths))
    universe = split.select(F.explode(keys).alias("key"))
    n_universe = universe.agg(F.approx_count_distinct("key")).first()[0]
    block, allow = (
        Cascade.build(listed.where(F.col("verdict") == v).select("key"), universe, n_universe) for v in ("block", "allow")
    )
    known = F.transform(
        keys, lambda k: F.struct(F.length(k).alias("n"), block.holds(k).alias("blocks"), allow.holds(k).alias("allows"), k.alias("key"))
    )
    best = F.array_max(F.filter(known, lambda r: r["blocks"] | r["allows"]))
    found = split.withColumn("_best", best)
    verdict = F.when(F.col("_best.blocks"), "block").otherwise("allow")
    return found.withColumn("rule", F.col("_best.key")).withColumn("verdict", verdict).drop("_best")
