"""MinHash locality-sensitive hashing of movies by their sets of raters.

Each movie gets a signature of ``bands * rows`` minimum hashes of its raters'
ids, computed as that many ``min(xxhash64(user_id, seed))`` aggregates in one
grouped pass (a repeated rating changes no minimum, so no deduplication is
needed).  The signature is cut into bands; movies whose band values agree
fall into the same bucket and become candidate pairs.  A pair of Jaccard
similarity J shares a bucket with probability 1 - (1 - J^rows)^bands, so
similar pairs are found without scoring all pairs.  Each candidate's Jaccard
is estimated as the fraction of equal signature positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(ratings: DataFrame, num_hashes: int) -> DataFrame:
    """[item_id, sig array<bigint>]: minimum hash of the raters' ids under each seed."""
    mins = [F.min(F.xxhash64(F.col("user_id"), F.lit(j))).alias(f"_h{j}") for j in range(num_hashes)]
    per_item = ratings.select("item_id", "user_id").groupBy("item_id").agg(*mins)
    return per_item.select("item_id", F.array(*[F.col(f"_h{j}") for j in range(num_hashes)]).alias("sig"))


def band_buckets(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """[item_id, band, bucket, sig]: one row per movie and band, carrying the full signature."""
    keys = F.array(
        *[
            F.struct(F.lit(b).alias("band"), F.xxhash64(*[F.col("sig")[b * rows + i] for i in range(rows)]).alias("bucket"))
            for b in range(bands)
        ]
    )
    return signatures.select("item_id", "sig", F.inline(keys))


def _band_equal(a, b, band: int, rows: int):
    return F.lit(True) if rows == 0 else _all([a[band * rows + i] == b[band * rows + i] for i in range(rows)])


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def similar_rater_sets(ratings: DataFrame, bands: int = 48, rows: int = 2, min_similarity: float = 0.3) -> DataFrame:
    """[item_a, item_b, jaccard_est, bands_shared] for candidate pairs with estimated Jaccard of
    their rater sets at least ``min_similarity``.

    Movies meet in the join on (band, bucket).  Each joined row carries both
    signatures, so the estimate is computed and filtered in the join's own
    stage, and a pair is kept only in the first band where the two share a
    bucket; the result needs no further shuffle or deduplication, and only
    answer pairs leave the stage.  A crowded bucket is a skewed join
    partition, which adaptive execution splits.
    """
    n = bands * rows
    buckets = band_buckets(minhash_signatures(ratings, n), bands, rows)
    a = buckets.select(F.col("item_id").alias("item_a"), "band", "bucket", F.col("sig").alias("_sa"))
    b = buckets.select(F.col("item_id").alias("item_b"), "band", "bucket", F.col("sig").alias("_sb"))
    sa, sb = F.col("_sa"), F.col("_sb")
    equal = F.size(F.filter(F.zip_with(sa, sb, lambda x, y: x == y), lambda e: e))
    shared = F.aggregate(
        F.array(*[_band_equal(sa, sb, j, rows).cast("int") for j in range(bands)]), F.lit(0), lambda acc, v: acc + v
    )
    first_shared = F.array_position(F.array(*[_band_equal(sa, sb, j, rows) for j in range(bands)]), True) - 1
    joined = a.join(b, ["band", "bucket"]).where(F.col("item_a") < F.col("item_b"))
    scored = joined.select(
        "item_a", "item_b", "band",
        (equal.cast("double") / F.lit(n)).alias("jaccard_est"),
        shared.cast("long").alias("bands_shared"),
        first_shared.alias("_first"),
    )
    kept = scored.where((F.col("band") == F.col("_first")) & (F.col("jaccard_est") >= min_similarity))
    return kept.select("item_a", "item_b", "jaccard_est", "bands_shared")
