"""Products that customers buy along with others."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = "bought array<long>, also long, n_customers long, confidence double, lift double"


def association_rules(purchases: DataFrame, min_support: float = 0.1, min_confidence: float = 0.5) -> DataFrame:
    """[bought, also, n_customers, confidence, lift]: who bought all of ``bought`` often bought ``also`` too.

    A purchase counts if its amount is above 0.  Only products that enough customers
    bought can be part of a rule, so baskets are cut down to those before sets are
    searched for; there are at most as many as a mean basket has products, divided
    by ``min_support``.
    """
    spark = purchases.sparkSession
    bought = purchases.where(F.col("amount") > 0).select("customer_id", "item_id").distinct()
    customers = bought.select("customer_id").distinct().count()
    least = math.ceil(Fraction(str(min_support)) * customers)
    often = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= max(least, 1))
    baskets = bought.join(often, "item_id", "left_semi").groupBy("customer_id").agg(F.collect_set("item_id").alias("items"))
    baskets = baskets.select("items").persist()
    try:
        n = baskets.count()
        if not n:
            return spark.createDataFrame([], RULES)
        # Half a customer less than the least number, so that rounding cannot lose a set.
        model = FPGrowth(itemsCol="items", minSupport=(max(least, 1) - 0.5) / n, minConfidence=1.0).fit(baskets)
        sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n")).persist()
        sets.count()
    finally:
        baskets.unpersist()
    known = lambda name: sets.select(F.col("items").alias(name), F.col("n").alias(f"_n_{name}"))
    rules = sets.where(F.size("items") > 1).select("items", "n", F.explode("items").alias("also"))
    rules = rules.withColumn("bought", F.array_remove("items", F.col("also"))).withColumn("one", F.array("also"))
    rules = rules.join(known("bought"), "bought").join(known("one"), "one")
    share = Fraction(str(min_confidence))
    rules = rules.where(F.col("n") * share.denominator >= F.col("_n_bought") * share.numerator)
    confidence = F.col("n") / F.col("_n_bought")
    lift = confidence / (F.col("_n_one") / F.lit(customers))
    return rules.select("bought", "also", F.col("n").alias("n_customers"), confidence.alias("confidence"), lift.alias("lift"))
