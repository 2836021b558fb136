"""Market-basket analysis and survey text counts.

Frequent itemsets come from Spark ML's parallel FP-growth: transactions are
split into conditional pattern bases per frequent item and mined in
parallel, so no basket is ever expanded into all of its item pairs.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import ratio
from storelens.functions.text import words
from storelens.operators.aggregates import top_n
from storelens.plans.facts import sales_rows
from storelens.session import checkpoint_dir
from storelens.sources.raw import Tables


def _baskets(rows: DataFrame, item: str) -> DataFrame:
    """One row per receipt with the set of its items on non-return lines (non-empty only)."""
    return rows.filter(~F.col("is_return") & F.col(item).isNotNull()) \
        .groupBy("receipt_id").agg(F.array_sort(F.collect_set(item)).alias("items"))


def frequent_itemsets(baskets: DataFrame, min_count: int, n: int) -> DataFrame:
    """Itemsets contained in at least ``min_count`` of ``n`` baskets: (items, freq)."""
    # FP-growth takes the threshold as a fraction and rounds it up again; a
    # half-count margin keeps floating error from moving it off min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n,
                     numPartitions=baskets.rdd.getNumPartitions()).fit(baskets)
    return model.freqItemsets.filter(F.col("freq") >= min_count)


def product_pair_affinity(spark: SparkSession, root: str, min_together: int = 5,
                          min_share: float = 0.0005) -> DataFrame:
    """Support, confidence and lift of products bought together on completed receipts."""
    rows = sales_rows(spark, root, products=False, eur=False)
    checkpoint_dir(spark)
    baskets = _baskets(rows, "product_id").cache()
    try:
        n = baskets.count()
        if n == 0:
            return spark.createDataFrame([], "product_a bigint, product_b bigint, together bigint,"
                                             " support double, confidence_ab double,"
                                             " confidence_ba double, lift double")
        threshold = max(min_together, math.ceil(min_share * n - 1e-9))
        sets = frequent_itemsets(baskets, threshold, n)
        # Single products below the pair threshold cannot be in a reported
        # pair, so their counts come straight from the baskets.
        singles = baskets.select(F.explode("items").alias("p")).groupBy("p") \
            .agg(F.count(F.lit(1)).alias("cnt"))
        # FP-growth lists an itemset's items by frequency; sort so that a < b.
        pairs = sets.filter(F.size("items") == 2) \
            .withColumn("items", F.array_sort("items")).select(
                F.col("items")[0].alias("product_a"), F.col("items")[1].alias("product_b"),
                F.col("freq").alias("together"))
        a = singles.select(F.col("p").alias("product_a"), F.col("cnt").alias("_na"))
        b = singles.select(F.col("p").alias("product_b"), F.col("cnt").alias("_nb"))
        j = pairs.join(a, "product_a").join(b, "product_b")
        out = j.select(
            "product_a", "product_b", F.col("together").cast("bigint"),
            (F.col("together") / F.lit(float(n))).alias("support"),
            ratio("together", "_na").alias("confidence_ab"),
            ratio("together", "_nb").alias("confidence_ba"),
            (F.col("together") * F.lit(float(n)) / (F.col("_na") * F.col("_nb"))).alias("lift"))
        # Materialise to the shared checkpoint folder so the cached baskets can go.
        return out.checkpoint()
    finally:
        baskets.unpersist()


def category_frequent_itemsets(spark: SparkSession, root: str, min_support: float = 0.01) -> DataFrame:
    """All sets of categories bought together in at least 1% of baskets."""
    rows = sales_rows(spark, root, eur=False)
    checkpoint_dir(spark)
    baskets = _baskets(rows, "category").cache()
    try:
        n = baskets.count()
        if n == 0:
            return spark.createDataFrame([], "itemset array<string>, size int, baskets bigint,"
                                             " support double")
        min_count = max(1, math.ceil(min_support * n - 1e-9))
        sets = frequent_itemsets(baskets, min_count, n)
        out = sets.select(F.array_sort("items").alias("itemset"),
                          F.size("items").cast("int").alias("size"),
                          F.col("freq").cast("bigint").alias("baskets"),
                          (F.col("freq") / F.lit(float(n))).alias("support"))
        return out.checkpoint()
    finally:
        baskets.unpersist()


def comment_word_counts(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """Most frequent words of survey comments per language (NFKC, case-folded)."""
    fb = Tables(spark, root).feedback.filter(F.col("comment").isNotNull())
    w = fb.select(F.coalesce(F.col("lang"), F.lit("unknown")).alias("lang"), "response_id",
                  F.explode(words("comment")).alias("word"))
    per = w.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("occurrences"),
                                        F.count_distinct("response_id").alias("responses"))
    return top_n(per, ["lang"], [F.col("occurrences").desc(), F.col("word").asc()], n) \
        .select("lang", "rank", "word", "occurrences", "responses")
