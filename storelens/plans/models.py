"""Learned models: member segments, churn risk, recommendations, demand and comment bands.

Features are built with DataFrame aggregations and windows over the sales
fact, so they are computed where the data lies; the estimators are Spark
ML's distributed ones (k-means, logistic regression, ALS), whose training
passes run as Spark jobs over the partitioned feature table, and a linear
model solved from sums that tasks add up. Every model scores its whole population and returns a
DataFrame; nothing but fitted coefficients reaches the driver.

Hold-out rows are chosen by a hash of the entity key, not by a random
number, so a recomputed partition after an executor loss makes the same
split. Hold-out rows are still scored; they are only kept out of training.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (HashingTF, IDF, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators.ranking import global_rank
from storelens.functions.columns import MONEY, col, week_start
from storelens.functions.text import words
from storelens.plans.facts import receipt_totals, sales_rows
from storelens.plans.members import applicable_changes, fold_changes
from storelens.plans.sales_reports import score_band
from storelens.session import checkpoint_dir
from storelens.sources.loaders import load_products_from
from storelens.sources.raw import Tables

SEED = 7
BANDS = ["detractor", "passive", "promoter"]
HELD_BACK = [10.0, 0.5, 0.02]


def in_holdout(key: str | Column, percent: int = 20) -> Column:
    """True for about ``percent`` % of keys, chosen by a hash of the key (reproducible)."""
    return F.pmod(F.xxhash64(col(key)), F.lit(100)) < percent


def data_end(rows: DataFrame, day: str = "sale_date") -> dt.date:
    """The day after the last day in ``rows`` (one aggregated value reaches the driver)."""
    last = rows.agg(F.max(day)).first()[0]
    return last + dt.timedelta(days=1)


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _log1p_pos(c: str | Column) -> Column:
    return F.log1p(F.greatest(col(c).cast("double"), F.lit(0.0)))


# ------------------------------------------------------------ segmentation
def member_behaviour(rows: DataFrame, categories: list[str], as_of: dt.date) -> DataFrame:
    """Per buying member: receipts, net EUR, recency, average basket and category spend shares.

    ``rows`` are sales rows (with ``category`` and ``eur_value``) before
    ``as_of``. Category shares are conditional sums in the same aggregation
    over a fixed category list, so the member table has one column per
    category and no second pass. Lines without a category count as "other".
    """
    cat = F.coalesce(F.col("category"), F.lit("other"))
    value = F.greatest(F.col("eur_value").cast("double"), F.lit(0.0))
    spend = [F.sum(F.when(cat == c, value).otherwise(0.0)).alias(f"_c{i}")
             for i, c in enumerate(categories)]
    per_line = rows.groupBy("member_id").agg(F.sum(value).alias("_pos"), *spend)
    per_receipt = receipt_totals(rows, "member_id", "sale_date").groupBy("member_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("eur_value").cast(MONEY).alias("net_eur"),
        F.max("sale_date").alias("last_sale_date"))
    out = per_receipt.join(per_line, "member_id")
    shares = [F.coalesce(F.try_divide(F.col(f"_c{i}"), F.col("_pos")), F.lit(0.0))
              .alias(f"share_{i}") for i in range(len(categories))]
    # Largest spend wins; equal spends go to the later category name.
    best = F.array_max(F.array(*[F.struct(F.col(f"_c{i}").alias("v"), F.lit(c).alias("c"))
                                 for i, c in enumerate(categories)]))
    top = F.when(F.col("_pos") > 0, best["c"])
    return out.select(
        "member_id", "receipts", "net_eur",
        F.datediff(F.lit(as_of), "last_sale_date").cast("int").alias("recency_days"),
        F.round(F.col("net_eur") / F.col("receipts"), 2).cast(MONEY).alias("avg_basket_eur"),
        top.alias("top_category"),
        *shares)


def segments_from(rows: DataFrame, categories: list[str], as_of: dt.date, k: int = 5) -> DataFrame:
    """k-means segments of buying members on standardised behaviour features."""
    beh = member_behaviour(rows, categories, as_of)
    feats = beh.select(
        "*", _log1p_pos("receipts").alias("f_receipts"), _log1p_pos("net_eur").alias("f_net"),
        _log1p_pos("recency_days").alias("f_recency"),
        _log1p_pos("avg_basket_eur").alias("f_basket"))
    inputs = ["f_receipts", "f_net", "f_recency", "f_basket"] + \
        [f"share_{i}" for i in range(len(categories))]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, maxIter=40, featuresCol="features", predictionCol="segment")])
    feats = feats.persist()
    try:
        model = pipeline.fit(feats)
        scored = model.transform(feats)
        return scored.select("member_id", F.col("segment").cast("int"), "receipts", "net_eur",
                             "recency_days", "avg_basket_eur", "top_category").checkpoint()
    finally:
        feats.unpersist()


def category_list(products: DataFrame) -> list[str]:
    """The product categories (one row per category reaches the driver), plus "other"."""
    cats = [r[0] for r in products.select("category").where(F.col("category").isNotNull())
            .distinct().orderBy("category").collect()]
    return cats + ["other"]


def customer_segments_kmeans(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Behavioural segments of buying members from spend, frequency, recency and category mix."""
    checkpoint_dir(spark)
    t = Tables(spark, root)
    rows = sales_rows(spark, root).filter(F.col("member_id").isNotNull())
    return segments_from(rows, category_list(t.products), data_end(rows), k)


# ---------------------------------------------------------- comment bands
def band_label(band: str | Column) -> Column:
    return F.array_position(F.array(*[F.lit(b) for b in BANDS]), col(band)).cast("double") - 1


def comment_tokens(w: str | Column) -> Column:
    """A comment's words (an array column) followed by its adjacent word pairs."""
    w = col(w)
    pairs = F.transform(F.sequence(F.lit(2), F.greatest(F.size(w), F.lit(2))),
                        lambda i: F.concat_ws(" ", F.element_at(w, i - 1), F.element_at(w, i)))
    return F.when(F.size(w) >= 2, F.concat(w, pairs)).otherwise(w)


def comment_classifier_from(feedback: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Train on scored answers outside the hold-out; predict the band of every commented answer.

    A tenth of the training answers chooses how strongly the word weights are held
    back. The strongest setting leaves little but the bands' shares: comments that say
    nothing about the score then get the most frequent band.
    """
    fb = feedback.filter(F.col("comment").isNotNull()) \
        .withColumn("_words", words("comment")).select(
        "response_id", "lang", "score", score_band().alias("score_band"),
        comment_tokens("_words").alias("tokens"),
        in_holdout("response_id", holdout_percent).alias("in_holdout"))
    fb = fb.withColumn("label", band_label("score_band")).persist()
    try:
        train = fb.filter(F.col("score_band").isNotNull() & ~F.col("in_holdout"))
        chooses = F.pmod(F.xxhash64("response_id", F.lit(SEED)), F.lit(10)) == 0

        def fitted(rows: DataFrame, held_back: float):
            return Pipeline(stages=[
                HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18),
                IDF(inputCol="tf", outputCol="features", minDocFreq=1),
                LogisticRegression(family="multinomial", regParam=held_back, elasticNetParam=0.0,
                                   maxIter=100, featuresCol="features", labelCol="label")]).fit(rows)

        loss = MulticlassClassificationEvaluator(metricName="logLoss", labelCol="label")
        choosing, rest = train.filter(chooses), train.filter(~chooses)
        held_back = HELD_BACK[0]
        if not choosing.isEmpty() and not rest.isEmpty():
            held_back = min(HELD_BACK, key=lambda x: loss.evaluate(fitted(rest, x).transform(choosing)))
        model = fitted(train, held_back)
        p = vector_to_array("probability")
        scored = model.transform(fb.drop("label"))
        return scored.select(
            "response_id", "lang", "score", "score_band",
            F.element_at(F.array(*[F.lit(b) for b in BANDS]),
                         F.col("prediction").cast("int") + 1).alias("predicted_band"),
            *[p[i].alias(f"p_{b}") for i, b in enumerate(BANDS)],
            "in_holdout").checkpoint()
    finally:
        fb.unpersist()


def comment_score_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Promoter, passive or detractor band predicted from each survey comment."""
    checkpoint_dir(spark)
    return comment_classifier_from(Tables(spark, root).feedback)


def holdout_accuracy(predictions: DataFrame, truth: str, predicted: str) -> tuple[float, float]:
    """(model accuracy, majority-class accuracy) on hold-out rows with a known label."""
    h = predictions.filter(F.col("in_holdout") & F.col(truth).isNotNull())
    counts = h.groupBy(truth).count()
    total = h.count()
    hits = h.filter(F.col(truth) == F.col(predicted)).count()
    top = counts.agg(F.max("count")).first()[0] or 0
    return (hits / total if total else math.nan, top / total if total else math.nan)


# ------------------------------------------------------------------ churn
def churn_features(members: DataFrame, updates: DataFrame, per_receipt: DataFrame,
                   at: dt.date) -> DataFrame:
    """Member state and purchase history as known at the start of day ``at``.

    Members who joined later or asked to be erased before ``at`` are left out.
    """
    at_ts = F.lit(f"{at} 00:00:00").cast("timestamp_ntz")
    joined = members.filter(F.col("joined_at") < at_ts)
    changes = applicable_changes(updates.filter(F.col("changed_at") < at_ts), joined)
    state = fold_changes(joined, changes).filter(~F.col("erased"))
    hist = per_receipt.filter(F.col("sale_date") < F.lit(at))
    days_ago = F.datediff(F.lit(at), "sale_date")
    agg = hist.groupBy("member_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("receipts_all"),
        F.count_if(days_ago <= 90).alias("receipts_90d"),
        F.count_if(days_ago <= 365).alias("receipts_365d"),
        F.coalesce(F.sum(F.when(days_ago <= 365, F.col("eur_value"))), F.lit(0))
        .cast(MONEY).alias("net_eur_365d"))
    m = state.select("member_id", "tier", "marketing_opt_in", "joined_at").join(
        agg, "member_id", "left")
    tenure = F.datediff(F.lit(at), F.to_date("joined_at"))
    return m.select(
        "member_id", F.coalesce(F.col("tier"), F.lit("unknown")).alias("tier"),
        F.coalesce(F.col("marketing_opt_in").cast("double"), F.lit(0.5)).alias("opt_in"),
        tenure.cast("int").alias("tenure_days"),
        F.coalesce(F.datediff(F.lit(at), "last_sale_date"), tenure).cast("int")
        .alias("recency_days"),
        F.col("last_sale_date").isNotNull().cast("double").alias("has_bought"),
        F.coalesce("receipts_all", F.lit(0)).cast("long").alias("receipts_all"),
        F.coalesce("receipts_90d", F.lit(0)).cast("long").alias("receipts_90d"),
        F.coalesce("receipts_365d", F.lit(0)).cast("long").alias("receipts_365d"),
        F.coalesce("net_eur_365d", F.lit(0)).cast(MONEY).alias("net_eur_365d"))


def _churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="tier", outputCol="tier_ix", handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCol="tier_ix", outputCol="tier_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=["tier_vec", "opt_in", "has_bought", "l_tenure_days",
                                   "l_recency_days", "l_receipts_all", "l_receipts_90d",
                                   "l_receipts_365d", "l_net_eur_365d"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(regParam=0.001, maxIter=100, featuresCol="features",
                           labelCol="churned")])


def _with_logs(df: DataFrame) -> DataFrame:
    return df.select("*", *[_log1p_pos(c).alias(f"l_{c}") for c in
                            ["tenure_days", "recency_days", "receipts_all", "receipts_90d",
                             "receipts_365d", "net_eur_365d"]])


def churn_model_from(members: DataFrame, updates: DataFrame, rows: DataFrame, as_of: dt.date,
                     horizon_days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Fit on the window that ends at ``as_of`` and score every member as of ``as_of``.

    Training examples are the members as known ``horizon_days`` before
    ``as_of``, labelled 1 when they made no purchase in the following
    ``horizon_days``; the fitted model is then applied to today's features.
    Returns ``(scores, labelled)``: the scores and the labelled training
    window with its predictions (for hold-out evaluation).
    """
    per_receipt = receipt_totals(rows, "member_id", "sale_date").persist()
    cutoff = as_of - dt.timedelta(days=horizon_days)
    try:
        past = _with_logs(churn_features(members, updates, per_receipt, cutoff))
        later = per_receipt.filter((F.col("sale_date") >= F.lit(cutoff))
                                   & (F.col("sale_date") < F.lit(as_of))) \
            .select("member_id").distinct().withColumn("_bought", F.lit(True))
        labelled = past.join(later, "member_id", "left").withColumn(
            "churned", F.col("_bought").isNull().cast("double")).drop("_bought") \
            .withColumn("in_holdout", in_holdout("member_id")).persist()
        model = _churn_pipeline().fit(labelled.filter(~F.col("in_holdout")))
        p = vector_to_array("probability")
        checked = model.transform(labelled).select(
            "member_id", "churned", "in_holdout", p[1].alias("churn_probability")).checkpoint()
        now = _with_logs(churn_features(members, updates, per_receipt, as_of))
        scores = model.transform(now).select(
            "member_id", F.lit(as_of).alias("as_of"), "tier", "tenure_days", "recency_days",
            "receipts_90d", "receipts_365d", "net_eur_365d",
            p[1].alias("churn_probability")).checkpoint()
        labelled.unpersist()
        return scores, checked
    finally:
        per_receipt.unpersist()


def member_churn_model(spark: SparkSession, root: str, horizon_days: int = 90) -> DataFrame:
    """Probability that each member makes no purchase in the next 90 days."""
    checkpoint_dir(spark)
    t = Tables(spark, root)
    rows = sales_rows(spark, root, products=False).filter(F.col("member_id").isNotNull())
    scores, _ = churn_model_from(t.members, t.member_updates, rows, data_end(rows),
                                 horizon_days)
    return scores


def auc(df: DataFrame, label: str, score: str) -> float:
    """Area under the ROC curve of ``score`` for a 0/1 ``label`` (distributed evaluation)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                       metricName="areaUnderROC")
    return ev.evaluate(df.select(F.col(label).cast("double").alias(label),
                                 F.col(score).cast("double").alias(score)))


# -------------------------------------------------------- recommendations
def purchase_strength(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Receipts per member and canonical product (duplicate registrations merged)."""
    canon = load_products_from(products).select(
        "product_id", "canonical_product_id")
    bought = rows.filter(F.col("member_id").isNotNull() & F.col("product_id").isNotNull()
                         & ~F.col("is_return"))
    return bought.join(canon, "product_id").groupBy(
        "member_id", F.col("canonical_product_id").alias("product_id")).agg(
        F.count_distinct("receipt_id").alias("receipts"))


def _factors(batch: pa.RecordBatch) -> np.ndarray:
    """One row of factors per member or product of a fitted ALS model."""
    return batch["features"].flatten().to_numpy().reshape(len(batch), -1)


def contenders(factors: DataFrame, n: int, strong: int = 2000) -> DataFrame:
    """Products that can be among the best ``n`` of some member, by their factors.

    Factors are never negative. So a product can be left out if ``n`` others reach it in every
    factor: they score at least as high for every member. Each product is compared with the
    ``strong`` products of the largest factors; more of them leave fewer contenders.
    """
    total = F.aggregate("features", F.lit(0.0), lambda x, y: x + y)
    first = factors.orderBy(total.desc(), "id").limit(strong).toArrow().combine_chunks().to_batches()
    ids, best = (first[0]["id"].to_numpy(), _factors(first[0])) if first else ([], np.empty((0, 0)))
    sums = best.sum(1, dtype=float)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 500):
            own, id_ = _factors(part), part["id"].to_numpy()[:, None]
            own_sum = own.sum(1, dtype=float)[:, None]
            # Of equal products, the one with the smaller id goes first.
            ahead = (sums > own_sum) | ((sums == own_sum) & (ids < id_))
            for f in range(own.shape[1]):
                ahead &= best[:, f] >= own[:, f, None]
            yield part.filter(pa.array(ahead.sum(1) < n))

    return factors.mapInArrow(keep, factors.schema)


def best_products(members: DataFrame, products: DataFrame, n: int) -> DataFrame:
    """The ``n`` products with the largest product of factors for each member, best first."""
    found = contenders(products, n).orderBy("id").toArrow().combine_chunks().to_batches()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, table = found[0]["id"].to_numpy(), _factors(found[0]).T
        k = min(n, len(items))
        for part in _slices(batches, 500):
            scores = _factors(part) @ table
            top = np.sort(np.argpartition(-scores, k - 1, axis=1)[:, :k], axis=1)
            rating = np.take_along_axis(scores, top, 1)
            order = np.argsort(-rating, axis=1, kind="stable")
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part["id"].to_numpy(), k)),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(part))),
                 pa.array(items[np.take_along_axis(top, order, 1)].ravel()),
                 pa.array(np.take_along_axis(rating, order, 1).ravel().astype(float))],
                ["user", "rank", "item", "score"])

    return members.mapInArrow(score, "user int, rank int, item int, score double")


def recommendations_from(strength: DataFrame, n: int = 10, rank: int = 16,
                         iterations: int = 10) -> DataFrame:
    """Top ``n`` products per member by implicit-feedback ALS, with a bought-before flag.

    ALS factorises the member x product matrix of purchase counts. Members are scored only
    against products that can be among someone's best, which finds the same ones as scoring
    all. ALS takes 32-bit ids, so members and products are numbered for it.
    """
    def numbered(key: str, name: str) -> DataFrame:
        return global_rank(strength.select(key).distinct(), [F.col(key).asc()]) \
            .select(key, F.col("_rank").cast("int").alias(name)).checkpoint()

    strength = strength.persist()
    try:
        users, items = numbered("member_id", "user"), numbered("product_id", "item")
        data = strength.join(users, "member_id").join(items, "product_id") \
            .select("user", "item", F.col("receipts").cast("float").alias("strength"))
        als = ALS(userCol="user", itemCol="item", ratingCol="strength", implicitPrefs=True,
                  rank=rank, maxIter=iterations, regParam=0.05, alpha=10.0, seed=SEED,
                  nonnegative=True, coldStartStrategy="drop", checkpointInterval=5)
        model = als.fit(data)
        recs = best_products(model.userFactors, model.itemFactors, n) \
            .join(users, "user").join(items, "item")
        seen = strength.select("member_id", "product_id", F.lit(True).alias("_seen"))
        out = recs.join(seen, ["member_id", "product_id"], "left").select(
            "member_id", "rank", "product_id", "score",
            F.coalesce("_seen", F.lit(False)).alias("bought_before"))
        return out.checkpoint()
    finally:
        strength.unpersist()


def product_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Ten recommended products per buying member from collaborative filtering."""
    checkpoint_dir(spark)
    t = Tables(spark, root)
    rows = sales_rows(spark, root, products=False, eur=False)
    return recommendations_from(purchase_strength(rows, t.products), n)


# ---------------------------------------------------------------- demand
HORIZONS = 4
LAGS = [0, 1, 2, 4]
MEANS = [4, 13]
WEEKLY = len(LAGS) + len(MEANS) + 2  # with the promotion share and the weeks since the first sale
HELD_BACK_UNITS = 1e-4


def weekly_units(rows: DataFrame) -> DataFrame:
    """Units, units on promotion and last sale day per store, product and week with a sale."""
    units = F.col("quantity").cast("double")
    return rows.groupBy("store_id", "product_id", week_start("sale_date").alias("week")).agg(
        F.sum(units).alias("units"),
        F.sum(F.when(F.col("promo_code").isNotNull(), units).otherwise(0.0)).alias("promo_units"),
        F.max("sale_date").alias("sale_date"))


def selling_histories(weekly: DataFrame, stores: DataFrame, products: DataFrame,
                      last_week: dt.date) -> DataFrame:
    """One row per store and product: its weeks with a sale up to ``last_week``, as ``sales``.

    Weeks are counted back from ``last_week``. Weeks without a sale take no room here.
    """
    ago = (F.datediff(F.lit(last_week), "week") / 7).cast("int")
    share = F.coalesce(F.try_divide("promo_units", "units"), F.lit(0.0))
    pairs = weekly.filter(F.col("product_id").isNotNull() & (F.col("week") <= F.lit(last_week))) \
        .groupBy("store_id", "product_id").agg(F.collect_list(F.struct(
            ago.alias("ago"), "units", share.alias("promo_share"))).alias("sales"))
    return pairs.join(products.select("product_id", "category"), "product_id", "left") \
        .join(stores.select("store_id", "format"), "store_id", "left").select(
        "store_id", "product_id", F.coalesce("category", F.lit("other")).alias("category"),
        F.coalesce("format", F.lit("unknown")).alias("format"), "sales")


def _season(week: dt.date, horizon: int) -> list[float]:
    """Features of the week that lies ``horizon`` weeks after ``week``, and the horizon itself."""
    target = week + dt.timedelta(weeks=horizon)
    angle = 2 * math.pi * target.isocalendar().week / 52.18
    return [math.sin(angle), math.cos(angle), float(target.month == 12), float(horizon)]


class Histories:
    """Selling histories of some pairs as a matrix with a column per week, the latest last."""

    def __init__(self, batch: pa.RecordBatch, levels: dict[str, list[str]]):
        sales = batch["sales"]
        pair = np.repeat(np.arange(len(batch)), pc.list_value_length(sales).to_numpy())
        ago, units, share = (x.to_numpy(zero_copy_only=False) for x in sales.flatten().flatten())
        self.weeks = ago.max(initial=0) + 1
        self.age = np.zeros(len(batch), np.int64)
        np.maximum.at(self.age, pair, ago + 1)
        # Empty weeks in front, so that the first weeks can look back too.
        self.units = np.zeros((max(MEANS) + self.weeks, len(batch)))
        self.share = np.zeros_like(self.units)
        self.units[-1 - ago, pair], self.share[-1 - ago, pair] = units, share
        self.levels = np.column_stack([
            pc.equal(batch[name], level).to_numpy(zero_copy_only=False)
            for name, found in levels.items() for level in found]).astype(float)

    def features(self, ago: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs on sale ``ago`` weeks before the last, and a 1, their weekly features and levels."""
        on = np.flatnonzero(self.age > ago)
        at, active = len(self.units) - 1 - ago, self.age[on] - ago
        return on, np.column_stack([
            np.ones(len(on)), *[self.units[at - k, on] for k in LAGS],
            *[self.units[at - k + 1:at + 1, on].sum(0) / np.minimum(active, k) for k in MEANS],
            self.share[at, on], active, self.levels[on]])

    def products(self, last_week: dt.date) -> np.ndarray:
        """Sums of the products of all features and the target, over pairs, weeks and horizons.

        Horizons differ only in season and target, so each week's products are summed once
        and then spread over its horizons.
        """
        total = 0.0
        for ago in range(1, self.weeks):
            on, x = self.features(ago)
            ahead = range(1, min(ago, HORIZONS) + 1)
            x = np.column_stack([x, *[self.units[len(self.units) - 1 - ago + h, on] for h in ahead]])
            sums, n = x.T @ x, x.shape[1] - len(ahead)
            for h in ahead:
                season = _season(last_week - dt.timedelta(weeks=ago), h)
                spread = np.zeros((n + len(season) + 1, x.shape[1]))
                spread[:n, :n] = np.eye(n)
                spread[n:-1, 0] = season
                spread[-1, n + h - 1] = 1
                total = total + spread @ sums @ spread.T
        return total


def linear_weights(products: np.ndarray, held_back: float = HELD_BACK_UNITS) -> np.ndarray:
    """Least-squares weights from the summed products of a 1, the features and the target.

    Features and target are standardised first; ``held_back`` keeps the weights of features that
    always occur together small. The first weight is the level.
    """
    n = products[0, 0]
    mean = products[0, 1:] / n
    spread = products[1:, 1:] / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread), 0))
    scale[scale <= 1e-9 * np.abs(mean)] = 0
    used = np.flatnonzero(scale[:-1])
    weights = np.zeros(len(mean))
    if scale[-1] > 0:
        alike = spread / np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
        weights[1 + used] = np.linalg.solve(
            alike[np.ix_(used, used)] + held_back / scale[-1] * np.eye(len(used)),
            alike[used, -1]) * scale[-1] / scale[used]
    weights[0] = mean[-1] - weights[1:] @ mean[:-1]
    return weights


def demand_forecast_from(weekly: DataFrame, stores: DataFrame, products: DataFrame,
                         last_week: dt.date) -> DataFrame:
    """Learned forecast of units 1 to 4 weeks after ``last_week`` per store and product.

    Trains on every week since a pair's first sale whose target lies within the history, weeks
    without a sale included, and predicts from each pair's features at ``last_week``. The model is
    linear in the lags, moving means, promotion share, season and horizon, with a level per
    category and store format; predictions below zero are cut to zero. Its normal equations need
    only sums over the weeks. Tasks add those up from the histories, so no table of weeks is built.
    """
    histories = selling_histories(weekly, stores, products, last_week).persist()
    try:
        levels = {c: sorted(r[0] for r in histories.select(c).distinct().collect())
                  for c in ("category", "format")}

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(Histories(part, levels).products(last_week) for part in _slices(batches))
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "total"])

        sums = histories.mapInArrow(add, "place int, total double").groupBy("place") \
            .agg(F.sum("total").alias("total")).orderBy("place").toPandas()["total"].to_numpy()
        side = math.isqrt(len(sums))
        weights = linear_weights(sums.reshape(side, side)) if side else None

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in _slices(batches):
                _, x = Histories(part, levels).features(0)
                for h in range(1, HORIZONS + 1):
                    units = np.zeros(len(part)) if weights is None else \
                        x @ weights[:x.shape[1]] + np.dot(_season(last_week, h), weights[x.shape[1]:])
                    yield pa.RecordBatch.from_arrays(
                        [part["store_id"], part["product_id"],
                         pa.array([last_week + dt.timedelta(weeks=h)] * len(part), pa.date32()),
                         pa.array(np.full(len(part), h, np.int32)), pa.array(np.maximum(units, 0)),
                         pa.array(x[:, 1 + len(LAGS)])],
                        ["store_id", "product_id", "week_start", "horizon", "forecast_units",
                         "recent_mean_units"])

        return histories.mapInArrow(
            predict, "store_id int, product_id long, week_start date, horizon int, "
                     "forecast_units double, recent_mean_units double").checkpoint()
    finally:
        histories.unpersist()


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Learned forecast of units per store and product for each of the next four weeks."""
    checkpoint_dir(spark)
    t = Tables(spark, root)
    weekly = weekly_units(sales_rows(spark, root, products=False, eur=False)).persist()
    try:
        end = data_end(weekly)
        # Monday of the last week that ended before the data's end.
        last_full = end - dt.timedelta(days=end.weekday() + 7)
        return demand_forecast_from(weekly, t.stores, t.products, last_full)
    finally:
        weekly.unpersist()
