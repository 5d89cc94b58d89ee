"""Predicting missing catalogue ratings.

The model is a gradient-boosted regression tree ensemble (Spark ML) on: log
list price, log rating count, and smoothed mean ratings of the listing's
category and brand and of the product's other listings. The last says the most;
price, category and brand alone hardly tell ratings apart.

The means are grouped aggregates. For a training row they leave out the fifth
of the listings (fold) that the row belongs to, else the model would learn to
trust means that contain the answer. It fits the absolute error, as the median
does. The assembled training rows are checkpointed, so the boosting iterations
read them instead of re-running the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.stats import present
from shopframe.functions.text import strip_edges

#: Columns whose mean rating is a feature, with the number of listings at which it counts half.
MEANS = {"_category": 20.0, "_brand": 20.0, "_product": 1.0}
FEATURES = ["_log_price", "_log_count", *[f"{key}_mean" for key in MEANS]]
FOLDS = 5


def _keys(listings: DataFrame) -> DataFrame:
    return listings.withColumn("_category", F.lower(strip_edges("category"))).withColumn(
        "_brand", strip_edges("title")).withColumn("_product", F.col("product_id")).withColumn(
        "_rating", present("rating")).withColumn("_fold", F.pmod(F.xxhash64("line_no"), F.lit(FOLDS)))


def _with_mean(df: DataFrame, rated: DataFrame, key: str, prior: float, other_folds: bool) -> DataFrame:
    """Add the smoothed mean rating per ``key`` value, from all of ``rated`` or without the row's own fold."""
    known = rated.where(F.col(key).isNotNull())
    sums = known.groupBy(F.col(key).alias("_k"), F.col("_fold").alias("_f")).agg(
        F.sum("_rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    condition = df[key] == F.col("_k")
    if other_folds:
        whole = Window.partitionBy("_k")
        sums = sums.select("_k", "_f", (F.sum("_s").over(whole) - F.col("_s")).alias("_s"),
                           (F.sum("_n").over(whole) - F.col("_n")).alias("_n"))
        condition = condition & (df["_fold"] == F.col("_f"))
    else:
        sums = sums.groupBy("_k").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"), F.first("_f").alias("_f"))
    mean = (F.col("_s") + F.lit(prior * MEANS[key])) / (F.col("_n") + F.lit(MEANS[key]))
    return df.join(sums, condition, "left").withColumn(f"{key}_mean", F.coalesce(mean, F.lit(prior))).drop(
        "_k", "_f", "_s", "_n")


def featurize(keyed: DataFrame, rated: DataFrame, prior: float, training: bool = False) -> DataFrame:
    for key in MEANS:
        keyed = _with_mean(keyed, rated, key, prior, training)
    log = lambda name: F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)))
    return keyed.withColumn("_log_price", log("initial_price")).withColumn("_log_count", log("ratings_count"))


def fit_rating_model(train_listings: DataFrame, seed: int = 42):
    """Fit on listings with a present rating; returns (model, prior, keyed training rows)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rated = _keys(train_listings).where(F.col("_rating").isNotNull())
    prior = float(rated.agg(F.avg("_rating")).first()[0] or 0.0)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_x").transform(
        featurize(rated, rated, prior, training=True)).select("_x", "_rating").checkpoint(eager=True)
    model = GBTRegressor(featuresCol="_x", labelCol="_rating", lossType="absolute", maxIter=20, maxDepth=4,
                         seed=seed).fit(assembled)
    return model, prior, rated


def predict_ratings(listings: DataFrame, model, prior: float, rated: DataFrame) -> DataFrame:
    """Listings with ``predicted_rating`` (clipped to 1..5)."""
    from pyspark.ml.feature import VectorAssembler

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_x").transform(featurize(_keys(listings), rated, prior))
    return model.transform(assembled).withColumn(
        "predicted_rating", F.round(F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction"))), 1))


def rating_prediction(listings: DataFrame, seed: int = 42) -> DataFrame:
    """Every listing with its rating, missing ones filled by the model's prediction.

    Columns: line_no, product_id, rating (present or predicted),
    predicted_rating and rating_imputed.
    """
    scored = predict_ratings(listings, *fit_rating_model(listings, seed))
    return scored.select(
        "line_no", "product_id", F.coalesce(F.col("_rating"), F.col("predicted_rating")).alias("rating"),
        "predicted_rating", F.col("_rating").isNull().alias("rating_imputed"))
