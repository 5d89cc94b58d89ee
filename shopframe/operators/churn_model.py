"""Which customers will place no further order.

A logistic regression (Spark ML) learns from the past: at earlier cut-off dates
it is known who ordered again within the window that followed. The features
describe a customer up to the cut-off only, and every training window ends by
``as_of``, so later lines have no influence on any probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.dates import parse_order_date
from shopframe.functions.text import non_empty

FEATURES = ["_recency", "_orders", "_recent_orders", "_tenure", "_pace"]
#: Days from one training cut-off back to the one before. With whole years, the windows fall into the same season as the one to predict.
YEAR = 365
#: Training cut-offs at most; older behaviour says less about today's customers.
CUTOFFS = 3


def _order_days(lines: DataFrame) -> DataFrame:
    """Distinct days on which each customer ordered."""
    return lines.where(non_empty("customer_id")).select("customer_id", parse_order_date("order_date").alias("day")).where(
        F.col("day").isNotNull()).distinct()


def customer_state(days: DataFrame, cutoff: Column, window: int) -> DataFrame:
    """Features of every customer with an order day up to ``cutoff``, from those days alone."""
    ago = F.datediff(cutoff, "day")
    log = lambda value: F.log1p(value.cast("double"))
    state = days.where(F.col("day") <= cutoff).groupBy("customer_id").agg(
        F.min(ago).alias("recency"), F.max(ago).alias("tenure"), F.count("*").alias("orders"),
        F.count_if(ago < window).alias("recent"))
    return state.select(
        "customer_id", log(F.col("recency")).alias("_recency"), log(F.col("orders")).alias("_orders"),
        log(F.col("recent")).alias("_recent_orders"), log(F.col("tenure")).alias("_tenure"),
        # Silence measured in the customer's own usual time between orders.
        log(F.col("recency") * F.col("orders") / (F.col("tenure") + 1)).alias("_pace"))


def with_outcome(state: DataFrame, days: DataFrame, cutoff: Column, window: int) -> DataFrame:
    """Add ``churned``: whether none of the customer's order days is 1 to ``window`` days after ``cutoff``."""
    after = F.datediff("day", cutoff)
    returned = days.where(after.between(1, window)).select("customer_id").distinct().withColumn("_returned", F.lit(True))
    return state.join(returned, "customer_id", "left").withColumn("churned", F.col("_returned").isNull()).drop("_returned")


def _training_cutoffs(first: dt.date, as_of: dt.date, window: int) -> list[dt.date]:
    """Dates whose window ends by ``as_of``, whole years back; else the last possible date."""
    years = range(1, CUTOFFS + 1 + window // YEAR)
    found = [day for day in (as_of - dt.timedelta(YEAR * n) for n in years)
             if first + dt.timedelta(window) <= day <= as_of - dt.timedelta(window)]
    last = as_of - dt.timedelta(window)
    return found[:CUTOFFS] or ([last] if first <= last else [])


def customer_churn_prediction(lines: DataFrame, window: int = 180, as_of: dt.date | None = None) -> DataFrame:
    """Per customer known by ``as_of``: whether they stayed away for ``window`` days, and how likely that was.

    Uses lines with a non-empty customer id and a readable order date.
    ``as_of`` is by default ``window`` days before the latest order date.
    ``churned`` is null while the window is not over. ``churn_probability`` is
    learned from lines up to ``as_of`` alone; where these are too few to hold a
    training window with both outcomes, it is the share of churned customers
    in it, or one half without any window.
    """
    days = _order_days(lines).checkpoint(eager=True)
    first, latest = days.agg(F.min("day"), F.max("day")).first()
    if latest is None:
        return days.select("customer_id", F.lit(None).cast("boolean").alias("churned"), F.lit(0.5).alias("churn_probability"))
    as_of = as_of or latest - dt.timedelta(window)
    cutoff = F.lit(as_of)
    state = customer_state(days, cutoff, window)
    outcome = F.when(F.lit(as_of + dt.timedelta(window) <= latest), F.col("churned"))
    result = with_outcome(state, days, cutoff, window).withColumn("churned", outcome)
    return _with_probability(result, days, first, as_of, window).select("customer_id", "churned", "churn_probability")


def _with_probability(customers: DataFrame, days: DataFrame, first: dt.date, as_of: dt.date, window: int) -> DataFrame:
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    # Only customers who had ordered by then, and only the order days up to as_of.
    past = days.where(F.col("day") <= F.lit(as_of))
    examples = None
    for day in _training_cutoffs(first, as_of, window):
        part = with_outcome(customer_state(past, F.lit(day), window), past, F.lit(day), window)
        examples = part if examples is None else examples.unionByName(part)
    if examples is None:
        return customers.withColumn("churn_probability", F.lit(0.5))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    training = assembler.transform(examples).select("_features", F.col("churned").cast("double").alias("_label")).checkpoint(eager=True)
    share = training.agg(F.avg("_label")).first()[0]
    if share in (None, 0.0, 1.0):
        return customers.withColumn("churn_probability", F.lit(0.5 if share is None else share))
    model = LogisticRegression(featuresCol="_features", labelCol="_label", regParam=0.001).fit(training)
    scored = model.transform(assembler.transform(customers))
    return scored.withColumn("churn_probability", vector_to_array("probability")[1])
