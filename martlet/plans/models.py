"""Learned scores on the shop's data, trained and applied with Spark ML.

* ``review_rating_model``: star rating from review text (tokens, hashed term
  frequencies, regularised multinomial logistic regression), trained on the
  reviews' own ratings with a held-out share for evaluation.
* ``repeat_buyer_propensity``: the chance that a customer orders again within
  90 days, from order, payment and wish-list history before a cutoff,
  learned on an earlier cutoff whose outcome is known.
* ``daily_revenue_forecast``: the next 30 days of revenue from the daily
  series of the mart, with trend, weekday and month terms.

Splits hash a row key, so they do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.draws import uniform
from martlet.functions.money import line_amount
from martlet.operators.first_per_key import first_per_key
from martlet.plans.mart import Mart
from martlet.plans.reports import daily_sales


def held_out(key: F.Column, seed: int, share: float = 0.2) -> F.Column:
    return uniform(seed, "holdout", key) < share


def review_rating_model(reviews: DataFrame, seed: int = 7) -> DataFrame:
    """Predicted star rating for every review with text and a 1..5 rating.

    Each review id counts once (lowest batch, file, line). Returns review_id,
    product_id, rating, predicted_rating and ``held_out`` (not used in training).
    """
    once = first_per_key(
        reviews.where(F.col("review_id").isNotNull()),
        ["review_id"],
        ["batch_id", "file_name", "line_no"],
        ["product_id", "rating", "review_text"],
    )
    data = once.where(F.col("rating").between(1, 5) & F.col("review_text").isNotNull()).select(
        "review_id",
        "product_id",
        "rating",
        "review_text",
        F.col("rating").cast("double").alias("label"),
        held_out(F.col("review_id"), seed).alias("held_out"),
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern=r"\W+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 12),
            # Strong regularisation: review texts are short and noisy, and a
            # weakly regularised model overfits them.
            LogisticRegression(family="multinomial", maxIter=60, regParam=1.0, elasticNetParam=0.0),
        ]
    )
    model = pipeline.fit(data.where(~F.col("held_out")))
    scored = model.transform(data)
    return scored.select(
        "review_id",
        "product_id",
        "rating",
        F.col("prediction").cast("long").alias("predicted_rating"),
        "held_out",
    )


def _customer_features(raw: dict[str, DataFrame], cutoff: F.Column) -> DataFrame:
    """History features per customer from rows dated on or before ``cutoff``."""
    h = (
        raw["order_headers"]
        .where(F.col("customer_id").isNotNull() & F.col("order_id").isNotNull() & (F.col("order_date") <= cutoff))
        .select("order_id", "customer_id", "order_date", "batch_id")
        .distinct()
    )
    values = raw["order_items"].groupBy("order_id", "batch_id").agg(
        F.sum(line_amount(F.col("quantity"), F.col("unit_price"))).cast("double").alias("value")
    )
    orders = h.join(values, ["order_id", "batch_id"], "left").groupBy("customer_id").agg(
        F.count_distinct("order_id").cast("double").alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("spend"),
        F.datediff(cutoff, F.max("order_date")).cast("double").alias("recency_days"),
        F.datediff(cutoff, F.min("order_date")).cast("double").alias("tenure_days"),
    )
    paid = (
        raw["payments"]
        .where(F.col("payment_date") <= cutoff)
        .join(h.select("order_id", "customer_id").distinct(), "order_id")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("payments"),
            F.avg(
                F.when(F.lower(F.trim(F.col("status"))) == "captured", 1.0).otherwise(0.0)
            ).alias("captured_share"),
        )
    )
    wishes = (
        raw["customer_wishlist"]
        .where(F.col("customer_id").isNotNull() & (F.to_date("added_at") <= cutoff))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("double").alias("wishes"))
    )
    f = orders.join(paid, "customer_id", "left").join(wishes, "customer_id", "left")
    # Returned goods can outweigh what a customer bought, so spend may be negative.
    return f.fillna(0.0, ["payments", "captured_share", "wishes"]).withColumn(
        "log_spend", F.signum("spend") * F.log1p(F.abs("spend"))
    )


_FEATURES = ["orders", "log_spend", "recency_days", "tenure_days", "payments", "captured_share", "wishes"]


def repeat_buyer_propensity(raw: dict[str, DataFrame], as_of: dt.date, horizon: int = 90, seed: int = 7) -> DataFrame:
    """Chance per customer of ordering again within ``horizon`` days after ``as_of``.

    Trained on the history up to ``as_of - horizon``, labelled by whether the
    customer ordered in the following ``horizon`` days; applied to the
    history up to ``as_of``.
    """
    train_cut = F.lit(as_of - dt.timedelta(days=horizon))
    later = (
        raw["order_headers"]
        .where(
            F.col("customer_id").isNotNull()
            & (F.col("order_date") > train_cut)
            & (F.col("order_date") <= F.date_add(train_cut, horizon))
        )
        .select("customer_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    train = _customer_features(raw, train_cut).join(later, "customer_id", "left").fillna(0.0, ["label"])
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, standardization=True)
    model = Pipeline(stages=[assembler, lr]).fit(train)
    now = _customer_features(raw, F.lit(as_of))
    scored = model.transform(now)
    return scored.select(
        "customer_id",
        F.col("orders").cast("long").alias("orders"),
        F.col("recency_days").cast("long").alias("recency_days"),
        F.col("wishes").cast("long").alias("wishes"),
        vector_to_array("probability")[1].alias("propensity"),
    )


def daily_revenue_forecast(mart: Mart, days: int = 30) -> DataFrame:
    """Revenue forecast for the ``days`` days after the last sales day.

    The daily series has at most one row per calendar day, so the model is
    small; it fits revenue on a linear trend plus weekday and month effects.
    """
    daily = daily_sales(mart).select(
        "actual_date", F.col("total_revenue").cast("double").alias("revenue")
    ).where(F.col("revenue").isNotNull())
    bounds = daily.agg(F.min("actual_date").alias("first"), F.max("actual_date").alias("last")).first()
    first, last = bounds["first"], bounds["last"]

    def features(df: DataFrame) -> DataFrame:
        return df.select(
            "*",
            F.datediff("actual_date", F.lit(first)).cast("double").alias("t"),
            (F.dayofweek("actual_date") - 1).cast("double").alias("dow"),
            (F.month("actual_date") - 1).cast("double").alias("moy"),
        )

    encoder = OneHotEncoder(inputCols=["dow", "moy"], outputCols=["dow_v", "moy_v"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "dow_v", "moy_v"], outputCol="features")
    lr = LinearRegression(labelCol="revenue", regParam=0.1, elasticNetParam=0.0)
    model = Pipeline(stages=[encoder, assembler, lr]).fit(features(daily))
    spark = daily.sparkSession
    future = spark.range(1, days + 1).select(
        F.date_add(F.lit(last), F.col("id").cast("int")).alias("actual_date")
    )
    pred = model.transform(features(future))
    return pred.select(
        F.col("actual_date").alias("forecast_date"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue"),
    )
