"""Learned metrics: a daily revenue forecast and a repeat-purchase propensity score.

Both are trained with Spark ML on features that Spark computes from the
order history, so training and scoring scale with the data: the forecast
learns from one row per day, the propensity model from one row per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import cents, cents_to_usd
from cartwheel.operators.incremental import latest_per_key

HORIZON_DAYS = 28
Z_80 = 1.2816  # two-sided 80 % normal interval


# ---------------------------------------------------------------------------
# Daily revenue forecast
# ---------------------------------------------------------------------------


def _calendar_features(df: DataFrame, origin: dt.date) -> DataFrame:
    return df.withColumn("t", F.datediff(F.col("date"), F.lit(origin)).cast("double")).withColumn(
        "dow", (F.dayofweek("date") - 1).cast("double")
    )


def forecast_daily_revenue(daily: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast revenue for the ``horizon`` days after the last day of ``(date, daily_sales)``.

    A linear model of revenue on a trend and the day of the week, fitted with
    Spark ML over the days that had sales (days without orders are skipped,
    not taken as zero).  Returns ``date, forecast_revenue, lower_80, upper_80``;
    the interval uses the spread of the fitted residuals.
    """
    spark = daily.sparkSession
    history = daily.where(F.col("daily_sales").isNotNull() & F.col("date").isNotNull())
    bounds = history.agg(F.min("date").alias("first"), F.max("date").alias("last")).collect()[0]
    if bounds["last"] is None:
        return spark.createDataFrame([], "date date, forecast_revenue double, lower_80 double, upper_80 double")
    origin, last = bounds["first"], bounds["last"]
    features = [
        OneHotEncoder(inputCols=["dow"], outputCols=["dow_vec"], dropLast=True, handleInvalid="keep"),
        VectorAssembler(inputCols=["t", "dow_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="daily_sales", regParam=0.01, elasticNetParam=0.0),
    ]
    model = Pipeline(stages=features).fit(_calendar_features(history, origin))
    residual_sd = model.stages[-1].summary.rootMeanSquaredError
    future = spark.range(1, horizon + 1).select(F.date_add(F.lit(last), F.col("id").cast("int")).alias("date"))
    predicted = model.transform(_calendar_features(future, origin))
    return predicted.select(
        "date",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
        F.greatest(F.col("prediction") - F.lit(Z_80 * residual_sd), F.lit(0.0)).alias("lower_80"),
        (F.col("prediction") + F.lit(Z_80 * residual_sd)).alias("upper_80"),
    )


# ---------------------------------------------------------------------------
# Repeat-purchase propensity
# ---------------------------------------------------------------------------

WINDOW_DAYS = 90
FEATURES = ["recency_days", "tenure_days", "orders", "orders_recent", "revenue", "avg_order_value", "age", "opt_in"]


def customer_features(clean_orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per known customer with order-history features as of ``as_of`` (exclusive).

    Customers are the distinct ids of the customer table (latest record per
    id for attributes) plus any id that placed an order; the pooled unknown
    id 0 is left out.
    """
    before = clean_orders.where(F.col("order_time").isNotNull() & (F.to_date("order_time") < F.lit(as_of)))
    history = before.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.count_if(F.to_date("order_time") >= F.date_sub(F.lit(as_of), WINDOW_DAYS)).alias("orders_recent"),
        cents_to_usd(F.sum(cents(F.col("total_usd")))).alias("revenue"),
        F.max(F.to_date("order_time")).alias("_last"),
        F.min(F.to_date("order_time")).alias("_first"),
    )
    people = latest_per_key(customers, "customer_id", "ingestion_timestamp").select(
        "customer_id", F.col("age").cast("double").alias("age"), F.col("marketing_opt_in").cast("double").alias("opt_in")
    )
    ids = people.select("customer_id").unionByName(history.select("customer_id")).distinct()
    horizon = float(WINDOW_DAYS * 12)
    return (
        ids.where(F.col("customer_id") != 0)
        .join(history, "customer_id", "left")
        .join(people, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce(F.datediff(F.lit(as_of), F.col("_last")).cast("double"), F.lit(horizon)).alias("recency_days"),
            F.coalesce(F.datediff(F.lit(as_of), F.col("_first")).cast("double"), F.lit(0.0)).alias("tenure_days"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("double").alias("orders"),
            F.coalesce(F.col("orders_recent"), F.lit(0)).cast("double").alias("orders_recent"),
            F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.try_divide(F.col("revenue"), F.col("orders").cast("double")), F.lit(0.0)).alias("avg_order_value"),
            F.coalesce(F.col("age"), F.lit(-1.0)).alias("age"),
            F.coalesce(F.col("opt_in"), F.lit(-1.0)).alias("opt_in"),
        )
    )


def ordered_within(clean_orders: DataFrame, start: dt.date, days: int = WINDOW_DAYS) -> DataFrame:
    """``(customer_id, label)``: 1.0 for customers with an order in ``[start, start + days)``."""
    return (
        clean_orders.where(
            F.col("order_time").isNotNull()
            & (F.to_date("order_time") >= F.lit(start))
            & (F.to_date("order_time") < F.date_add(F.lit(start), days))
        )
        .select("customer_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )


def labelled(clean_orders: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    feats = customer_features(clean_orders, customers, as_of)
    return feats.join(ordered_within(clean_orders, as_of), "customer_id", "left").fillna({"label": 0.0})


def fit_propensity(training: DataFrame):
    """Standardised features into a logistic regression; returns the fitted pipeline."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
        ]
    ).fit(training)


def last_order_date(clean_orders: DataFrame) -> dt.date | None:
    return clean_orders.agg(F.max(F.to_date("order_time")).alias("m")).collect()[0]["m"]


def repeat_purchase_propensity(clean_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Score every customer's chance of ordering within 90 days after the last order date.

    The model learns from the most recent complete 90-day window: features as
    of 90 days before the last order date, label = ordered in the 90 days
    after that.  It then scores features as of the day after the last order.
    """
    spark = clean_orders.sparkSession
    last = last_order_date(clean_orders)
    if last is None:
        return spark.createDataFrame([], "customer_id bigint, propensity double, scored_as_of date")
    score_as_of = last + dt.timedelta(days=1)
    train_as_of = score_as_of - dt.timedelta(days=WINDOW_DAYS)
    model = fit_propensity(labelled(clean_orders, customers, train_as_of))
    scored = model.transform(customer_features(clean_orders, customers, score_as_of))
    return scored.select(
        "customer_id",
        "orders",
        "revenue",
        "recency_days",
        vector_to_array("probability")[1].alias("propensity"),
        F.lit(score_as_of).alias("scored_as_of"),
    )
