"""Learned metrics beat simple baselines on held-out data."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cartwheel.operators import cleaning, models, sales


def test_forecast_beats_the_historical_mean_on_held_out_days(spark, sf001):
    daily = sales.daily_sales(cleaning.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet")))
    last = daily.agg(F.max("date")).collect()[0][0]
    split = last - dt.timedelta(days=models.HORIZON_DAYS)
    train = daily.where(F.col("date") <= F.lit(split))
    held = {r.date: r.daily_sales for r in daily.where(F.col("date") > F.lit(split)).collect()}
    forecast = {r.date: r.forecast_revenue for r in models.forecast_daily_revenue(train).collect()}
    assert len(forecast) == models.HORIZON_DAYS
    assert min(forecast) == split + dt.timedelta(days=1)
    mean = train.agg(F.avg("daily_sales")).collect()[0][0]
    days = [d for d in held if d in forecast]
    model_error = sum(abs(forecast[d] - held[d]) for d in days) / len(days)
    mean_error = sum(abs(mean - held[d]) for d in days) / len(days)
    assert model_error < mean_error


def test_propensity_ranks_held_out_repeat_buyers(spark, sf001):
    orders = cleaning.clean_orders(spark.read.parquet(f"{sf001}/shop_orders.parquet"))
    customers = spark.read.parquet(f"{sf001}/shop_customers.parquet")
    last = models.last_order_date(orders)
    valid_as_of = last + dt.timedelta(days=1) - dt.timedelta(days=models.WINDOW_DAYS)
    train_as_of = valid_as_of - dt.timedelta(days=models.WINDOW_DAYS)
    model = models.fit_propensity(models.labelled(orders, customers, train_as_of))
    held = model.transform(models.labelled(orders, customers, valid_as_of))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)
    assert auc > 0.6
    scored = models.repeat_purchase_propensity(orders, customers)
    row = scored.agg(F.count("*"), F.min("propensity"), F.max("propensity"), F.count_distinct("customer_id")).collect()[0]
    assert row[0] == row[3] and 0.0 <= row[1] <= row[2] <= 1.0
    assert scored.where("customer_id = 0").count() == 0
