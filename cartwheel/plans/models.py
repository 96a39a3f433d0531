"""Model-based queries: revenue forecast and repeat-purchase propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import cleaning, models, sales
from cartwheel.sources.tables import ShopTables


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecast for the 28 days after the last day of cleaned daily sales."""
    daily = sales.daily_sales(cleaning.clean_orders(ShopTables(spark, data_dir).orders))
    return models.forecast_daily_revenue(daily)


def repeat_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's probability of ordering again within 90 days."""
    t = ShopTables(spark, data_dir)
    return models.repeat_purchase_propensity(cleaning.clean_orders(t.orders), t.customers)
