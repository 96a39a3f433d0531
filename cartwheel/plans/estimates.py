"""Approximate queries: sketches for sessions, quantiles and top products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import approx, cleaning, sales
from cartwheel.sources.tables import ShopTables


def approx_total_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions in cleaned events (HyperLogLog)."""
    return approx.approx_total_sessions(cleaning.prepare_events(ShopTables(spark, data_dir).events))


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per day of cleaned events (HyperLogLog per day)."""
    return approx.approx_daily_sessions(cleaning.prepare_events(ShopTables(spark, data_dir).events))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of customer revenue, for revenue bands."""
    return approx.approx_revenue_quantiles(sales.customer_revenue_cents(ShopTables(spark, data_dir).orders))


def approx_most_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most viewed products with estimated views (frequent-items sketch)."""
    return approx.approx_most_visited(cleaning.clean_events(ShopTables(spark, data_dir).events))


def customer_revenue_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer placed in a band cut at approximate revenue quantiles, for targeting."""
    return approx.customer_revenue_bands(sales.customer_revenue_cents(ShopTables(spark, data_dir).orders))
