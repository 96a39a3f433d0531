"""Incremental queries: order upserts, the rolling-average mart and partitioned orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import month_start, zoneless
from cartwheel.operators import cleaning, history, incremental
from cartwheel.sources.store import VersionedTable, fixed_folder, fresh_folder, read_table
from cartwheel.sources.tables import ShopTables

# First run of the incremental mart covers rows loaded before this instant;
# the second run sees every row.
FIRST_RUN_LOADED_BEFORE = dt.datetime(2025, 3, 1)


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored orders table after applying every nightly load as an upsert by order id."""
    root = fresh_folder(spark, "orders-upsert")
    return incremental.apply_order_loads(spark, ShopTables(spark, data_dir).orders, root)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's record with the time span it was valid, after all nightly loads."""
    root = fresh_folder(spark, "customer-history")
    return history.apply_customer_loads(spark, ShopTables(spark, data_dir).customers, root)


def _two_runs(spark: SparkSession, data_dir: str, literal: bool) -> DataFrame:
    orders = ShopTables(spark, data_dir).orders
    root = fresh_folder(spark, "rolling-average")
    first = orders.where(F.col("ingestion_timestamp") < zoneless(FIRST_RUN_LOADED_BEFORE))
    incremental.refresh_rolling_average(spark, first, root, literal=literal)
    return incremental.refresh_rolling_average(spark, orders, root, literal=literal)


def rolling_average_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling-average mart after a first build and one incremental refresh."""
    return _two_runs(spark, data_dir, literal=False)


def rolling_average_incremental_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same two runs with windows cut at the refresh cutoff."""
    return _two_runs(spark, data_dir, literal=True)


def rolling_average_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rolling-average mart after one refresh per nightly load, over the whole history."""
    root = fresh_folder(spark, "rolling-average-replay")
    return incremental.replay_rolling_average(spark, ShopTables(spark, data_dir).orders, root)


DEFAULT_SINCE = dt.datetime(2025, 1, 1)


def store_orders_by_month(clean_orders: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with cleaned orders in one folder per ``order_month``.

    The rows of a month are brought together first, so that it gets few files; a
    month that is too large for one task is split.
    """
    dated = clean_orders.withColumn("order_month", month_start(F.col("order_time"))).hint("rebalance", "order_month")
    VersionedTable(clean_orders.sparkSession, path).switch(lambda new: dated.write.partitionBy("order_month").parquet(new))


def read_orders_since(spark: SparkSession, path: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Stored orders with ``order_time >= since``, reading only the month folders needed.

    The filter on the partition column ``order_month`` prunes folders before
    any file is opened; the filter on ``order_time`` keeps the exact bound.
    """
    first_month = dt.date(since.year, since.month, 1)
    return read_table(spark, path).where(
        (F.col("order_month") >= F.lit(first_month))
        & (F.col("order_time") >= zoneless(since))
    )


def partitioned_orders(spark: SparkSession, data_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Cleaned orders stored by month, read back from the months on or after ``since``."""
    path = fixed_folder(spark, "orders-by-month", data_dir)
    store_orders_by_month(cleaning.clean_orders(ShopTables(spark, data_dir).orders), path)
    return read_orders_since(spark, path, since)
