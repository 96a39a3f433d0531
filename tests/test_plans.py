"""Physical-plan checks: pruning, pushdown and no single-task windows over customers."""

import datetime as dt

from cartwheel.operators import cleaning, sales
from cartwheel.plans import incremental, reports, warehouse
from cartwheel.sources.store import fresh_folder


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_orders_prunes_month_folders(spark, sf0001):
    path = fresh_folder(spark, "test-orders-by-month")
    incremental.store_orders_by_month(cleaning.clean_orders(spark.read.parquet(f"{sf0001}/shop_orders.parquet")), path)
    df = incremental.read_orders_since(spark, path, dt.datetime(2025, 3, 15))
    text = plan(df)
    assert "PartitionFilters: [isnotnull(order_month" in text and "order_month#" in text
    files = {r[0].split("order_month=")[1].split("/")[0] for r in df.selectExpr("input_file_name()").distinct().collect()}
    assert files and all(m >= "2025-03-01" for m in files)


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan(warehouse.monthly_sales_growth(spark, sf0001))
    assert "ReadSchema: struct<order_time:string,total_usd:double>" in text


def test_no_python_in_sql_style_queries(spark, sf0001):
    for df in [
        warehouse.customer_rank(spark, sf0001),
        warehouse.category_monthly_revenue(spark, sf0001),
        reports.category_wise_revenue(spark, sf0001),
        reports.device_bounce_rate(spark, sf0001),
    ]:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_customer_rank_has_no_single_partition_window(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/shop_orders.parquet")
    text = plan(sales.customer_rank(orders))
    assert "SinglePartition" not in text
