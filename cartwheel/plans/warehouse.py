"""Warehouse layers: staged views, intermediate views and stored marts.

The warehouse reads the four sources as delivered (customers, orders, order
lines, products).  Staged models cast strictly, so one unparsable order time
or signup date stops the build before any stored table is replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import gates, incremental, sales, staging
from cartwheel.sources.store import fixed_folder, save_table
from cartwheel.sources.tables import ShopTables

# ---------------------------------------------------------------------------
# One query per model, each reading the raw tables under ``data_dir``
# ---------------------------------------------------------------------------


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged customers (fails on a signup date that is not YYYY-MM-DD)."""
    return staging.stg_customers(ShopTables(spark, data_dir).customers)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders (fails on an order time that does not parse)."""
    return staging.stg_orders(ShopTables(spark, data_dir).orders)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged products: trimmed names, upper-case categories, money in cents."""
    return staging.stg_products(ShopTables(spark, data_dir).products)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged order lines with typed quantity, price and line total."""
    return staging.stg_order_items(ShopTables(spark, data_dir).order_items)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer over every delivered order row."""
    return sales.customer_revenue(ShopTables(spark, data_dir).orders)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    return sales.top_customers(ShopTables(spark, data_dir).orders, 10)


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and growth over the previous month with orders."""
    return sales.monthly_sales_growth(ShopTables(spark, data_dir).orders)


def running_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with a running total, stored as ``mart_running_total_sales_month``."""
    df = sales.running_total_sales(ShopTables(spark, data_dir).orders)
    return save_table(df, "mart_running_total_sales_month", fixed_folder(spark, "mart_running_total_sales_month", data_dir))


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, previous month, growth and running total, stored as one table."""
    df = sales.monthly_sales_report(ShopTables(spark, data_dir).orders)
    return save_table(df, "monthly_sales_report", fixed_folder(spark, "monthly_sales_report", data_dir))


def rolling_7day_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and its mean over the last seven dates with orders."""
    return sales.rolling_7day_average(ShopTables(spark, data_dir).orders)


def customer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global revenue rank of every customer, stored as ``mart_rank_customers``."""
    df = sales.customer_rank(ShopTables(spark, data_dir).orders)
    return save_table(df, "mart_rank_customers", fixed_folder(spark, "mart_rank_customers", data_dir))


def consecutive_month_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who ordered in two calendar-adjacent months."""
    return sales.consecutive_month_customers(ShopTables(spark, data_dir).orders)


def revenue_by_customer_name(spark: SparkSession, data_dir: str, since: dt.datetime = sales.DEFAULT_SINCE) -> DataFrame:
    """Revenue since a date per customer name."""
    t = ShopTables(spark, data_dir)
    return sales.revenue_by_customer_name(t.orders, t.customers, since)


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per category and its share of the total."""
    t = ShopTables(spark, data_dir)
    return sales.category_revenue_share(t.products, t.order_items)


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling product names per category, stored as ``mart_highest_selling_product``."""
    t = ShopTables(spark, data_dir)
    df = sales.top_product_per_category(t.products, t.order_items)
    return save_table(df, "mart_highest_selling_product", fixed_folder(spark, "mart_highest_selling_product", data_dir))


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that appear on no order line."""
    t = ShopTables(spark, data_dir)
    return sales.products_never_ordered(t.products, t.order_items)


def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line revenue per category and calendar month."""
    t = ShopTables(spark, data_dir)
    return sales.category_monthly_revenue(t.orders, t.order_items, t.products)


# ---------------------------------------------------------------------------
# The whole build
# ---------------------------------------------------------------------------

VIEW_MODELS = [
    "stg_customers",
    "stg_orders",
    "stg_products",
    "stg_order_items",
    "customer_revenue",
    "products_never_ordered",
    "monthly_sales_growth",
    "consecutive_month_customers",
    "category_revenue_share",
]
TABLE_MODELS = ["customer_rank", "running_total_sales", "top_product_per_category", "rolling_average_incremental"]


def build_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Publish staged and intermediate views and store the marts under ``warehouse_dir``.

    Models run in dependency order.  The staged models are checked first (their
    strict casts are evaluated in one pass); if one fails the build raises
    before any stored table is replaced.  Full marts are replaced whole; the
    rolling-average mart is refreshed incrementally by date and keeps its
    history between builds.  Returns ``(model, kind, row_count)``.
    """
    t = ShopTables(spark, data_dir)
    return build_models(spark, t.customers, t.orders, t.order_items, t.products, warehouse_dir)


def build_models(
    spark: SparkSession,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    warehouse_dir: str,
) -> DataFrame:
    """:func:`build_warehouse` over given tables."""
    views = {
        "stg_customers": staging.stg_customers(customers),
        "stg_orders": staging.stg_orders(orders),
        "stg_products": staging.stg_products(products),
        "stg_order_items": staging.stg_order_items(items),
        "customer_revenue": sales.customer_revenue(orders),
        "products_never_ordered": sales.products_never_ordered(products, items),
        "monthly_sales_growth": sales.monthly_sales_growth(orders),
        "consecutive_month_customers": sales.consecutive_month_customers(orders),
        "category_revenue_share": sales.category_revenue_share(products, items),
    }
    # Strict casts are lazy: evaluate them before anything is stored.
    view_counts = {
        name: staging.rows_after_strict_casts(views[name], staging.STRICT_COLUMNS.get(name)) for name in VIEW_MODELS
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)

    root = warehouse_dir.rstrip("/")
    tables = {
        "customer_rank": sales.customer_rank(orders),
        "running_total_sales": sales.running_total_sales(orders),
        "top_product_per_category": sales.top_product_per_category(products, items),
    }
    table_counts = {}
    for name, df in tables.items():
        stored = save_table(df, name, f"{root}/{name}")
        table_counts[name] = stored.count()
    mart = incremental.refresh_rolling_average(spark, orders, f"{root}/rolling_average_incremental")
    mart.createOrReplaceTempView("rolling_average_incremental")
    table_counts["rolling_average_incremental"] = mart.count()

    rows = [(m, "view", int(view_counts[m])) for m in VIEW_MODELS]
    rows += [(m, "table", int(table_counts[m])) for m in TABLE_MODELS]
    return spark.createDataFrame(rows, "model string, kind string, row_count bigint")


def load_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Set aside the rows that the strict casts reject, then build every model from the rest.

    The rejected rows are stored whole as ``quarantine_orders`` and
    ``quarantine_customers``.  Returns ``(model, kind, row_count)``.
    """
    t = ShopTables(spark, data_dir)
    root = warehouse_dir.rstrip("/")
    rejected = {
        "quarantine_orders": t.orders.where(~gates.order_casts()),
        "quarantine_customers": t.customers.where(~gates.customer_casts()),
    }
    rows = [(name, "quarantine", save_table(df, name, f"{root}/{name}").count()) for name, df in rejected.items()]
    customers, orders = gates.buildable_sources(t.customers, t.orders)
    built = build_models(spark, customers, orders, t.order_items, t.products, root)
    return built.unionByName(spark.createDataFrame(rows, built.schema))


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, with unreadable rows set aside."""
    return load_warehouse(spark, data_dir, fixed_folder(spark, "warehouse", data_dir))


def warehouse_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse (raises on the raw tables as delivered)."""
    return build_warehouse(spark, data_dir, fixed_folder(spark, "warehouse", data_dir))

