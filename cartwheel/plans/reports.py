"""Report-style queries over the cleaned tables, and the nightly report job.

Each query cleans what it reads (see :mod:`cartwheel.operators.cleaning`) and
computes one report.  The nightly job runs the validation gate, stores the
six silver tables, then builds the reports from the *stored* silver tables,
so every report reads Parquet that was already deduplicated once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import baskets, cleaning, clickstream, gates, sales
from cartwheel.sources.csv import count_failed_casts
from cartwheel.sources.store import fixed_folder, replace_table
from cartwheel.sources.tables import RAW_SCHEMAS, CsvShopTables, ShopTables


def _clean(spark: SparkSession, data_dir: str):
    t = ShopTables(spark, data_dir)

    class Cleaned:
        customers = property(lambda self: cleaning.clean_customers(t.customers))
        orders = property(lambda self: cleaning.clean_orders(t.orders))
        order_items = property(lambda self: cleaning.clean_order_items(t.order_items))
        products = property(lambda self: cleaning.clean_products(t.products))
        events = property(lambda self: cleaning.clean_events(t.events))
        sessions = property(lambda self: cleaning.clean_sessions(t.sessions))

    return Cleaned()


def _stored(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    return replace_table(df, fixed_folder(df.sparkSession, name, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar day of cleaned orders, stored as the ``daily_sales_kpi`` report."""
    return _stored(sales.daily_sales(_clean(spark, data_dir).orders), data_dir, "daily_sales_kpi")


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical revenue per customer, stored as the ``customer_lifetime_value`` report."""
    return _stored(sales.customer_lifetime_value(_clean(spark, data_dir).orders), data_dir, "customer_lifetime_value")


def category_wise_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order totals per category counted once per line, stored as a report."""
    c = _clean(spark, data_dir)
    return _stored(sales.category_wise_revenue(c.orders, c.order_items, c.products), data_dir, "category_wise_revenue")


def repeat_customer_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers of cleaned orders with more than one order."""
    return sales.repeat_customer_percentage(_clean(spark, data_dir).orders)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue, first and last order, repeat flag and revenue rank per customer."""
    return sales.customer_summary(_clean(spark, data_dir).orders)


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and order count per normalised order country."""
    return sales.revenue_by_country(_clean(spark, data_dir).orders)


def customer_month_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive months with orders, per customer."""
    return sales.customer_month_streaks(_clean(spark, data_dir).orders)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, line revenue, page views and ever-sold flag per product."""
    c = _clean(spark, data_dir)
    return sales.product_scorecard(c.products, c.order_items, c.events)


def total_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions seen in cleaned events."""
    return clickstream.total_sessions(_clean(spark, data_dir).events)


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of sessions with exactly one event."""
    return clickstream.bounce_rate(_clean(spark, data_dir).events)


def most_visited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed products, stored as the ``most_visited`` report."""
    return _stored(clickstream.most_visited(_clean(spark, data_dir).events), data_dir, "most_visited").orderBy(
        F.col("views").desc(), F.col("product_id").asc_nulls_last()
    )


def device_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounced sessions and bounce rate per device."""
    c = _clean(spark, data_dir)
    return clickstream.device_bounce_rate(c.events, c.sessions)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that go from viewing a page to the cart, to checkout and to a purchase."""
    return clickstream.purchase_funnel(cleaning.prepare_events(ShopTables(spark, data_dir).events))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    return sales.cohort_retention(cleaning.prepare_orders(ShopTables(spark, data_dir).orders))


def product_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales after discounts, cost and profit per product."""
    t = ShopTables(spark, data_dir)
    return sales.product_profit(t.orders, cleaning.clean_order_items(t.order_items), t.products)


def category_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each category's revenue its ten best-selling products bring."""
    t = ShopTables(spark, data_dir)
    return sales.category_product_mix(t.products, t.order_items)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought together in the same order, and how much more often than by chance."""
    return baskets.product_pairs(ShopTables(spark, data_dir).order_items)


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of order, how many orders were shipped and delivered, and how many days that took."""
    t = ShopTables(spark, data_dir)
    return sales.delivery_times(cleaning.prepare_orders(t.orders), t.shipments)


def acquisition_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of the customers that each traffic source first brought in."""
    return sales.acquisition_value(_clean(spark, data_dir).orders)


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2025, 7, 1), days: int = 28
) -> DataFrame:
    """How many days each product's stock lasts at its rate of sale in the ``days`` before ``as_of``."""
    t = ShopTables(spark, data_dir)
    return sales.stock_cover(
        t.inventory, cleaning.clean_order_items(t.order_items), cleaning.prepare_orders(t.orders), as_of, days
    )


def kpi_row(clean_orders: DataFrame, clean_events: DataFrame) -> DataFrame:
    """The three headline KPIs as one row: repeat customers, sessions, bounce rate."""
    repeat = sales.repeat_customer_percentage(clean_orders)
    sessions = clickstream.session_kpis(clean_events)
    # two one-row results side by side: stack them and take each column's value
    both = repeat.unionByName(sessions, allowMissingColumns=True)
    return both.agg(
        F.max("repeat_customer_percentage").alias("repeat_customer_percentage"),
        F.coalesce(F.max("total_sessions"), F.lit(0)).cast("bigint").alias("total_sessions"),
        F.max("bounce_rate").alias("bounce_rate"),
    )


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three headline KPIs stored as a one-row table."""
    c = _clean(spark, data_dir)
    return _stored(kpi_row(c.orders, c.events), data_dir, "kpis")


# Reports of the nightly job: output name -> builder over the stored silver tables.
REPORTS = {
    "daily_sales_kpi": lambda s: sales.daily_sales(s["cleaned_orders"]),
    "customer_lifetime_value": lambda s: sales.customer_lifetime_value(s["cleaned_orders"]),
    "category_wise_revenue": lambda s: sales.category_wise_revenue(
        s["cleaned_orders"], s["cleaned_order_items"], s["cleaned_products"]
    ),
    "most_visited": lambda s: clickstream.most_visited(s["cleaned_events"]),
    "device_traffic": lambda s: clickstream.device_traffic(s["cleaned_events"], s["cleaned_sessions"]),
    "kpis": lambda s: kpi_row(s["cleaned_orders"], s["cleaned_events"]),
}


def run_daily_report(
    spark: SparkSession, raw_dir: str, out_dir: str, mode: str = "fail", csv: bool = False, multiline: bool = True
) -> DataFrame:
    """The nightly batch: gate, silver tables, reports.  Returns ``(output, row_count)``.

    In ``fail`` mode the gate runs first and raises on the first failing check
    before anything is written.  Each output is a table that switches to its new
    version once that is complete, so a run stopped part-way leaves whole tables,
    and a rerun gives the same as an uninterrupted run.

    With ``csv``, ``raw_dir`` holds headered CSV; ``failed_casts`` beside the
    outputs then counts, per column, the values that didn't fit its type.
    """
    tables = CsvShopTables(spark, raw_dir, multiline) if csv else ShopTables(spark, raw_dir)
    if mode == "fail":
        gates.validation_gate(spark, tables.customers, tables.orders, mode="fail")
    elif mode != "report":
        raise ValueError(f"unknown mode {mode!r}")
    root = out_dir.rstrip("/")
    if csv:
        paths = {name: f"{raw_dir.rstrip('/')}/{name}" for name in RAW_SCHEMAS}
        replace_table(count_failed_casts(spark, paths, RAW_SCHEMAS, multiline=multiline), f"{root}/failed_casts")
    return store_reports(spark, tables.read, root)


def store_reports(spark: SparkSession, read: Callable[[str], DataFrame], root: str) -> DataFrame:
    """Store the silver tables made from the raw ones that ``read`` gives by name, then the reports over them."""
    silver = {}
    counts = []
    for raw_table, (silver_name, cleaner) in cleaning.CLEANERS.items():
        silver[silver_name] = replace_table(cleaner(read(raw_table)), f"{root}/{silver_name}")
        counts.append((silver_name, silver[silver_name].count()))
    for name, build in REPORTS.items():
        counts.append((name, replace_table(build(silver), f"{root}/{name}").count()))
    return spark.createDataFrame(counts, "output string, row_count bigint")


def run_report_with_quarantine(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Set aside the rows that the validation gate rejects, then run the nightly batch on the rest.

    ``quarantine_customers`` and ``quarantine_orders`` hold the rejected rows
    whole, with the names of the checks they failed.  A wrong schema raises
    before anything is written.  Returns ``(output, row_count)``.
    """
    tables = ShopTables(spark, raw_dir)
    root = out_dir.rstrip("/")
    customers, orders = gates.failed_checks(tables.customers, tables.orders)
    good = F.size("failed_checks") == 0
    remaining = {
        "shop_customers": customers.where(good).drop("failed_checks"),
        "shop_orders": orders.where(good).drop("failed_checks"),
    }
    gates.validation_gate(spark, remaining["shop_customers"], remaining["shop_orders"], mode="fail")
    counts = [
        (name, replace_table(marked.where(~good), f"{root}/{name}").count())
        for name, marked in (("quarantine_customers", customers), ("quarantine_orders", orders))
    ]
    stored = store_reports(spark, lambda name: remaining[name] if name in remaining else tables.read(name), root)
    return stored.unionByName(spark.createDataFrame(counts, stored.schema))


def quarantine_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch over the rows that pass the gate, with the others set aside."""
    return run_report_with_quarantine(spark, data_dir, fixed_folder(spark, "quarantine-report", data_dir))


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch in ``fail`` mode (the raw tables fail the gate)."""
    return run_daily_report(spark, data_dir, fixed_folder(spark, "daily-report", data_dir), mode="fail")


def daily_report_job_report_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly batch in ``report`` mode: always writes all twelve outputs."""
    return run_daily_report(spark, data_dir, fixed_folder(spark, "daily-report", data_dir), mode="report")


def device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's share of clickstream events, stored as the ``device_traffic`` report."""
    c = _clean(spark, data_dir)
    return _stored(clickstream.device_traffic(c.events, c.sessions), data_dir, "device_traffic")
