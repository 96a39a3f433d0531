"""Data-quality queries over the raw tables under a data directory."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import gates, quality
from cartwheel.sources.tables import ShopTables


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and wrongly typed columns of raw customers and orders."""
    t = ShopTables(spark, data_dir)
    return quality.shop_schema_check(spark, t.customers, t.orders)


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row whose id occurs more than once."""
    return quality.duplicate_customer_ids(ShopTables(spark, data_dir).customers)


def duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row whose email occurs more than once."""
    return quality.duplicate_emails(ShopTables(spark, data_dir).customers)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of raw orders and raw customers."""
    t = ShopTables(spark, data_dir)
    return quality.null_profile(t.orders, "shop_orders").unionByName(
        quality.null_profile(t.customers, "shop_customers")
    )


def invalid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders with a subtotal or total of zero or less."""
    return quality.invalid_orders(ShopTables(spark, data_dir).orders)


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders without a customer id."""
    return quality.orders_without_customer(ShopTables(spark, data_dir).orders)


def invalid_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw customers missing a name or an email."""
    return quality.invalid_customers(ShopTables(spark, data_dir).customers)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows pointing to no parent, per foreign key of the shop."""
    t = ShopTables(spark, data_dir)
    names = {child for child, _, _, _ in quality.SHOP_REFERENCES} | {p for _, _, p, _ in quality.SHOP_REFERENCES}
    return quality.orphan_references({n: t.read(n) for n in names})


def source_freshness(spark: SparkSession, data_dir: str, as_of: dt.datetime = quality.DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest loaded row of each source, with warn and error thresholds."""
    t = ShopTables(spark, data_dir)
    return quality.source_freshness(
        {"shop_orders": t.orders, "order_items": t.order_items, "products": t.products, "shop_customers": t.customers},
        as_of,
    )


def table_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of shipments, inventory and support tickets against their designed rules."""
    t = ShopTables(spark, data_dir)
    return quality.table_contracts(t.shipments, t.inventory, t.support_tickets, t.orders, t.customers, t.products)


def validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven raw-data checks in report mode: one failure count per check."""
    t = ShopTables(spark, data_dir)
    return gates.validation_gate(spark, t.customers, t.orders, mode="report")


def failing_test_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key values that break a declared unique or relationship test, so that they can be repaired."""
    t = ShopTables(spark, data_dir)
    return gates.failing_test_keys(t.customers, t.orders, t.order_items, t.products)


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 55 declared tests on staged, intermediate and mart models."""
    t = ShopTables(spark, data_dir)
    return gates.quality_suite(t.customers, t.orders, t.order_items, t.products)
