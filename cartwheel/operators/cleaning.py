"""Cleaning of raw tables into the silver layer.

Each table gets a fixed chain of steps, in this order: normalise or parse,
drop rows missing a required value, fill defaults, then drop exact duplicate
rows.  Deduplication comes last so rows made equal by the earlier steps
collapse.  Every step is a plain column expression; deduplication is Spark's
``dropDuplicates()``, which aggregates partially on the map side, so a group
of identical copies (however large) is collapsed before the shuffle.

Cleaning is idempotent: cleaning a cleaned table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import lenient_timestamp, strip_whitespace


def normalize_country(df: DataFrame, column: str = "country") -> DataFrame:
    """Strip all outer white space from a country code and upper-case it."""
    return df.withColumn(column, F.upper(strip_whitespace(F.col(column))))


def coerce_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse a text time column to ``timestamp_ntz``; unparsable text becomes null."""
    return df.withColumn(column, lenient_timestamp(F.col(column)))


def drop_missing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.na.drop(how="any", subset=columns)


def fill_missing(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls with a default per column."""
    return df.fillna(defaults)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (nulls equal to nulls) to one."""
    return df.dropDuplicates()


def clean_customers(customers: DataFrame) -> DataFrame:
    """Normalise country, drop nameless rows, fill a missing email, deduplicate."""
    return (
        customers.transform(normalize_country)
        .transform(drop_missing, ["name"])
        .transform(fill_missing, {"email": "Unknown"})
        .transform(drop_duplicate_rows)
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse order time, drop rows without id or total, fill customer 0, deduplicate."""
    return orders.transform(prepare_orders).transform(drop_duplicate_rows)


def clean_products(products: DataFrame) -> DataFrame:
    """Drop nameless products, fill a missing category with 'Unknown', deduplicate."""
    return (
        products.transform(drop_missing, ["name"])
        .transform(fill_missing, {"category": "Unknown"})
        .transform(drop_duplicate_rows)
    )


def clean_order_items(order_items: DataFrame) -> DataFrame:
    """Drop exact duplicate order lines; nothing else changes."""
    return order_items.transform(drop_duplicate_rows)


def clean_events(events: DataFrame) -> DataFrame:
    """Parse event time, drop untyped events, fill product 0, deduplicate."""
    return events.transform(prepare_events).transform(drop_duplicate_rows)


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Drop sessions without an id and exact duplicate rows."""
    return sessions.transform(drop_missing, ["session_id"]).transform(drop_duplicate_rows)


def prepare_orders(orders: DataFrame) -> DataFrame:
    """The row-by-row steps of :func:`clean_orders` (everything but deduplication)."""
    return (
        orders.transform(coerce_timestamp, "order_time")
        .transform(drop_missing, ["order_id", "total_usd"])
        .transform(fill_missing, {"customer_id": 0})
    )


def prepare_events(events: DataFrame) -> DataFrame:
    """The row-by-row steps of :func:`clean_events` (everything but deduplication)."""
    return (
        events.transform(coerce_timestamp, "timestamp")
        .transform(drop_missing, ["event_type"])
        .transform(fill_missing, {"product_id": 0})
    )


# Cleaner per raw table, and the silver table each one writes.
CLEANERS = {
    "shop_customers": ("cleaned_customers", clean_customers),
    "shop_orders": ("cleaned_orders", clean_orders),
    "order_items": ("cleaned_order_items", clean_order_items),
    "products": ("cleaned_products", clean_products),
    "web_events": ("cleaned_events", clean_events),
    "web_sessions": ("cleaned_sessions", clean_sessions),
}
