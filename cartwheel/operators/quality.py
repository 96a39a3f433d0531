"""Data-quality checks on raw and modelled tables.

Every check returns a DataFrame.  Row-level checks return the offending rows;
count-level checks fold many rules into a handful of aggregates, so a suite
of dozens of rules scans each table a few times instead of once per rule.

Duplicate detection never gathers a key's rows into one window partition:
keys that repeat are found with a partially aggregated ``groupBy`` and the
rows are then picked with a semi join, which adaptive execution splits when a
single key holds a large share of the table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import zoneless
from cartwheel.sources.tables import EXPECTED_CUSTOMERS, EXPECTED_ORDERS


# --------------------------------------------------------------------------
# Raw-table checks
# --------------------------------------------------------------------------


def schema_check(spark: SparkSession, tables: Iterable[tuple[str, DataFrame, dict[str, str]]]) -> DataFrame:
    """Missing or wrongly typed columns against declared ``{column: type}`` schemas.

    Extra columns and column order are ignored.  Works on the schema alone,
    so it reads no data.
    """
    problems = []
    for table_name, df, expected in tables:
        actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for column, expected_type in expected.items():
            if column not in actual:
                problems.append((table_name, column, expected_type, None, "missing"))
            elif actual[column] != expected_type:
                problems.append((table_name, column, expected_type, actual[column], "type"))
    return spark.createDataFrame(
        problems,
        "table_name string, column_name string, expected string, actual string, problem string",
    )


def shop_schema_check(spark: SparkSession, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Schema check of raw customers and orders against their declared schemas."""
    return schema_check(
        spark,
        [("shop_customers", customers, EXPECTED_CUSTOMERS), ("shop_orders", orders, EXPECTED_ORDERS)],
    )


def rows_with_repeated_key(df: DataFrame, key: str, nulls_equal: bool = False) -> DataFrame:
    """Every row whose ``key`` occurs in two or more rows, once per occurrence.

    With ``nulls_equal`` two null keys count as the same value.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(key)
    if not nulls_equal:
        return df.join(repeated.where(F.col(key).isNotNull()), key, "left_semi")
    r = repeated.withColumnRenamed(key, "_key")
    return df.join(r, df[key].eqNullSafe(r["_key"]), "left_semi")


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Every customer row whose id occurs more than once."""
    return rows_with_repeated_key(customers, "customer_id")


def duplicate_emails(customers: DataFrame) -> DataFrame:
    """Every customer row whose email occurs more than once; null emails count as equal."""
    return rows_with_repeated_key(customers, "email", nulls_equal=True)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count of every column, in one pass: ``(table_name, column_name, null_count)``."""
    counts = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint")
    )


def invalid_orders(orders: DataFrame) -> DataFrame:
    """Orders with a subtotal or total of zero or less (a null alone does not select)."""
    return orders.where((F.col("subtotal_usd") <= 0) | (F.col("total_usd") <= 0))


def orders_without_customer(orders: DataFrame) -> DataFrame:
    """Orders whose customer id is null (unknown ids are a reference check)."""
    return orders.where(F.col("customer_id").isNull())


def invalid_customers(customers: DataFrame) -> DataFrame:
    """Customers missing a name or an email."""
    return customers.where(F.col("name").isNull() | F.col("email").isNull())


# --------------------------------------------------------------------------
# Rule primitives used by suites
# --------------------------------------------------------------------------


def count_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """One row ``_failures``: child rows whose non-null value is absent from the parent.

    Rows are counted per value first, so a value on many rows is one row of the join.
    """
    keys = parent.select(F.col(parent_column).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    held = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return held.join(keys, "_key", "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_failures"))


def count_repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row ``_failures``: distinct non-null values that occur in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("_failures"))
    )


def count_rows_with_repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row ``_failures``: rows whose non-null value occurs more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_failures"))
    )


def _labelled(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], F.col("_failures").cast("bigint").alias("failures"))


def row_rules(df: DataFrame, rules: list[tuple[dict[str, str], F.Column]]) -> list[DataFrame]:
    """Evaluate many row-level rules in one aggregate over ``df``.

    ``rules`` pairs labels with a boolean column that is true for a failing row.
    Returns a single DataFrame (in a list, to concatenate with others) with
    one row per rule: its labels and ``failures``.
    """
    if not rules:
        return []
    names = [f"_r{i}" for i in range(len(rules))]
    agg = df.agg(*[F.count_if(cond).alias(n) for n, (_, cond) in zip(names, rules)])
    stacked = agg.unpivot([], names, "_rule", "_failures")
    label_cols = []
    for key in rules[0][0]:
        expr = None
        for n, (labels, _) in zip(names, rules):
            cond = F.col("_rule") == F.lit(n)
            expr = F.when(cond, F.lit(labels[key])) if expr is None else expr.when(cond, F.lit(labels[key]))
        label_cols.append(expr.alias(key))
    return [stacked.select(*label_cols, F.col("_failures").cast("bigint").alias("failures"))]


def union_all(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# --------------------------------------------------------------------------
# Freshness and table contracts
# --------------------------------------------------------------------------

DEFAULT_AS_OF = dt.datetime(2025, 7, 2, 2, 0, 0)
WARN_AFTER_HOURS = 24
ERROR_AFTER_HOURS = 48


def source_freshness(sources: dict[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest ``ingestion_timestamp`` of each source against ``as_of``.

    ``as_of`` is a parameter, never the clock, so reruns are reproducible.
    'pass' up to 24 hours, 'warn' up to 48, 'error' beyond or when empty.
    """
    frames = [
        df.agg(F.max("ingestion_timestamp").alias("max_loaded_at")).select(
            F.lit(name).alias("source"), "max_loaded_at"
        )
        for name, df in sources.items()
    ]
    as_of_col = zoneless(as_of)
    age = (as_of_col - F.col("max_loaded_at")).cast("interval second").cast("decimal(18,6)").cast("double") / 3600
    return union_all(frames).select(
        "source",
        "max_loaded_at",
        age.alias("age_hours"),
        F.when(age <= WARN_AFTER_HOURS, "pass").when(age <= ERROR_AFTER_HOURS, "warn").otherwise("error").alias(
            "status"
        ),
    )


# Allowed status values of the designed operational tables.
SHIPMENT_STATUSES = ["delivered", "in transit", "out for delivery"]
TICKET_STATUSES = ["Open", "Pending", "Resolved", "Closed"]
# Maximum text lengths, in characters, of the designed operational tables.
MAX_LENGTHS = [
    ("shipments", "tracking_number", 20),
    ("shipments", "status", 50),
    ("shipments", "location", 100),
    ("inventory", "warehouse", 100),
    ("support_tickets", "ticket_category", 100),
    ("support_tickets", "status", 50),
    ("support_tickets", "priority", 50),
]


def table_contracts(
    shipments: DataFrame,
    inventory: DataFrame,
    support_tickets: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Audit shipments, inventory and tickets against keys, references, lengths and status lists."""
    tables = {"shipments": shipments, "inventory": inventory, "support_tickets": support_tickets}

    def label(table: str, column: str, rule: str) -> dict[str, str]:
        return {"table_name": table, "column_name": column, "rule": rule}

    frames: list[DataFrame] = []
    for table, column in [
        ("shipments", "shipment_id"),
        ("shipments", "tracking_number"),
        ("inventory", "inventory_id"),
        ("support_tickets", "ticket_id"),
    ]:
        frames.append(_labelled(count_rows_with_repeated_values(tables[table], column), label(table, column, "unique")))

    row_level: dict[str, list] = {t: [] for t in tables}
    for table, column in [
        ("shipments", "shipment_id"),
        ("inventory", "inventory_id"),
        ("support_tickets", "ticket_id"),
        ("support_tickets", "customer_id"),
    ]:
        row_level[table].append((label(table, column, "not_null"), F.col(column).isNull()))
    for table, column, limit in MAX_LENGTHS:
        row_level[table].append((label(table, column, "max_length"), F.char_length(column) > limit))
    row_level["shipments"].append(
        (label("shipments", "status", "accepted_values"), ~F.col("status").isin(SHIPMENT_STATUSES))
    )
    row_level["support_tickets"].append(
        (label("support_tickets", "status", "accepted_values"), ~F.col("status").isin(TICKET_STATUSES))
    )
    for table, rules in row_level.items():
        frames.extend(row_rules(tables[table], rules))

    for table, column, parent, parent_column in [
        ("shipments", "order_id", orders, "order_id"),
        ("support_tickets", "order_id", orders, "order_id"),
        ("inventory", "product_id", products, "product_id"),
        ("support_tickets", "customer_id", customers, "customer_id"),
    ]:
        frames.append(
            _labelled(count_orphans(tables[table], column, parent, parent_column), label(table, column, "references"))
        )
    return union_all(frames)


# Foreign keys of the shop: child table and column, parent table and column.
SHOP_REFERENCES = [
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("support_tickets", "customer_id", "shop_customers", "customer_id"),
    ("support_tickets", "order_id", "shop_orders", "order_id"),
]


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the shop, the child rows that point to no parent."""
    frames = []
    for child, column, parent, parent_column in SHOP_REFERENCES:
        counted = count_orphans(tables[child], column, tables[parent], parent_column)
        frames.append(
            counted.select(
                F.lit(f"{child}.{column}").alias("child"),
                F.lit(f"{parent}.{parent_column}").alias("parent"),
                F.col("_failures").cast("bigint").alias("orphans"),
            )
        )
    return union_all(frames)
