"""The validation gate on raw input and the declared-test suite on warehouse models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import ISO_TIMESTAMP_PATTERN, lenient_timestamp
from cartwheel.functions.times import ISO_DATE_PATTERN
from cartwheel.operators import quality as q
from cartwheel.operators import sales, staging
from cartwheel.sources.tables import EXPECTED_CUSTOMERS, EXPECTED_ORDERS

GATE_CHECKS = [
    "schema_customers",
    "schema_orders",
    "duplicate_customer_ids",
    "duplicate_emails",
    "invalid_orders",
    "orders_without_customer",
    "invalid_customers",
]


class ValidationError(ValueError):
    """Raised by the gate in fail mode; names the first failing check."""

    def __init__(self, check: str, failures: int):
        super().__init__(f"validation check '{check}' failed with {failures} failing rows")
        self.check = check
        self.failures = failures


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """One row: number of rows whose key repeats (null keys count as equal)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("_failures"))
    )


def _repeated_non_null_rows(df: DataFrame, key: str) -> DataFrame:
    return _repeated_rows(df.where(F.col(key).isNotNull()), key)


def as_expected(df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """``df`` in its declared schema: an absent column, and a value of another type that can't be read, is null."""
    return df.select(
        *((F.col(c).try_cast(kind) if c in df.columns else F.lit(None).cast(kind)).alias(c) for c, kind in expected.items())
    )


def gate_counts(spark: SparkSession, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Failure count of each of the seven raw checks, as one small DataFrame.

    Row-level checks on a table share one aggregate; duplicate checks are one
    grouped aggregate each.  Nothing is deduplicated or cleaned first.
    A column that is absent or wrongly typed fails the schema check; the other
    checks read it as null.
    """
    schema = q.shop_schema_check(spark, customers, orders)
    schema_counts = [
        schema.where(F.col("table_name") == table).agg(F.count(F.lit(1)).alias("_failures")).select(
            F.lit(check).alias("check"), "_failures"
        )
        for check, table in [("schema_customers", "shop_customers"), ("schema_orders", "shop_orders")]
    ]
    customers, orders = as_expected(customers, EXPECTED_CUSTOMERS), as_expected(orders, EXPECTED_ORDERS)
    dup_ids = _repeated_non_null_rows(customers, "customer_id").select(
        F.lit("duplicate_customer_ids").alias("check"), "_failures"
    )
    dup_emails = _repeated_rows(customers, "email").select(F.lit("duplicate_emails").alias("check"), "_failures")
    order_rules = orders.agg(
        F.count_if((F.col("subtotal_usd") <= 0) | (F.col("total_usd") <= 0)).alias("invalid_orders"),
        F.count_if(F.col("customer_id").isNull()).alias("orders_without_customer"),
    ).unpivot([], ["invalid_orders", "orders_without_customer"], "check", "_failures")
    customer_rules = customers.agg(
        F.count_if(F.col("name").isNull() | F.col("email").isNull()).alias("invalid_customers")
    ).unpivot([], ["invalid_customers"], "check", "_failures")
    frames = schema_counts + [dup_ids, dup_emails, order_rules, customer_rules]
    out = q.union_all([f.select("check", F.col("_failures").cast("bigint").alias("failures")) for f in frames])
    return out.select("check", "failures", (F.col("failures") == 0).alias("passed"))


def validation_gate(
    spark: SparkSession, customers: DataFrame, orders: DataFrame, mode: str = "report"
) -> DataFrame:
    """Run the seven raw checks.

    ``report`` returns the seven rows.  ``fail`` raises :class:`ValidationError`
    naming the first failing check in the fixed order, and returns the rows
    only when every check passes.
    """
    if mode not in ("report", "fail"):
        raise ValueError(f"unknown mode {mode!r}")
    counts = gate_counts(spark, customers, orders)
    if mode == "report":
        return counts
    by_check = {r["check"]: r["failures"] for r in counts.collect()}
    for check in GATE_CHECKS:
        if by_check.get(check, 0) > 0:
            raise ValidationError(check, by_check[check])
    return spark.createDataFrame(
        [(c, by_check.get(c, 0), True) for c in GATE_CHECKS], "check string, failures bigint, passed boolean"
    )


def failed_checks(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``failed_checks``: the names of the checks that return a row, empty for a good one.

    Every record of a repeated id or email fails.  Repeated values join as one
    row each, so the tables keep their rows and a common value can be split.
    Raises :class:`ValidationError` if a column is absent or wrongly typed.
    """
    schema = q.shop_schema_check(customers.sparkSession, customers, orders)
    faults = {r["table_name"]: r["count"] for r in schema.groupBy("table_name").count().collect()}
    for table, check in (("shop_customers", "schema_customers"), ("shop_orders", "schema_orders")):
        if table in faults:
            raise ValidationError(check, faults[table])

    def repeated(key: str, mark: str) -> DataFrame:
        many = customers.groupBy(F.col(key).alias(f"{mark}_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return many.select(f"{mark}_key", F.lit(True).alias(mark))

    def named(df: DataFrame, rules: dict[str, Column], columns: list[str]) -> DataFrame:
        names = F.array(*(F.when(fails, F.lit(check)) for check, fails in rules.items()))
        return df.select(*columns, F.array_compact(names).alias("failed_checks"))

    marked = customers.join(repeated("customer_id", "_id"), F.col("customer_id") == F.col("_id_key"), "left").join(
        repeated("email", "_email"), F.col("email").eqNullSafe(F.col("_email_key")), "left"
    )
    customer_rules = {
        "duplicate_customer_ids": F.col("_id"),
        "duplicate_emails": F.col("_email"),
        "invalid_customers": F.col("name").isNull() | F.col("email").isNull(),
    }
    order_rules = {
        "invalid_orders": (F.col("subtotal_usd") <= 0) | (F.col("total_usd") <= 0),
        "orders_without_customer": F.col("customer_id").isNull(),
    }
    return named(marked, customer_rules, customers.columns), named(orders, order_rules, orders.columns)


# --------------------------------------------------------------------------
# Declared tests on warehouse models
# --------------------------------------------------------------------------


def order_casts() -> Column:
    """Whether the strict staged casts accept a row of orders."""
    return F.col("order_time").isNull() | lenient_timestamp(F.col("order_time")).isNotNull()


def customer_casts() -> Column:
    """Whether the strict staged casts accept a row of customers."""
    signup = F.col("signup_date")
    return signup.isNull() | (signup.rlike(ISO_DATE_PATTERN) & signup.try_cast("date").isNotNull())


def buildable_sources(customers: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop rows that would stop the strict staged casts, so every model builds."""
    return customers.where(customer_casts()), orders.where(order_casts())


def warehouse_models(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> dict[str, DataFrame]:
    """The tested columns of every staged, intermediate and mart model, built from the four sources."""
    revenue = sales.customer_revenue(orders)
    return {
        "stg_customers": staging.stg_customers(customers),
        "stg_orders": staging.stg_orders(orders),
        "stg_products": staging.stg_products(products),
        "stg_order_items": staging.stg_order_items(order_items),
        "int_category_revenue": sales.category_revenue_share(products, order_items),
        "int_consecutive_month_customers": sales.consecutive_month_customers(orders),
        "int_customer_revenue": revenue,
        "int_monthly_sales": sales.monthly_sales_growth(orders),
        "int_products_never_ordered": sales.products_never_ordered(products, order_items),
        "mart_highest_selling_product": sales.top_product_per_category(products, order_items),
        "mart_rank_customers": revenue,  # no test reads the rank itself
        "mart_rolling_average_seven_days": sales.rolling_7day_average(orders),
        "mart_running_total_sales_month": sales.running_total_sales(orders),
    }


# The declared tests: model -> (unique columns, not-null columns,
# relationships as (column, parent model, parent column), ranges as
# (column, minimum, maximum)).
DECLARED_TESTS = {
    "stg_customers": (
        ["customer_id", "customer_email"],
        ["customer_id", "customer_name", "customer_email"],
        [],
        [],
    ),
    "stg_orders": (
        ["order_id"],
        ["order_id", "customer_id", "total_usd"],
        [("customer_id", "stg_customers", "customer_id")],
        [("total_usd", 0.01, None)],
    ),
    "stg_products": (["product_id"], ["product_id", "product_name", "category"], [], []),
    "stg_order_items": (
        [],
        ["order_id", "product_id", "quantity", "unit_price_usd", "line_total_usd"],
        [("order_id", "stg_orders", "order_id"), ("product_id", "stg_products", "product_id")],
        [("quantity", 1, None), ("unit_price_usd", 0.01, None)],
    ),
    "int_category_revenue": ([], ["category", "total_sales"], [], []),
    "int_consecutive_month_customers": (
        ["customer_id"],
        ["customer_id"],
        [("customer_id", "stg_customers", "customer_id")],
        [],
    ),
    "int_customer_revenue": (
        ["customer_id"],
        ["customer_id", "total_revenue"],
        [("customer_id", "stg_customers", "customer_id")],
        [("total_revenue", 0, None)],
    ),
    "int_monthly_sales": ([], ["sales_year", "sales_month", "total_sales"], [], [("sales_month", 1, 12)]),
    "int_products_never_ordered": (
        ["product_id"],
        ["product_id", "product_name"],
        [("product_id", "stg_products", "product_id")],
        [],
    ),
    "mart_highest_selling_product": ([], ["category", "product_name"], [], []),
    "mart_rank_customers": (
        ["customer_id"],
        ["customer_id", "total_revenue"],
        [("customer_id", "stg_customers", "customer_id")],
        [],
    ),
    "mart_rolling_average_seven_days": (["sales_date"], ["sales_date", "daily_revenue"], [], []),
    "mart_running_total_sales_month": (
        [],
        ["sales_year", "sales_month", "total_sales"],
        [],
        [("sales_month", 1, 12)],
    ),
}


def _out_of_range(column: str, low, high) -> F.Column:
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return c.isNotNull() & cond


def run_declared_tests(models: dict[str, DataFrame], tests: dict = DECLARED_TESTS) -> DataFrame:
    """Evaluate declared tests; one row per test with failures and pass/fail status.

    Not-null and range rules of one model share a single aggregate; a failing
    test never stops the suite.
    """
    frames: list[DataFrame] = []
    for model, (unique, not_null, relationships, ranges) in tests.items():
        df = models[model]

        def label(column: str, test: str) -> dict[str, str]:
            return {"model": model, "column_name": column, "test": test}

        for column in unique:
            frames.append(q._labelled(q.count_repeated_values(df, column), label(column, "unique")))
        rules = [(label(c, "not_null"), F.col(c).isNull()) for c in not_null]
        rules += [(label(c, "accepted_range"), _out_of_range(c, lo, hi)) for c, lo, hi in ranges]
        frames.extend(q.row_rules(df, rules))
        for column, parent, parent_column in relationships:
            frames.append(
                q._labelled(
                    q.count_orphans(df, column, models[parent], parent_column), label(column, "relationships")
                )
            )
    return q.union_all(frames).select(
        "model",
        "column_name",
        "test",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def failing_test_keys(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """The values that break the declared unique and relationship tests, with the number of rows holding each."""
    models = warehouse_models(*buildable_sources(customers, orders), order_items, products)
    frames = []
    for model, (unique, _, relationships, _) in DECLARED_TESTS.items():
        def failing(column: str, test: str, parent: DataFrame | None = None) -> DataFrame:
            held = models[model].groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))
            held = held.where(F.col("value").isNotNull())  # one row per value, so no value is a hot key of the join
            found = held.where("row_count > 1") if parent is None else held.join(parent, "value", "left_anti")
            names = [F.lit(x).alias(n) for x, n in ((model, "model"), (column, "column_name"), (test, "test"))]
            return found.select(*names, F.col("value").cast("string").alias("value"), "row_count")

        frames += [failing(column, "unique") for column in unique]
        for column, parent, parent_column in relationships:
            frames.append(failing(column, "relationships", models[parent].select(F.col(parent_column).alias("value"))))
    return q.union_all(frames)


def quality_suite(
    customers: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build every warehouse model from buildable source rows and run its declared tests."""
    good_customers, good_orders = buildable_sources(customers, orders)
    return run_declared_tests(warehouse_models(good_customers, good_orders, order_items, products))

