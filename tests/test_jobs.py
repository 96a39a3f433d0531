"""The nightly report, the warehouse build and the declared tests over a small hand-made shop."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import shop_fixture as shop
from cartwheel.operators import gates, quality
from cartwheel.plans import reports, silver, warehouse
from cartwheel.sources.store import read_table

TABLES = {
    "shop_customers": shop.customers,
    "shop_orders": shop.orders,
    "products": shop.products,
    "order_items": shop.order_items,
    "web_events": shop.events,
    "web_sessions": shop.sessions,
}


def store(spark, folder, **changed):
    """The shop's tables as Parquet, some of them changed."""
    for name, make in TABLES.items():
        changed.get(name, lambda df: df)(make(spark)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(str, df.collect()))


def test_nightly_report_writes_every_output_and_repeats(spark, tmp_path):
    raw, out = store(spark, tmp_path / "raw"), str(tmp_path / "out")
    first = {r.output: r.row_count for r in reports.run_daily_report(spark, raw, out).collect()}
    assert len(first) == 12 and first["kpis"] == 1 and first["cleaned_orders"] == 6 and first["daily_sales_kpi"] == 5
    before = {name: rows(read_table(spark, f"{out}/{name}")) for name in first}
    again = {r.output: r.row_count for r in reports.run_daily_report(spark, raw, out).collect()}
    assert again == first and before == {name: rows(read_table(spark, f"{out}/{name}")) for name in first}


def test_nightly_report_writes_nothing_when_a_check_fails(spark, tmp_path):
    raw = store(spark, tmp_path / "raw", shop_customers=lambda df: df.unionByName(df.limit(1)))
    with pytest.raises(gates.ValidationError, match="duplicate_customer_ids"):
        reports.run_daily_report(spark, raw, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_warehouse_build_repeats_and_keeps_tables_when_a_cast_fails(spark, tmp_path):
    raw, root = store(spark, tmp_path / "raw"), str(tmp_path / "warehouse")
    built = warehouse.build_warehouse(spark, raw, root).collect()
    assert len(built) == 13 and {r.model: r.row_count for r in built}["customer_rank"] == 4
    assert all(spark.table(r.model).count() == r.row_count for r in built)
    ranks = rows(spark.table("customer_rank"))
    assert warehouse.build_warehouse(spark, raw, root).collect() == built

    bad = lambda df: df.withColumn("order_time", F.when(F.col("order_id") == 1, "soon").otherwise(F.col("order_time")))
    raw = store(spark, tmp_path / "bad", shop_orders=bad)
    with pytest.raises(PySparkException, match="cannot cast"):
        warehouse.build_warehouse(spark, raw, root)
    assert rows(spark.table("customer_rank")) == ranks
    loaded = {r.model: r.row_count for r in warehouse.load_warehouse(spark, raw, str(tmp_path / "loaded")).collect()}
    assert len(loaded) == 15 and loaded["stg_orders"] == 5
    assert (loaded["quarantine_orders"], loaded["quarantine_customers"]) == (1, 0)


def test_declared_tests_find_planted_faults(spark):
    sound = [make(spark) for make in (shop.customers, shop.orders, shop.order_items, shop.products)]
    suite = gates.quality_suite(*sound).collect()
    # toys never sold, so that category has no total
    assert len(suite) == 55 and [(r.model, r.column_name) for r in suite if r.status != "pass"] == [("int_category_revenue", "total_sales")]
    assert gates.failing_test_keys(*sound).count() == 0
    customers, orders, items, products = sound
    of = lambda order_id, value, column: F.when(F.col("order_id") == order_id, value).otherwise(F.col(column))
    orders = orders.withColumns(
        {"customer_id": of(3, 99, "customer_id"), "total_usd": of(4, 0.0, "total_usd"), "order_id": of(6, 5, "order_id")}
    )
    products = products.withColumn("category", F.when(F.col("product_id") != 14, F.col("category")))
    suite = gates.quality_suite(customers, orders, items, products).collect()
    failed = {(r.model, r.column_name, r.test): r.failures for r in suite if r.status == "fail"}
    expected = {
        ("stg_orders", "order_id", "unique"): 1,
        ("stg_orders", "customer_id", "relationships"): 1,
        ("stg_orders", "total_usd", "accepted_range"): 1,
        ("stg_products", "category", "not_null"): 1,
    }
    assert expected.items() <= failed.items()
    keys = {(r.model, r.column_name, r.test, r.value): r.row_count for r in gates.failing_test_keys(customers, orders, items, products).collect()}
    assert keys["stg_orders", "order_id", "unique", "5"] == 2
    assert keys["stg_orders", "customer_id", "relationships", "99"] == 1
    for (model, column, test), failures in failed.items():
        own = [n for key, n in keys.items() if key[:3] == (model, column, test)]
        assert test not in ("unique", "relationships") or failures == (len(own) if test == "unique" else sum(own))


def test_schema_check_names_missing_and_wrongly_typed_columns(spark):
    assert quality.shop_schema_check(spark, shop.customers(spark), shop.orders(spark)).count() == 0
    bad = shop.customers(spark).drop("email").withColumn("age", F.col("age").cast("string"))
    found = quality.shop_schema_check(spark, bad, shop.orders(spark)).collect()
    assert len(found) == 2 and all(r.table_name == "shop_customers" for r in found)


def test_order_times_in_declared_formats(spark, tmp_path):
    texts = ["03/04/2025 10:00", "13/04/2025 10:00", "2025-01-02", "not-a-date", "", None, " 03/04/2025 10:00"]
    times = spark.createDataFrame(list(enumerate(texts)), "order_id bigint, order_time string")
    times.write.parquet(f"{tmp_path}/shop_orders.parquet")
    read = silver.order_times_by_format(spark, str(tmp_path))
    got = {r.order_id: r.placed_at and str(r.placed_at) for r in read.collect()}
    assert got == {0: "2025-03-04 10:00:00", 2: "2025-01-02 00:00:00"} | dict.fromkeys((1, 3, 4, 5, 6))
    assert silver.unread_order_times(read) == 4
    assert silver.order_times_by_format(spark, str(tmp_path), ()).where("placed_at IS NOT NULL").count() == 1


def test_stock_cover(spark, tmp_path):
    raw = store(spark, tmp_path, shop_orders=lambda df: df.unionByName(df))
    stock = [(1, 10, 5), (2, 10, 2), (3, 12, 12), (4, 13, None), (5, None, 4), (6, 99, -1)]
    spark.createDataFrame(stock, "inventory_id long, product_id long, stock int").write.parquet(f"{raw}/inventory.parquet")
    got = {r.product_id: tuple(r)[1:] for r in reports.stock_cover(spark, raw, shop.dt.datetime(2025, 3, 2)).collect()}
    # in the 28 days before 2 March, orders 4 and 5 sold one mug and five pens
    assert got == {10: (7, 5, 7 * 28 / 5), 12: (12, 1, 336.0), 13: (0, 0, None), 99: (-1, 0, None)}


def test_rejected_rows_are_set_aside_with_reasons_and_the_rest_is_reported(spark, tmp_path):
    def customers(df):
        again = df.where("customer_id = 1").withColumn("email", F.lit("other@example.com"))
        no_mail = df.where("customer_id = 4").withColumns({"customer_id": F.lit(5).cast("long"), "email": F.lit(None).cast("string")})
        return df.unionByName(again).unionByName(no_mail)

    def orders(df):
        bad = df.where("order_id = 1").withColumns({"customer_id": F.lit(None).cast("long"), "total_usd": F.lit(-1.0)})
        return df.unionByName(bad).unionByName(bad)

    raw, out = store(spark, tmp_path / "raw", shop_customers=customers, shop_orders=orders), str(tmp_path / "out")
    counts = {r.output: r.row_count for r in reports.run_report_with_quarantine(spark, raw, out).collect()}
    assert len(counts) == 14 and counts["quarantine_customers"] == 3 and counts["quarantine_orders"] == 2
    assert counts["cleaned_customers"] == 3 and counts["cleaned_orders"] == 6
    aside = read_table(spark, f"{out}/quarantine_customers").collect()
    assert sorted((r.customer_id, *r.failed_checks) for r in aside) == [
        (1, "duplicate_customer_ids"), (1, "duplicate_customer_ids"), (5, "invalid_customers")
    ]
    both = ["invalid_orders", "orders_without_customer"]
    assert [r.failed_checks for r in read_table(spark, f"{out}/quarantine_orders").collect()] == [both, both]
    assert {r.output: r.row_count for r in reports.run_report_with_quarantine(spark, raw, out).collect()} == counts


def test_a_wrong_schema_stops_the_report_with_quarantine(spark, tmp_path):
    raw = store(spark, tmp_path / "raw", shop_orders=lambda df: df.drop("device"))
    with pytest.raises(gates.ValidationError, match="schema_orders"):
        reports.run_report_with_quarantine(spark, raw, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
