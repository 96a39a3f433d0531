"""Streams resume after a stop without losing or repeating rows."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cartwheel.operators import cleaning, sales
from cartwheel.sources.store import VersionedTable
from cartwheel.sources.tables import RAW_SCHEMAS
from cartwheel.streaming import pipelines


def _events(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["web_events"])


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_daily_sales_stream_counts_late_orders(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")

    def orders(rows):
        return spark.createDataFrame(
            [(i, 1, t, "card", 0, v, v, "us", "web", "ads", dt.datetime(2025, 2, 1) + dt.timedelta(days=d)) for i, t, v, d in rows],
            RAW_SCHEMAS["shop_orders"],
        )

    early = [(1, "2025-01-01 10:00:00", 10.0, 0), (2, "2025-01-02 10:00:00", 5.25, 0)]
    late = [(3, "2025-01-01 23:59:59", 1.10, 20), (2, "2025-01-02 10:00:00", 5.25, 0)]
    _land(orders(early), f"{root}/landing")
    pipelines.clean_orders_stream(spark, f"{root}/landing", f"{root}/silver", f"{root}/ck1")
    pipelines.daily_sales_stream(spark, f"{root}/silver", f"{root}/daily", f"{root}/ck2")
    _land(orders(late), f"{root}/landing")
    pipelines.clean_orders_stream(spark, f"{root}/landing", f"{root}/silver", f"{root}/ck1")
    daily = pipelines.daily_sales_stream(spark, f"{root}/silver", f"{root}/daily", f"{root}/ck2")
    expected = sales.daily_sales(cleaning.clean_orders(orders(early + late)))
    assert sorted(daily.collect()) == sorted(expected.collect())
    assert {r.date.day: r.daily_sales for r in daily.collect()} == {1: 11.1, 2: 5.25}


def test_orders_upsert_stream_keeps_newest(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    t = dt.datetime(2025, 1, 1)

    def o(oid, total, hours):
        return (oid, 1, "2025-01-01 10:00:00", "card", 0, total, total, "us", "web", "ads", t + dt.timedelta(hours=hours))

    _land(spark.createDataFrame([o(1, 10.0, 5), o(2, 3.0, 1)], RAW_SCHEMAS["shop_orders"]), f"{root}/landing")
    pipelines.orders_upsert_stream(spark, f"{root}/landing", f"{root}/orders", f"{root}/ck")
    # an older record of order 1 arrives late and must not replace the newer one
    _land(spark.createDataFrame([o(1, 9.0, 2), o(2, 4.0, 3), o(None, 1.0, 9)], RAW_SCHEMAS["shop_orders"]), f"{root}/landing")
    out = pipelines.orders_upsert_stream(spark, f"{root}/landing", f"{root}/orders", f"{root}/ck")
    assert {r.order_id: r.total_usd for r in out.collect()} == {1: 10.0, 2: 4.0}
    assert out.where(F.col("order_id").isNull()).count() == 0


def _micro_batches(spark, table_root):
    return int(VersionedTable(spark, table_root).last_commit()["marker"]) + 1


def test_daily_sales_stream_takes_a_micro_batch_per_cleaned_load(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for load in range(2):
        rows = spark.range(load * 500, load * 500 + 500).selectExpr(
            "id AS order_id", "1L AS customer_id", "'2025-01-01 10:00:00' AS order_time", "1.5D AS total_usd"
        )
        _land(rows, f"{root}/landing")
    pipelines.clean_orders_stream(spark, f"{root}/landing", f"{root}/silver", f"{root}/ck1")
    daily = pipelines.daily_sales_stream(spark, f"{root}/silver", f"{root}/daily", f"{root}/ck2")
    assert [r.daily_sales for r in daily.collect()] == [1500.0]
    assert _micro_batches(spark, f"{root}/daily") == 2


def _two_cleaned_loads_of_events(spark, root):
    for load in range(2):
        rows = spark.range(load * 500, load * 500 + 500).selectExpr(
            "id AS event_id", "id DIV 2 AS session_id", "'2025-01-01 10:00:00' AS timestamp", "'page_view' AS event_type", "7L AS product_id"
        )
        _land(rows, f"{root}/landing")
    pipelines.clean_events_stream(spark, f"{root}/landing", f"{root}/silver", f"{root}/ck1")


def test_product_views_stream_takes_a_micro_batch_per_cleaned_load(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _two_cleaned_loads_of_events(spark, root)
    top = pipelines.product_views_stream(spark, f"{root}/silver", f"{root}/views", f"{root}/ck2")
    assert [tuple(r) for r in top.collect()] == [(7, 1000)]
    assert _micro_batches(spark, f"{root}/views") == 2


def test_session_kpis_stream_takes_a_micro_batch_per_cleaned_load(spark):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _two_cleaned_loads_of_events(spark, root)
    kpis = pipelines.session_kpis_stream(spark, f"{root}/silver", f"{root}/sessions", f"{root}/ck2")
    assert [tuple(r) for r in kpis.collect()] == [(500, 0.0)]
    assert _micro_batches(spark, f"{root}/sessions") == 2
