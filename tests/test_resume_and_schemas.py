"""Late rows of applied loads, raw tables with bad schemas, session time zones and strict casts."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartwheel.functions import lenient_timestamp, strict_date, strict_timestamp, zoneless
from cartwheel.operators import gates, quality

ORDERS = (
    "order_id long, customer_id long, order_time string, payment_method string, discount_pct long, subtotal_usd double, "
    "total_usd double, country string, device string, source string, ingestion_timestamp timestamp_ntz"
)
CUSTOMERS = (
    "customer_id long, name string, email string, country string, age long, signup_date string, "
    "marketing_opt_in boolean, ingestion_timestamp timestamp_ntz"
)


def orders(spark, rows):
    """Orders of (id, order date, total, loaded at)."""
    return spark.createDataFrame(
        [(i, 1, day, "card", 0, total, total, "US", "web", "ads", loaded) for i, day, total, loaded in rows], ORDERS
    )


def test_gate_reports_and_names_a_bad_schema(spark):
    moment = dt.datetime(2025, 1, 1)
    customers = spark.createDataFrame([(1, "Ann", "a@x.org", "US", 30, "2024-01-01", True, moment)], CUSTOMERS)
    sold = orders(spark, [(1, "2025-01-01", 5.0, moment)])
    assert all(r.passed for r in gates.validation_gate(spark, customers, sold).collect())
    for bad, table in ((customers.drop("email"), "customers"), (sold.withColumn("total_usd", F.lit("five")), "orders")):
        tables = (bad, sold) if table == "customers" else (customers, bad)
        report = {r["check"]: r.passed for r in gates.validation_gate(spark, *tables).collect()}
        assert len(report) == 7 and not report[f"schema_{table}"]
        with pytest.raises(gates.ValidationError, match=f"schema_{table}"):
            gates.validation_gate(spark, *tables, mode="fail")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_results_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert spark.range(1).select(zoneless(dt.datetime(2025, 1, 1)).cast("string")).first()[0] == "2025-01-01 00:00:00"
        loaded = spark.sql("SELECT TIMESTAMP_NTZ '2025-07-01 02:24:00.5' AS ingestion_timestamp")
        row = quality.source_freshness({"orders": loaded}, dt.datetime(2025, 7, 2, 2, 0, 0)).first()
        assert row.status == "pass" and row.age_hours == pytest.approx(23.6 - 0.5 / 3600, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("text", ["2025-01-02\n", "2025-13-45"])
def test_strict_casts_reject_what_cleaning_turns_to_null(spark, ansi, text):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(text,)], "t string")
        assert df.select(lenient_timestamp(F.col("t"))).first()[0] is None
        for cast in (strict_timestamp, strict_date):
            with pytest.raises(PySparkException, match="cannot cast"):
                df.select(cast(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
