"""Approximate metrics with bounded error and bounded memory.

* Distinct sessions use HyperLogLog++ with a relative standard error of 0.4 %.
  Copies of an event and the order of rows make no difference to it.
* Revenue quantiles use Spark's ``percentile_approx`` with a rank error of
  at most one ten-thousandth of the values.
* Most viewed products use Spark's frequent-items sketch ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import cents_to_usd
from cartwheel.operators.clickstream import PAGE_VIEW
from cartwheel.sources.store import storage_root

DISTINCT_ERROR = 0.004
QUANTILE_ACCURACY = 10000
QUANTILE_PROBABILITIES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_total_sessions(clean_events: DataFrame) -> DataFrame:
    """Estimated distinct sessions of cleaned events; repeated events may stay in."""
    return clean_events.agg(F.approx_count_distinct("session_id", DISTINCT_ERROR).alias("total_sessions_estimate"))


def approx_daily_sessions(clean_events: DataFrame) -> DataFrame:
    """Estimated distinct sessions per calendar day of cleaned events."""
    return (
        clean_events.where(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull())
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.approx_count_distinct("session_id", DISTINCT_ERROR).alias("sessions_estimate"))
    )


def approx_revenue_quantiles(customer_revenue_cents: DataFrame, probabilities=None) -> DataFrame:
    """Approximate revenue at each probability over ``(customer_id, _cents)`` rows.

    Every answer is one of the revenue values; its rank is within
    ``N / QUANTILE_ACCURACY`` of the exact one.  Null for every probability
    when there is no revenue at all.
    """
    ps = probabilities or QUANTILE_PROBABILITIES
    values = customer_revenue_cents.where(F.col("_cents").isNotNull())
    pct = values.agg(
        F.percentile_approx("_cents", [float(p) for p in ps], QUANTILE_ACCURACY).alias("_q")
    )
    rows = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.get(F.col("_q"), i).alias("_c")) for i, p in enumerate(ps)])
    return pct.select(F.explode(rows).alias("_r")).select(
        F.col("_r.p").alias("p"), cents_to_usd(F.col("_r._c")).alias("revenue_at_p")
    )


def approx_most_visited(clean_events: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Up to ``k`` most viewed products with estimated page views, ties by product id.

    Each task tracks at most ``tracked`` products, so neither its memory nor
    the shuffle grows with the number of products.
    """
    views = clean_events.where((F.col("event_type") == PAGE_VIEW) & F.col("event_id").isNotNull())
    top = views.agg(F.expr(f"approx_top_k(product_id, {2 * k}, {tracked})").alias("top"))
    return (
        top.select(F.inline("top"))
        .select(F.col("item").alias("product_id"), F.col("count").alias("views_estimate"))
        .orderBy(F.col("views_estimate").desc(), F.col("product_id").asc_nulls_last())
        .limit(k)
    )


def customer_revenue_bands(customer_revenue_cents: DataFrame, probabilities=None) -> DataFrame:
    """Every customer with its revenue and band: 1 plus the number of quantile cuts below its revenue.

    Without revenue the band is null.  The revenue per customer is stored once
    and serves both the cuts and the result.
    """
    storage_root(customer_revenue_cents.sparkSession)
    revenue = customer_revenue_cents.checkpoint()
    ps = [float(p) for p in probabilities or QUANTILE_PROBABILITIES]
    cuts = revenue.agg(F.percentile_approx("_cents", ps, QUANTILE_ACCURACY)).first()[0] or []  # a number for each of ps
    band = F.when(F.col("_cents").isNotNull(), F.lit(1))
    for cut in cuts:
        band = band + (F.col("_cents") > cut).cast("int")
    return revenue.select("customer_id", cents_to_usd(F.col("_cents")).alias("total_revenue"), band.alias("revenue_band"))
