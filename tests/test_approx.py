"""Approximate queries stay within their stated error of the exact answers."""

import math

from pyspark.sql import functions as F

from cartwheel.operators import approx, cleaning, sales
from cartwheel.plans import estimates


def test_daily_sessions_within_two_percent(spark, sf001):
    events = cleaning.clean_events(spark.read.parquet(f"{sf001}/web_events.parquet"))
    est = approx.approx_daily_sessions(events)
    exact = (
        events.where("timestamp is not null and session_id is not null")
        .groupBy(F.to_date("timestamp").alias("date"))
        .agg(F.count_distinct("session_id").alias("n"))
    )
    rows = est.join(exact, "date", "full").collect()
    assert rows and all(r.n is not None and r.sessions_estimate is not None for r in rows)
    assert all(abs(r.sessions_estimate - r.n) <= 0.02 * r.n for r in rows)


def test_revenue_quantiles_rank_within_one_percent(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    values = sorted(
        r.total_revenue for r in sales.customer_revenue(orders).collect() if r.total_revenue is not None
    )
    n = len(values)
    for r in estimates.approx_revenue_quantiles(spark, sf001).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.revenue_at_p]
        assert ranks, r
        assert min(abs(k - target) for k in ranks) <= 0.01 * n


def test_session_estimate_ignores_row_order_and_copies(spark):
    sessions = spark.range(120_000).select((F.col("id") * 7919 % 60_000).alias("session_id"))
    orders = [sessions, sessions.orderBy(F.desc("session_id")), sessions.orderBy(F.xxhash64("session_id")), sessions.distinct()]
    estimates_ = {approx.approx_total_sessions(o).first()[0] for o in orders}
    assert len(estimates_) == 1
    assert abs(estimates_.pop() - 60_000) <= 0.02 * 60_000


def test_revenue_bands_count_the_cuts_below(spark):
    rows = [(i, i * 100) for i in range(1, 1001)] + [(None, 50_000), (2000, None)]
    revenue = spark.createDataFrame(rows, "customer_id long, _cents long")
    got = approx.customer_revenue_bands(revenue).collect()
    assert len(got) == len(rows)
    cuts = [10, 100, 250, 500, 750, 900, 990]
    for r in got:
        near = [sum(c + slack < r.total_revenue for c in cuts) + 1 for slack in (-10, 10)] if r.total_revenue else None
        assert r.revenue_band is None if near is None else near[1] <= r.revenue_band <= near[0]
    empty = approx.customer_revenue_bands(revenue.where("customer_id = 2000")).collect()
    assert [tuple(r) for r in empty] == [(2000, None, None)]
