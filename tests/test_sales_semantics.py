"""Sales and clickstream operators on a tiny shop with hand-worked answers."""

import datetime as dt

import pytest

import shop_fixture as shop
from cartwheel.operators import cleaning, sales


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "customers": shop.customers(spark),
        "orders": shop.orders(spark),
        "products": shop.products(spark),
        "items": shop.order_items(spark),
        "events": shop.events(spark),
        "sessions": shop.sessions(spark),
    }


def test_monthly_growth_compares_with_previous_month_that_had_orders(tables):
    rows = sales.monthly_sales_growth(tables["orders"]).orderBy("sales_year", "sales_month").collect()
    assert [r.total_sales for r in rows] == [100.0, 200.0, 250.0]
    assert [r.sales_growth_percentage for r in rows] == [None, 100.0, 25.0]
    assert [r.previous_month_sales for r in rows] == [None, 100.0, 200.0]


def test_consecutive_months_cross_the_year_but_not_a_gap(tables):
    rows = sales.consecutive_month_customers(tables["orders"]).collect()
    assert [r.customer_id for r in rows] == [1]


def test_category_share_keeps_unsold_category_as_null(tables):
    rows = {r.category: r for r in sales.category_revenue_share(tables["products"], tables["items"]).collect()}
    assert rows["OFFICE"].total_sales == 300.0 and rows["OFFICE"].revenue_contribution == 62.5
    assert rows["HOME"].total_sales == 180.0 and rows["HOME"].revenue_contribution == 37.5
    assert rows["TOYS"].total_sales is None and rows["TOYS"].revenue_contribution is None


def test_rank_ties_share_and_leave_a_gap(tables):
    ranks = {r.customer_id: r.customer_rank for r in sales.customer_rank(tables["orders"]).collect()}
    assert ranks == {2: 1, 1: 2, 3: 2, 4: 4}


def test_running_total_never_resets(tables):
    rows = sales.running_total_sales(tables["orders"]).orderBy("sales_year", "sales_month").collect()
    assert [r.running_total_sales_month for r in rows] == [100.0, 300.0, 550.0]


def test_top_product_keeps_all_ties(tables):
    rows = sales.top_product_per_category(tables["products"], tables["items"]).collect()
    assert sorted((r.category, r.product_name) for r in rows) == [
        ("HOME", "Mug"),
        ("OFFICE", "Pad"),
        ("OFFICE", "Pen"),
        ("TOYS", "Ball"),
        ("TOYS", "Kite"),
    ]


def test_rolling_average_spans_rows_not_days(tables):
    rows = sales.rolling_7day_average(tables["orders"]).orderBy("sales_date").collect()
    assert [r.rolling_7day_avg for r in rows] == [100.0, 75.0, 100.0, 120.0, 110.0]


def test_category_wise_revenue_over_counts_multi_line_orders(tables):
    clean = cleaning.clean_orders(tables["orders"])
    rows = sales.category_wise_revenue(clean, tables["items"], cleaning.clean_products(tables["products"])).collect()
    assert {r.category: r.category_revenue for r in rows} == {"office": 300.0, "OFFICE ": 250.0, "home": 180.0}


def test_repeat_customer_percentage(tables):
    row = sales.repeat_customer_percentage(cleaning.clean_orders(tables["orders"])).collect()[0]
    assert row.repeat_customer_percentage == 50.0


def test_revenue_by_name_is_inclusive_and_merges_namesakes(tables):
    rows = sales.revenue_by_customer_name(tables["orders"], tables["customers"], dt.datetime(2025, 1, 1)).collect()
    assert {r.name: r.total_revenue for r in rows} == {"Ann": 200.0, "Bo": 180.0, "Di": 70.0}


def test_products_never_ordered(tables):
    rows = sales.products_never_ordered(tables["products"], tables["items"]).collect()
    assert sorted(r.product_id for r in rows) == [13, 14]
