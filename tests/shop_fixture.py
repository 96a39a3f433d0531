"""A tiny hand-made shop whose answers are worked out by hand in the tests."""

import datetime as dt

from cartwheel.sources.tables import RAW_SCHEMAS

LOADED = dt.datetime(2025, 3, 3, 1, 0, 0)


def customers(spark):
    rows = [
        (1, "Ann", "a@example.com", "us", 30, "2024-01-01", True, LOADED),
        (2, "Bo", "b@example.com", "de", 40, "2024-01-01", False, LOADED),
        (3, "Ann", "c@example.com", "us", 50, "2024-01-01", True, LOADED),
        (4, "Di", "d@example.com", "jp", 60, "2024-01-01", False, LOADED),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_customers"])


def orders(spark):
    def o(order_id, customer_id, when, total):
        return (order_id, customer_id, when, "card", 0, total, total, "us", "mobile", "organic", LOADED)

    rows = [
        o(1, 1, "2024-12-31 23:00:00", 100.0),
        o(2, 1, "2025-01-01 00:00:00", 50.0),
        o(3, 2, "2025-01-15 10:00:00", 150.0),
        o(4, 2, "2025-03-01 09:00:00", 30.0),
        o(5, 3, "2025-03-01 18:00:00", 150.0),
        o(6, 4, "2025-03-02 08:00:00", 70.0),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])


def products(spark):
    rows = [
        (10, "Pen", "office", 10.0, 1.0, LOADED),
        (11, "Pad", "OFFICE ", 25.0, 1.0, LOADED),
        (12, "Mug", "home", 30.0, 1.0, LOADED),
        (13, "Kite", "toys", 5.0, 1.0, LOADED),
        (14, "Ball", "toys", 5.0, 1.0, LOADED),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["products"])


def order_items(spark):
    rows = [
        (1, 10, 5, 10.0, LOADED),
        (1, 11, 2, 25.0, LOADED),
        (2, 10, 5, 10.0, LOADED),
        (3, 12, 5, 30.0, LOADED),
        (4, 12, 1, 30.0, LOADED),
        (5, 10, 5, 10.0, LOADED),
        (5, 11, 4, 25.0, LOADED),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])


def events(spark):
    rows = [
        (1, 1, "2025-01-01 10:00:00", "page_view", 10),
        (2, 1, "2025-01-01 10:01:00", "page_view", 10),
        (3, 1, "2025-01-01 10:02:00", "purchase", 10),
        (4, 2, "2025-01-01 11:00:00", "page_view", None),
        (5, 3, "2025-01-01 12:00:00", "page_view", 11),
        (6, 2, "2025-01-01 11:05:00", None, 11),
    ]
    return spark.createDataFrame(rows, RAW_SCHEMAS["web_events"])


def sessions(spark):
    return spark.createDataFrame([(1, "mobile"), (2, "desktop"), (4, "tablet")], RAW_SCHEMAS["web_sessions"])
