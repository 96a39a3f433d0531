"""Sales analytics: revenue over time, per customer, per category and per product.

Two families of inputs exist, and they are kept apart on purpose:

* Warehouse-style queries read orders *as delivered* (copies and
  re-deliveries count) with the order time parsed leniently, and order lines
  and products with staged values (trimmed upper-case category, prices
  rounded to cents).
* Report-style queries read the *cleaned* silver tables.

All money is summed as whole cents (see :mod:`cartwheel.functions.money`)
and turned into a double last.  Windows without a partition (months, days,
categories) run over already aggregated rows, which stay small however large
the orders table grows; ranking over customers uses
:func:`cartwheel.operators.ranking.rank_descending`, which does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import (
    zoneless,
    cents,
    cents_to_usd,
    lenient_timestamp,
    month_start,
    percent_of,
    strip_whitespace,
    trim_spaces,
)
from cartwheel.operators.ranking import rank_descending

DEFAULT_SINCE = dt.datetime(2025, 1, 1)


# --------------------------------------------------------------------------
# Shared inputs
# --------------------------------------------------------------------------


def timed_orders(orders: DataFrame) -> DataFrame:
    """Orders as delivered, with ``order_time`` parsed; rows without a time dropped."""
    return orders.withColumn("order_time", lenient_timestamp(F.col("order_time"))).where(
        F.col("order_time").isNotNull()
    )


def staged_line_values(order_items: DataFrame) -> DataFrame:
    """``(order_id, product_id, quantity, line_cents)`` per order line.

    ``line_cents`` is quantity times the unit price rounded to cents; null when
    either is null.
    """
    return order_items.select(
        "order_id",
        "product_id",
        "quantity",
        (F.col("quantity") * cents(F.col("unit_price_usd"))).alias("line_cents"),
    )


def staged_categories(products: DataFrame) -> DataFrame:
    """``(product_id, category, product_name)`` with staged trims and case."""
    return products.select(
        "product_id",
        F.upper(trim_spaces(F.col("category"))).alias("category"),
        trim_spaces(F.col("name")).alias("product_name"),
    )


def _sum_usd(cents_col: str = "_cents") -> F.Column:
    return cents_to_usd(F.sum(cents_col))


# --------------------------------------------------------------------------
# Over time
# --------------------------------------------------------------------------


def monthly_sales_cents(orders: DataFrame) -> DataFrame:
    """``(sales_year, sales_month, _cents)``: revenue per calendar month with orders."""
    t = timed_orders(orders)
    return t.groupBy(
        F.year("order_time").alias("sales_year"), F.month("order_time").alias("sales_month")
    ).agg(F.sum(cents(F.col("total_usd"))).alias("_cents"))


def _month_order() -> Window:
    return Window.orderBy(F.col("sales_year").asc_nulls_last(), F.col("sales_month").asc_nulls_last())


def monthly_sales_growth(orders: DataFrame) -> DataFrame:
    """Monthly revenue and its growth over the previous month that had orders.

    Months without orders are skipped, not zero, so the first month after a gap
    is compared with the last month before it.
    """
    m = monthly_sales_cents(orders)
    prev = F.lag("_cents").over(_month_order())
    return m.select(
        "sales_year",
        "sales_month",
        cents_to_usd(F.col("_cents")).alias("total_sales"),
        prev.alias("_prev"),
        "_cents",
    ).select(
        "sales_year",
        "sales_month",
        "total_sales",
        cents_to_usd(F.col("_prev")).alias("previous_month_sales"),
        percent_of(F.col("_cents") - F.col("_prev"), F.col("_prev")).alias("sales_growth_percentage"),
    )


def running_total_sales(orders: DataFrame) -> DataFrame:
    """Monthly revenue with a cumulative total that never resets at year end."""
    m = monthly_sales_cents(orders)
    running = F.sum("_cents").over(_month_order().rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select(
        "sales_year",
        "sales_month",
        cents_to_usd(F.col("_cents")).alias("total_sales"),
        cents_to_usd(running).alias("running_total_sales_month"),
    )


def monthly_sales_report(orders: DataFrame) -> DataFrame:
    """Revenue, previous month, growth and running total in one monthly table."""
    m = monthly_sales_cents(orders)
    w = _month_order()
    prev = F.lag("_cents").over(w)
    running = F.sum("_cents").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return m.select("sales_year", "sales_month", "_cents", prev.alias("_prev"), running.alias("_run")).select(
        "sales_year",
        "sales_month",
        cents_to_usd(F.col("_cents")).alias("total_sales"),
        cents_to_usd(F.col("_prev")).alias("previous_month_sales"),
        percent_of(F.col("_cents") - F.col("_prev"), F.col("_prev")).alias("sales_growth_percentage"),
        cents_to_usd(F.col("_run")).alias("running_total_sales_month"),
    )


def daily_revenue_cents(orders: DataFrame) -> DataFrame:
    """``(sales_date, _cents)``: revenue per calendar date of orders as delivered."""
    return (
        timed_orders(orders)
        .groupBy(F.to_date("order_time").alias("sales_date"))
        .agg(F.sum(cents(F.col("total_usd"))).alias("_cents"))
    )


def rolling_mean_7_rows(daily: DataFrame) -> DataFrame:
    """Add ``rolling_7day_avg`` to ``(sales_date, _cents)`` rows.

    The mean covers this row and the up to six earlier rows: seven *rows*, not
    seven days, so days without orders are skipped.
    """
    w = Window.orderBy(F.col("sales_date").asc_nulls_last()).rowsBetween(-6, Window.currentRow)
    return daily.select(
        "sales_date",
        cents_to_usd(F.col("_cents")).alias("daily_revenue"),
        (F.sum("_cents").over(w).cast("double") / F.count("_cents").over(w) / F.lit(100.0)).alias(
            "rolling_7day_avg"
        ),
    )


def rolling_7day_average(orders: DataFrame) -> DataFrame:
    """Daily revenue with the mean over this and the six previous dates that had orders."""
    return rolling_mean_7_rows(daily_revenue_cents(orders))


def daily_sales(clean_orders: DataFrame) -> DataFrame:
    """Revenue per calendar day of cleaned orders; days without a parsed time drop out."""
    return (
        clean_orders.where(F.col("order_time").isNotNull())
        .groupBy(F.to_date("order_time").alias("date"))
        .agg(_sum_usd_of("total_usd").alias("daily_sales"))
    )


def _sum_usd_of(column: str) -> F.Column:
    return cents_to_usd(F.sum(cents(F.col(column))))


# --------------------------------------------------------------------------
# Per customer
# --------------------------------------------------------------------------


def customer_revenue_cents(orders: DataFrame) -> DataFrame:
    """``(customer_id, _cents)`` over all orders as delivered; null customer kept."""
    return orders.groupBy("customer_id").agg(F.sum(cents(F.col("total_usd"))).alias("_cents"))


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Total revenue per customer over every delivered order row."""
    return customer_revenue_cents(orders).select(
        "customer_id", cents_to_usd(F.col("_cents")).alias("total_revenue")
    )


def customer_rank(orders: DataFrame) -> DataFrame:
    """Global revenue rank of every customer; ties share a rank, gaps follow, nulls last."""
    ranked = rank_descending(customer_revenue_cents(orders), "_cents", "customer_rank")
    return ranked.select(
        "customer_id", cents_to_usd(F.col("_cents")).alias("total_revenue"), "customer_rank"
    )


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue; ties by customer id."""
    return (
        customer_revenue_cents(orders)
        .orderBy(F.col("_cents").desc_nulls_last(), F.col("customer_id").asc_nulls_last())
        .limit(k)
        .select("customer_id", cents_to_usd(F.col("_cents")).alias("total_revenue"))
    )


def customer_lifetime_value(clean_orders: DataFrame) -> DataFrame:
    """Historical revenue per customer of cleaned orders (unknown customers are id 0)."""
    return clean_orders.groupBy("customer_id").agg(_sum_usd_of("total_usd").alias("sales_costumer"))


def repeat_customer_percentage(clean_orders: DataFrame) -> DataFrame:
    """100 x customers with more than one order / customers with any order."""
    per_customer = clean_orders.groupBy("customer_id").agg(F.count("order_id").alias("n"))
    return per_customer.agg(
        F.try_divide(F.lit(100.0) * F.count_if(F.col("n") > 1), F.count(F.lit(1)).cast("double")).alias(
            "repeat_customer_percentage"
        )
    )


def customer_summary(clean_orders: DataFrame) -> DataFrame:
    """Per customer: orders, revenue, first and last order, repeat flag, revenue rank."""
    per_customer = clean_orders.groupBy("customer_id").agg(
        F.count("order_id").alias("order_count"),
        F.sum(cents(F.col("total_usd"))).alias("_cents"),
        F.min("order_time").alias("first_order_time"),
        F.max("order_time").alias("last_order_time"),
    )
    ranked = rank_descending(per_customer, "_cents", "revenue_rank")
    return ranked.select(
        "customer_id",
        "order_count",
        cents_to_usd(F.col("_cents")).alias("total_revenue"),
        "first_order_time",
        "last_order_time",
        (F.col("order_count") > 1).alias("is_repeat"),
        "revenue_rank",
    )


def revenue_by_customer_name(
    orders: DataFrame, customers: DataFrame, since: dt.datetime = DEFAULT_SINCE
) -> DataFrame:
    """Revenue since ``since`` (inclusive) per customer name; namesakes merge.

    Orders are reduced to one row per customer before the join, so a customer
    with a huge share of orders costs one row in the shuffle.  Every delivered
    record of a customer pairs with that customer's orders.
    """
    per_customer = (
        timed_orders(orders)
        .where(F.col("order_time") >= zoneless(since))
        .groupBy("customer_id")
        .agg(F.sum(cents(F.col("total_usd"))).alias("_cents"))
    )
    return (
        per_customer.join(customers.select("customer_id", "name"), "customer_id", "inner")
        .groupBy("name")
        .agg(cents_to_usd(F.sum("_cents")).alias("total_revenue"))
    )


def _distinct_customer_months(orders_with_time: DataFrame) -> DataFrame:
    return orders_with_time.select("customer_id", month_start(F.col("order_time")).alias("month")).distinct()


def consecutive_month_customers(orders: DataFrame) -> DataFrame:
    """Customers with orders in two calendar-adjacent months (December to January too)."""
    months = _distinct_customer_months(timed_orders(orders))
    prev = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    return (
        months.withColumn("_prev", prev)
        .where(F.add_months(F.col("_prev"), 1) == F.col("month"))
        .select("customer_id")
        .distinct()
    )


def customer_month_streaks(clean_orders: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar months with orders, per customer.

    Classic gaps-and-islands: months of one run share ``month_index - row_number``.
    Ties between equally long runs go to the earliest.
    """
    months = _distinct_customer_months(clean_orders.where(F.col("order_time").isNotNull())).withColumn(
        "_idx", F.year("month") * 12 + F.month("month") - 1
    )
    island = F.col("_idx") - F.row_number().over(Window.partitionBy("customer_id").orderBy("_idx"))
    runs = (
        months.withColumn("_island", island)
        .groupBy("customer_id", "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("month").alias("_start"))
    )
    best = runs.groupBy("customer_id").agg(
        F.max(F.struct(F.col("_len"), F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("_start")).alias("_neg"), F.col("_start"))).alias("_best")
    )
    return best.select(
        "customer_id",
        F.col("_best._len").cast("int").alias("longest_streak_months"),
        F.col("_best._start").alias("streak_start"),
    )


def revenue_by_country(clean_orders: DataFrame) -> DataFrame:
    """Revenue and order count per order country, white space stripped and upper-cased."""
    return clean_orders.groupBy(F.upper(strip_whitespace(F.col("country"))).alias("country")).agg(
        F.count("order_id").alias("order_count"),
        _sum_usd_of("total_usd").alias("total_revenue"),
    )


# --------------------------------------------------------------------------
# Per category and product
# --------------------------------------------------------------------------


def _product_line_cents(order_items: DataFrame) -> DataFrame:
    """``(product_id, _cents)``: line revenue per product id, null if no line had a value."""
    return (
        staged_line_values(order_items)
        .groupBy("product_id")
        .agg(F.sum("line_cents").alias("_cents"))
    )


def category_revenue_share(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Line revenue per staged category and its share of all category revenue.

    Lines are summed per product before the join, so popular products cost one
    row in the join however many lines they have.
    """
    per_category = (
        staged_categories(products)
        .join(_product_line_cents(order_items), "product_id", "left")
        .groupBy("category")
        .agg(F.sum("_cents").alias("_cents"))
    )
    everything = F.sum("_cents").over(Window.partitionBy())
    return per_category.select(
        "category",
        cents_to_usd(F.col("_cents")).alias("total_sales"),
        percent_of(F.col("_cents"), everything).alias("revenue_contribution"),
    )


def top_product_per_category(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Best-selling product name by line revenue in each category, all ties kept."""
    per_name = (
        staged_categories(products)
        .join(_product_line_cents(order_items), "product_id", "left")
        .groupBy("category", "product_name")
        .agg(F.sum("_cents").alias("_cents"))
    )
    best = F.rank().over(Window.partitionBy("category").orderBy(F.col("_cents").desc_nulls_last()))
    return per_name.withColumn("_rank", best).where(F.col("_rank") == 1).select("category", "product_name")


def products_never_ordered(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Products whose id is on no order line (a null id never matches, so it is kept)."""
    sold = order_items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", trim_spaces(F.col("name")).alias("product_name")
    )


def category_monthly_revenue(orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line revenue per staged category and calendar month of the order.

    Every delivered order row with a parsed time pairs with the order's lines,
    and every product row with the line's product.  Each side is first reduced
    to counts per join key, so the joins move one row per key and month or
    category instead of one per copy.
    """
    order_months = (
        timed_orders(orders)
        .groupBy("order_id", F.year("order_time").alias("sales_year"), F.month("order_time").alias("sales_month"))
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    product_categories = (
        staged_categories(products).groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_products"))
    )
    lines = (
        staged_line_values(order_items)
        .groupBy("order_id", "product_id")
        .agg(F.sum("line_cents").alias("_line_cents"))
    )
    return (
        lines.join(order_months, "order_id", "inner")
        .join(product_categories, "product_id", "inner")
        .groupBy("sales_year", "sales_month", "category")
        .agg(F.sum(F.col("_line_cents") * F.col("_orders") * F.col("_products")).alias("_cents"))
        .where(F.col("_cents").isNotNull())
        .select("sales_year", "sales_month", "category", cents_to_usd(F.col("_cents")).alias("total_sales"))
    )


def category_wise_revenue(clean_orders: DataFrame, clean_items: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Each cleaned order's full total, counted once per matching line and product.

    This reproduces a report that over-counts: an order with three lines adds
    its total three times.  Line and product multiplicities are counted per
    ``(order, category)`` first, so the final join carries one row per order
    and category.
    """
    line_products = (
        clean_items.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    )
    product_categories = (
        clean_products.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "category")
        .agg(F.count(F.lit(1)).alias("_products"))
    )
    per_order_category = (
        line_products.join(product_categories, "product_id", "inner")
        .where(F.col("category").isNotNull())
        .groupBy("order_id", "category")
        .agg(F.sum(F.col("_lines") * F.col("_products")).alias("_pairs"))
    )
    return (
        clean_orders.select("order_id", cents(F.col("total_usd")).alias("_total"))
        .join(per_order_category, "order_id", "inner")
        .groupBy("category")
        .agg(cents_to_usd(F.sum(F.col("_total") * F.col("_pairs"))).alias("category_revenue"))
    )


def product_scorecard(clean_products: DataFrame, clean_items: DataFrame, clean_events: DataFrame) -> DataFrame:
    """Per product: units sold, line revenue, page views and whether it ever sold."""
    product_ids = clean_products.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    sales = staged_line_values(clean_items).groupBy("product_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum("line_cents").alias("_cents"),
        F.count(F.lit(1)).alias("_lines"),
    )
    views = (
        clean_events.where(F.col("event_type") == F.lit("page_view"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_views"))
    )
    return (
        product_ids.join(sales, "product_id", "left")
        .join(views, "product_id", "left")
        .select(
            "product_id",
            F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("units_sold"),
            cents_to_usd(F.coalesce(F.col("_cents"), F.lit(0))).alias("line_revenue"),
            F.coalesce(F.col("_views"), F.lit(0)).cast("bigint").alias("page_views"),
            F.coalesce(F.col("_lines") > 0, F.lit(False)).alias("ever_ordered"),
        )
    )


def category_product_mix(products: DataFrame, order_items: DataFrame, k: int = 10) -> DataFrame:
    """Line revenue per staged category, and how much of it the ``k`` best-selling products bring."""
    per_product = (
        staged_categories(products)
        .join(_product_line_cents(order_items), "product_id", "left")
        .groupBy("category", "product_id")
        .agg(F.sum("_cents").alias("_cents"))
    )
    place = F.row_number().over(Window.partitionBy("category").orderBy(F.col("_cents").desc_nulls_last()))
    best = (
        per_product.withColumn("_place", place)
        .where(F.col("_place") <= k)
        .groupBy(F.col("category").alias("_category"))
        .agg(F.sum("_cents").alias("_best"))
    )
    totals = per_product.groupBy("category").agg(F.sum("_cents").alias("_cents"))
    return totals.join(best, F.col("category").eqNullSafe(F.col("_category"))).select(
        "category",
        cents_to_usd(F.col("_cents")).alias("total_sales"),
        cents_to_usd(F.col("_best")).alias(f"top{k}_sales"),
        percent_of(F.col("_best"), F.col("_cents")).alias(f"top{k}_share"),
    )


def _latest(df: DataFrame, key: str, value: str) -> DataFrame:
    """The newest known ``value`` per ``key``; of several loaded together, the highest."""
    newest = F.max(F.struct("ingestion_timestamp", value))[value]
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(newest.alias(value))


def product_profit(orders: DataFrame, clean_order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units, sales after the order's discount, cost and profit per product.

    Lines are summed per order and product before the discount is joined, and
    per product before the cost is.  Money stays in whole millionths of a
    dollar, so sums are exact.
    """
    lines = (
        staged_line_values(clean_order_items)
        .where(F.col("product_id").isNotNull() & F.col("line_cents").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("line_cents").alias("_cents"))
    )
    paid = F.col("_cents") * (100 - F.coalesce("discount_pct", F.lit(0)))
    sold = (
        lines.join(_latest(orders, "order_id", "discount_pct"), "order_id", "left")
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), (F.sum(paid).cast("decimal(30,0)") * 100).alias("_net"))
    )
    unit_cost = (F.col("cost_usd").cast("decimal(18,6)") * 1_000_000).cast("decimal(18,0)")
    cost = F.col("units").cast("decimal(19,0)") * unit_cost
    usd = lambda millionths: millionths.cast("double") / 1e6
    return sold.join(_latest(products, "product_id", "cost_usd"), "product_id", "left").select(
        "product_id",
        "units",
        usd(F.col("_net")).alias("net_sales"),
        usd(cost).alias("cost"),
        usd(F.col("_net") - cost).alias("profit"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each later month.

    Takes orders with parsed times; repeated rows may stay in.
    """
    months = (
        orders.where(F.col("order_time").isNotNull())
        .select("customer_id", F.trunc(F.to_date("order_time"), "month").alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (100.0 * F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )

def stock_cover(
    inventory: DataFrame, clean_items: DataFrame, orders: DataFrame, as_of: dt.datetime, days: int
) -> DataFrame:
    """Days that the stock of each product lasts at the rate of the ``days`` before ``as_of``.

    A line counts once, however often its order was delivered.  Stock is the
    sum over all warehouses; without sales in the window the cover is null.
    """
    placed = F.col("order_time")
    recent = orders.where((placed >= zoneless(as_of - dt.timedelta(days=days))) & (placed < zoneless(as_of)))
    sold = clean_items.join(recent.select("order_id"), "order_id", "left_semi").groupBy("product_id")
    sold = sold.agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold"))
    stock = F.coalesce(F.sum(F.col("stock").cast("bigint")), F.lit(0)).cast("bigint").alias("stock")
    units = F.coalesce("units_sold", F.lit(0)).cast("bigint")
    return (
        inventory.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(stock)
        .join(sold, "product_id", "left")
        .select(
            "product_id",
            "stock",
            units.alias("units_sold"),
            F.when(units > 0, (F.col("stock") * days).cast("double") / units.cast("double")).alias("days_of_cover"),
        )
    )


# --------------------------------------------------------------------------
# Delivery and advertising
# --------------------------------------------------------------------------


def delivery_times(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per month of order: orders shipped and delivered, and the median and 90th percentile of days in between.

    An order is delivered once all its parcels are, whatever their status says.
    The percentiles are the least values that 50 % or 90 % of the delivered
    orders don't exceed.  Exact copies of orders change nothing.
    """
    placed = orders.groupBy("order_id").agg(F.min("order_time").alias("placed")).where(F.col("placed").isNotNull())
    parcels = shipments.groupBy("order_id").agg(
        F.when(F.count_if(F.col("delivery_date").isNull()) == 0, F.max("delivery_date")).cast("timestamp_ntz").alias("arrived")
    )
    taken = (F.col("arrived") - F.col("placed")).cast("interval second").cast("decimal(18,6)").cast("double") / 86400
    shipped = placed.join(parcels, "order_id").select(month_start(F.col("placed")).alias("order_month"), taken.alias("_days"))
    return _with_percentiles(shipped, {"median_days": 50, "p90_days": 90})


def _with_percentiles(shipped: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Orders per month, and for each percentage the least ``_days`` that so many of the delivered ones don't exceed.

    Counts per minute tell in which minute a percentile lies; only the orders
    of that minute are then sorted, so no task sorts a whole month.
    """
    minute = F.floor(F.col("_days") * 1440).alias("_minute")
    counts = shipped.groupBy("order_month", minute).agg(F.count("*").alias("_n"), F.count("_days").alias("_delivered"))
    month = Window.partitionBy("order_month")
    up_to = month.orderBy(F.col("_minute").asc_nulls_last())
    counts = counts.select(
        "*", F.sum("_delivered").over(month).alias("_all"), (F.sum("_delivered").over(up_to) - F.col("_delivered")).alias("_before")
    )
    nth = lambda percent: F.ceil(F.col("_all") * percent / 100) - F.col("_before")
    wanted = counts.select(
        "order_month",
        "_minute",
        F.explode(F.array(*(F.struct(F.lit(n).alias("name"), nth(p).alias("nth")) for n, p in percents.items()))).alias("_want"),
        "_delivered",
    ).where(F.col("_want.nth").between(1, F.col("_delivered")))
    place = F.row_number().over(Window.partitionBy("order_month", "_want.name").orderBy("_days"))
    found = (
        shipped.select("*", minute)
        .join(wanted, ["order_month", "_minute"])
        .select("order_month", "_want", "_days", place.alias("_place"))
        .where(F.col("_place") == F.col("_want.nth"))
        .groupBy("order_month")
        .agg(*(F.max(F.when(F.col("_want.name") == name, F.col("_days"))).alias(name) for name in percents))
    )
    totals = counts.groupBy("order_month").agg(F.sum("_n").alias("shipped_orders"), F.sum("_delivered").alias("delivered_orders"))
    return totals.join(found, "order_month", "left")


def acquisition_value(clean_orders: DataFrame) -> DataFrame:
    """Customers by the traffic source of their first order, and the revenue of all their orders.

    The first order has the earliest time; ties go to the smaller order id, the
    earlier load and the first source in code-point order, nulls last.
    """
    first = F.min(
        F.struct(
            F.col("order_time").isNull().alias("untimed"),
            "order_time",
            "order_id",
            "ingestion_timestamp",
            F.col("source").isNull().alias("unnamed"),
            "source",
        )
    )
    per_customer = clean_orders.groupBy("customer_id").agg(
        first.alias("_first"), F.sum(cents(F.col("total_usd"))).alias("_cents")
    )
    return per_customer.groupBy(F.col("_first.source").alias("source")).agg(
        F.count(F.lit(1)).alias("customers"),
        _sum_usd().alias("total_revenue"),
        (_sum_usd() / F.count(F.lit(1))).alias("revenue_per_customer"),
    )
