"""Products bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_baskets(items: DataFrame) -> DataFrame:
    """The distinct ``(order_id, product_id)`` of order lines that have both."""
    return items.select("order_id", "product_id").dropna().distinct()


def pairs_in_baskets(baskets: DataFrame, part_size: int = 1000) -> DataFrame:
    """``(product_a, product_b)`` for every two products of every basket, the smaller id first.

    A basket's pairs grow with the square of its size.  One of more than
    ``part_size`` products is dealt into parts by product, and every two parts meet
    under a key of their own, so that its pairs are found by many tasks.
    """
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("_size"))
    parts = sizes.where(F.col("_size") > part_size).select("order_id", F.ceil(F.col("_size") / part_size).alias("_parts"))
    dealt = baskets.join(parts, "order_id", "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64("product_id"), "_parts"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)))
    dealt = dealt.select(
        "order_id",
        F.least("_part", "_other").alias("_low"),
        F.greatest("_part", "_other").alias("_high"),
        "_part",
        "product_id",
    )
    a, b = dealt.alias("a"), dealt.alias("b")
    same_key = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("order_id", "_low", "_high")]
    # products of one part also meet wherever that part meets another; only their own key counts
    once = (F.col("a._low") == F.col("a._high")) | (F.col("a._part") != F.col("b._part"))
    return a.join(b, [*same_key, F.col("a.product_id") < F.col("b.product_id"), once]).select(
        F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b")
    )


def product_pairs(items: DataFrame, part_size: int = 1000) -> DataFrame:
    """Every two products that share an order: in how many orders, and how much more often than by chance.

    ``lift`` is the number of shared orders over the number expected if the two
    products were bought independently.
    """
    baskets = order_baskets(items)
    together = pairs_in_baskets(baskets, part_size).groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    orders = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count("*").cast("double").alias("n"))
    return (
        together.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("_n_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("_n_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            (F.col("orders_together") * orders / (F.col("_n_a") * F.col("_n_b"))).alias("lift"),
        )
    )
