"""Validity history: every version of a record with the time span it was valid.

Sources deliver whole records again and again.  A record's *state* is everything
but its key and its delivery time.  A version starts where the state differs
from the one before it, and ends where the next version starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.operators.incremental import apply_loads
from cartwheel.sources.store import VersionedTable, key_range

# The order in which the state's columns decide between records of one customer and time.
CUSTOMER_STATE = ["email", "name", "country", "age", "signup_date", "marketing_opt_in"]


def record_versions(records: DataFrame, key: str, time: str, state: list[str]) -> DataFrame:
    """The versions that ``records`` show: the ``state`` columns, ``valid_from``, ``valid_to`` and ``is_current``.

    Of records with the same key and time the greatest state counts (its columns
    compared in the given order, nulls first).  Nulls equal each other.  Copies are
    collapsed before the shuffle; the window then sees one row per key and time.
    """
    states = records.groupBy(key, time).agg(F.max(F.struct(*state)).alias("_state"))
    in_time = Window.partitionBy(key).orderBy(time)
    opens = ~F.col("_state").eqNullSafe(F.lag("_state").over(in_time))
    versions = states.withColumn("_opens", opens).where("_opens")
    return versions.withColumn("valid_to", F.lead(time).over(in_time)).select(
        key, "_state.*", F.col(time).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")
    )


def merge_versions(stored: DataFrame | None, records: DataFrame, key: str, time: str, state: list[str]) -> DataFrame:
    """Stored versions after ``records``, all later than what their keys' current versions are built from.

    Closed versions stay as they are.  A current version is compared with the new
    states, and closed when one differs.
    """
    if stored is None:
        return record_versions(records, key, time, state)
    keys = records.select(key).distinct()
    reopened = stored.where("is_current").join(keys, key, "left_semi")
    seen = reopened.withColumnRenamed("valid_from", time).select(key, time, *state)
    untouched = stored.where("NOT is_current").unionByName(stored.where("is_current").join(keys, key, "left_anti"))
    return untouched.unionByName(record_versions(seen.unionByName(records.select(key, time, *state)), key, time, state))


def replace_versions(stored: DataFrame | None, records: DataFrame, key: str, time: str, state: list[str]) -> DataFrame:
    """Stored versions with those of the keys in ``records`` built anew from ``records`` alone."""
    versions = record_versions(records, key, time, state)
    if stored is None:
        return versions
    return stored.join(records.select(key).distinct(), key, "left_anti").unionByName(versions)


def apply_customer_loads(
    spark: SparkSession, customers: DataFrame, root: str, loads_per_commit: int | None = None
) -> DataFrame:
    """Bring the customer history stored at ``root`` up to date with the nightly loads of ``customers``.

    Loads that are applied already change nothing.  New loads are merged into the
    current versions.  Rows that turn up in an older load can change the past, so the
    history of their customers is built anew from all of their records.
    """
    names = ("customer_id", "ingestion_timestamp", CUSTOMER_STATE)

    def merge(stored: DataFrame | None, batch: DataFrame, seen: DataFrame | None) -> DataFrame:
        if seen is None:
            return merge_versions(stored, batch, *names)
        return replace_versions(stored, seen.join(batch.select("customer_id"), "customer_id", "left_semi"), *names)

    table = VersionedTable(spark, root, key_range("customer_id"))
    history = apply_loads(table, customers, DataFrame.distinct, merge, loads_per_commit)
    if history is None:
        history = record_versions(customers, *names)
    return history.select(
        "customer_id", "name", "email", "country", "age", "signup_date", "marketing_opt_in", "valid_from", "valid_to", "is_current"
    )
