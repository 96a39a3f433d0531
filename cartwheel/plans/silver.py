"""Silver layer: cleaned tables written as Parquet, CSV exports and their footprint.

Each ``clean_*`` query cleans one raw table, writes the silver Parquet table
(replacing the previous one) and returns the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import formatted_timestamp, lenient_timestamp
from cartwheel.operators import cleaning
from cartwheel.sources.csv import read_csv_exact, write_csv
from cartwheel.sources.store import VersionedTable, fixed_folder, fresh_folder, replace_table
from cartwheel.sources.tables import ShopTables

# Raw table -> short name used by exports.
EXPORT_NAMES = {
    "shop_customers": "customers",
    "shop_orders": "orders",
    "order_items": "order_items",
    "products": "products",
    "web_events": "events",
    "web_sessions": "sessions",
}


def cleaned(spark: SparkSession, data_dir: str, raw_table: str) -> DataFrame:
    """The cleaned version of one raw table, not yet stored."""
    _, cleaner = cleaning.CLEANERS[raw_table]
    return cleaner(ShopTables(spark, data_dir).read(raw_table))


def store_cleaned(spark: SparkSession, data_dir: str, raw_table: str, out_dir: str) -> DataFrame:
    """Clean one raw table, replace ``<out_dir>/<silver name>`` with it and read it back."""
    silver_name, _ = cleaning.CLEANERS[raw_table]
    return replace_table(cleaned(spark, data_dir, raw_table), f"{out_dir.rstrip('/')}/{silver_name}")


def _clean_query(raw_table: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return store_cleaned(spark, data_dir, raw_table, fixed_folder(spark, "silver", data_dir))

    return run


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned customers, written as the silver ``cleaned_customers`` table."""
    return _clean_query("shop_customers")(spark, data_dir)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned orders, written as the silver ``cleaned_orders`` table."""
    return _clean_query("shop_orders")(spark, data_dir)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned products, written as the silver ``cleaned_products`` table."""
    return _clean_query("products")(spark, data_dir)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order lines, written as the silver ``cleaned_order_items`` table."""
    return _clean_query("order_items")(spark, data_dir)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned clickstream events, written as the silver ``cleaned_events`` table."""
    return _clean_query("web_events")(spark, data_dir)


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions, written as the silver ``cleaned_sessions`` table."""
    return _clean_query("web_sessions")(spark, data_dir)


def export_clean_csv_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the six cleaned tables as headered CSV folders under ``out_dir``.

    Each export replaces the one before it whole; :meth:`VersionedTable.location`
    names its folder.  Returns ``(table_name, row_count)`` counted
    from the folders as read back, so the count is of what was stored.
    """
    counts = []
    for raw_table, short in EXPORT_NAMES.items():
        df = cleaned(spark, data_dir, raw_table)
        path = VersionedTable(spark, f"{out_dir.rstrip('/')}/{short}").switch(lambda new, df=df: write_csv(df, new))
        counts.append(read_csv_exact(spark, path, df.schema).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(short).alias("table_name"), "row_count"
        ))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six cleaned tables as CSV, replacing the last export; one row count per table."""
    return export_clean_csv_to(spark, data_dir, fixed_folder(spark, "csv-export", data_dir))


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored size of each cleaned table as CSV and as Parquet, in KiB.

    Sizes are the bytes of the data files written, read through Spark's
    ``binaryFile`` source so the measurement works on any shared file system.
    """
    root = fresh_folder(spark, "footprint")
    frames = []
    for raw_table, short in EXPORT_NAMES.items():
        df = cleaned(spark, data_dir, raw_table)
        csv_path = f"{root}/csv/{short}"
        parquet_path = f"{root}/parquet/{short}"
        write_csv(df, csv_path)
        df.write.parquet(parquet_path)
        for fmt, path, glob in [("csv", csv_path, "*.csv"), ("parquet", parquet_path, "*.parquet")]:
            files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("length")
            frames.append(
                files.agg((F.sum("length").cast("double") / F.lit(1024.0)).alias("size_kb")).select(
                    F.lit(short).alias("table_name"), F.lit(fmt).alias("format"), "size_kb"
                )
            )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def order_times_by_format(
    spark: SparkSession, data_dir: str, formats: tuple[str, ...] = ("MM/dd/yyyy HH:mm",)
) -> DataFrame:
    """Every order's time, read as ISO text or else in the first of the declared formats that it matches."""
    text = F.col("order_time")
    placed = F.coalesce(lenient_timestamp(text), *(formatted_timestamp(text, form) for form in formats))
    return ShopTables(spark, data_dir).orders.select("order_id", "order_time", placed.alias("placed_at"))


def unread_order_times(times: DataFrame) -> int:
    """How many texts of :func:`order_times_by_format` match no format."""
    return times.where(F.col("order_time").isNotNull() & F.col("placed_at").isNull()).count()
