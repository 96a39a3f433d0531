"""Structured Streaming jobs over files landing in a folder.

Raw records arrive as Parquet files in a landing folder.  Two kinds of jobs
run on them, each with its own checkpoint so a stopped job resumes where it
left off without losing or repeating rows:

* **Cleaning streams** apply the row-by-row cleaning rules and drop rows equal
  to any row already written, however far apart they arrive.  The state store
  keeps 16 bytes for each distinct row (use the RocksDB state store provider for
  large tables).  Output is appended to a
  silver Parquet folder by Spark's exactly-once file sink.
* **Aggregating streams** read a silver folder as a stream, keep running
  totals per key in state (update mode) and upsert each micro-batch's changed
  keys into a versioned table.  Totals are absolute, not increments, so
  replaying a micro-batch after a failure writes the same values again.

Every job here runs with ``availableNow``: it processes everything that has
landed, in bounded micro-batches, then stops, which suits a scheduled run;
the same builders work with a processing-time trigger for a continuous job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import cents, cents_to_usd, row_digest
from cartwheel.operators import cleaning, clickstream, incremental
from cartwheel.sources.store import VersionedTable, key_range


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of a landing folder, a bounded number per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _run(writer) -> None:
    """Run a stream over everything landed so far, in bounded micro-batches, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def clean_to_silver(
    stream: DataFrame,
    prepare,
    silver_dir: str,
    checkpoint_dir: str,
) -> None:
    """Clean a raw stream row by row, drop repeats of earlier rows, append to ``silver_dir``."""
    cleaned = prepare(stream)
    cleaned = cleaned.withColumn("_digest", row_digest(cleaned)).dropDuplicates(["_digest"]).drop("_digest")
    writer = (
        cleaned.writeStream.format("parquet")
        .option("path", silver_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    _run(writer)


def clean_events_stream(spark, landing_dir, silver_dir, checkpoint_dir, files_per_batch=1) -> DataFrame:
    """Clean landed events into the silver events folder; returns the silver table."""
    from cartwheel.sources.tables import RAW_SCHEMAS

    stream = read_landing(spark, landing_dir, RAW_SCHEMAS["web_events"], files_per_batch)
    clean_to_silver(stream, cleaning.prepare_events, silver_dir, checkpoint_dir)
    return spark.read.parquet(silver_dir)


def clean_orders_stream(spark, landing_dir, silver_dir, checkpoint_dir, files_per_batch=1) -> DataFrame:
    """Clean landed orders into the silver orders folder; returns the silver table."""
    from cartwheel.sources.tables import RAW_SCHEMAS

    stream = read_landing(spark, landing_dir, RAW_SCHEMAS["shop_orders"], files_per_batch)
    clean_to_silver(stream, cleaning.prepare_orders, silver_dir, checkpoint_dir)
    return spark.read.parquet(silver_dir)


def _silver_stream(spark: SparkSession, silver_dir: str, files_per_batch: int | None) -> DataFrame:
    """Stream a silver folder, by default about as much per micro-batch as one cleaning micro-batch wrote.

    A cleaning micro-batch writes a file per shuffle partition, however few rows it has.
    """
    files = files_per_batch or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_landing(spark, silver_dir, spark.read.parquet(silver_dir).schema, files)


def upsert_running_totals(totals: DataFrame, key: str, bucket: Column, table_root: str, checkpoint_dir: str) -> None:
    """Upsert the keys a running aggregation changed in each micro-batch into a versioned table.

    Only the buckets of the changed keys are rewritten.
    """
    table = VersionedTable(totals.sparkSession, table_root, bucket)

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = table.last_commit()
        if last is not None and last["marker"] is not None and int(last["marker"]) >= batch_id:
            return  # this micro-batch was committed before a restart
        table.upsert(batch, lambda stored, changed: incremental.upsert_by_key(stored, changed, key), str(batch_id))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    _run(writer)


def current_table(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    table = VersionedTable(spark, table_root).current()
    return table if table is not None else spark.createDataFrame([], schema)


def daily_sales_stream(spark, silver_orders_dir, table_root, checkpoint_dir, files_per_batch=None) -> DataFrame:
    """Keep revenue per order date current from the silver orders stream.

    A late order updates its own date's total whenever it arrives.
    """
    orders = _silver_stream(spark, silver_orders_dir, files_per_batch)
    totals = (
        orders.where(F.col("order_time").isNotNull())
        .groupBy(F.to_date("order_time").alias("date"))
        .agg(F.sum(cents(F.col("total_usd"))).alias("_cents"))
    )
    upsert_running_totals(totals, "date", F.year("date"), table_root, checkpoint_dir)
    stored = current_table(spark, table_root, "date date, _cents bigint")
    return stored.select("date", cents_to_usd(F.col("_cents")).alias("daily_sales"))


def product_views_stream(spark, silver_events_dir, table_root, checkpoint_dir, files_per_batch=None) -> DataFrame:
    """Keep page views per product current; returns the ten most viewed."""
    events = _silver_stream(spark, silver_events_dir, files_per_batch)
    totals = (
        events.where(F.col("event_type") == F.lit(clickstream.PAGE_VIEW))
        .groupBy("product_id")
        .agg(F.count("event_id").alias("views"))
    )
    upsert_running_totals(totals, "product_id", key_range("product_id"), table_root, checkpoint_dir)
    return clickstream.top_viewed(current_table(spark, table_root, "product_id bigint, views bigint"), 10)


def session_kpis_stream(spark, silver_events_dir, table_root, checkpoint_dir, files_per_batch=None) -> DataFrame:
    """Keep per-session event counts current; returns total sessions and bounce rate."""
    events = _silver_stream(spark, silver_events_dir, files_per_batch)
    totals = (
        events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count("event_id").alias("event_count"))
    )
    upsert_running_totals(totals, "session_id", key_range("session_id"), table_root, checkpoint_dir)
    per_session = current_table(spark, table_root, "session_id bigint, event_count bigint")
    return per_session.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.try_divide(
            F.lit(100.0) * F.count_if(F.col("event_count") == 1), F.count(F.lit(1)).cast("double")
        ).alias("bounce_rate"),
    )


def orders_upsert_stream(spark, landing_dir, table_root, checkpoint_dir, files_per_batch=1) -> DataFrame:
    """Upsert landed order records by ``order_id``; a record never replaces a newer one."""
    from cartwheel.sources.tables import RAW_SCHEMAS

    stream = read_landing(spark, landing_dir, RAW_SCHEMAS["shop_orders"], files_per_batch)

    table = VersionedTable(spark, table_root, key_range("order_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        last = table.last_commit()
        if last is not None and last["marker"] is not None and int(last["marker"]) >= batch_id:
            return
        updates = incremental.latest_per_key(batch, "order_id", "ingestion_timestamp")
        table.upsert(
            updates,
            lambda stored, new: incremental.upsert_not_older(stored, new, "order_id", "ingestion_timestamp"),
            str(batch_id),
        )

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply)
    _run(writer)
    return current_table(spark, table_root, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMAS["shop_orders"]))
