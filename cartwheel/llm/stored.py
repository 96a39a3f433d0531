"""Cutting a long job into steps."""

from pyspark.sql import DataFrame

from cartwheel.sources.store import storage_root

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read from there.

    All executors share that folder, so the step survives the loss of any of
    them.  The shuffle files that led to it are removed at once.
    """
    spark = df.sparkSession
    storage_root(spark)  # names a checkpoint folder where the session has none
    before = spark.conf.get(CLEAN_UP, None)
    spark.conf.set(CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(CLEAN_UP)
        else:
            spark.conf.set(CLEAN_UP, before)
