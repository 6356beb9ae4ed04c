"""Reading documents and keeping intermediate tables."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from ledgerloop.session import new_run_dir
from ledgerloop.sources.tables import read_table

BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000


def small_batches(spark: SparkSession) -> None:
    """Texts can be long: from now on the session's Python workers get at most ``BATCH_ROWS`` rows at a time."""
    if not 0 < int(spark.conf.get(BATCH_KEY)) <= BATCH_ROWS:
        spark.conf.set(BATCH_KEY, str(BATCH_ROWS))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    small_batches(spark)
    return read_table(spark, tables_dir, "documents")


def free_shuffles(spark: SparkSession) -> None:
    """Spark deletes a finished step's shuffle files once the driver has collected the step's objects; ask for that now."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a new folder under the shared one, compressed, and read from there.

    Later steps don't compute them again, also if executors are lost.
    """
    free_shuffles(df.sparkSession)
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
