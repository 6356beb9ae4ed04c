"""Reading the platform's tables from a folder of parquet files.

Each table is one parquet dataset named ``<table>.parquet`` under the folder. Reads are lazy, so
Catalyst pushes filters and column selections of every job into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.functions.parsing import nan_to_null
from ledgerloop.session import keep_methods_compilable

TXN_DOUBLE_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table as it is stored. Jobs over it run with methods that the JVM compiles, whatever session they get."""
    keep_methods_compilable(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction rows with NaN turned into null at the scan."""
    return clean_txns(read_table(spark, tables_dir, "txns"))


def clean_txns(txns: DataFrame) -> DataFrame:
    """NaN in a money column means missing; make it null so every aggregate skips it."""
    return txns.withColumns({c: nan_to_null(F.col(c)) for c in TXN_DOUBLE_COLUMNS if c in txns.columns})


def read_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batches")


def smallest_batch_id(batches: DataFrame) -> int:
    """The default reference batch: the smallest catalogued id (one aggregate row)."""
    row = batches.agg(F.min("id").alias("m")).first()
    if row is None or row["m"] is None:
        raise ValueError("the batch catalog is empty")
    return int(row["m"])
