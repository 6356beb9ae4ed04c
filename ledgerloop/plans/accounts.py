"""Jobs that follow accounts across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloop.operators import accounts
from ledgerloop.sources.tables import read_txns


def account_history(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """Every transaction with its sender's and its receiver's activity in the hours before, across all batches.

    Single rows hardly tell fraud apart; a burst of payments into one account does.
    """
    txns = read_txns(spark, tables_dir).select("batch_id", "line_no", "step", "nameOrig", "nameDest", "amount")
    return accounts.with_history(txns, hours).select(
        "batch_id", "line_no", "sent_count", "sent_amount", "received_count", "received_amount", "received_senders")


def fraud_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts linked by fraudulent transactions, grouped into whole rings for investigators."""
    return accounts.rings(read_txns(spark, tables_dir).where("isFraud = 1"))
