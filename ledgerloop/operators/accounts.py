"""What is known of accounts across all batches: their transactions of the hours before, and rings of fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloop.operators.components import connected
from ledgerloop.session import cut_lineage

#: Amounts are summed as decimals, so that sums don't depend on the order of rows.
EXACT = "decimal(30,6)"


def exact_amount(amount: Column) -> Column:
    """The amount as a decimal; missing and infinite ones, and those beyond 24 digits, add nothing."""
    return F.coalesce(amount.try_cast(EXACT), F.lit(0).cast(EXACT))


def _hourly(txns: DataFrame, name: str) -> DataFrame:
    """Rows and amount of each account and hour. However busy an account is, it has one row an hour from here on."""
    named = txns.where(F.col(name).isNotNull() & F.col("step").isNotNull())
    return named.groupBy(F.col(name).alias("account"), "step").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_amount(F.col("amount"))).alias("total"))


def _sender_changes(txns: DataFrame, hours: int) -> DataFrame:
    """By how many the different senders in a receiver's window grow or shrink at a step.

    A sender seen at hour t counts from t + 1 to t + hours, or until its next hour takes over. So the number of
    different senders is a running sum of changes, and no set of senders is ever gathered.
    """
    seen = txns.where("nameDest IS NOT NULL AND nameOrig IS NOT NULL AND step IS NOT NULL").select(
        F.col("nameDest").alias("account"), "nameOrig", "step").distinct()
    later = F.lead("step").over(Window.partitionBy("account", "nameOrig").orderBy("step"))
    spans = seen.select("account", (F.col("step") + 1).alias("begin"), (F.least(F.col("step") + hours, later) + 1).alias("end"))
    change = F.explode(F.array(F.struct(F.col("begin").alias("step"), F.lit(1).alias("by")), F.struct(F.col("end").alias("step"), F.lit(-1).alias("by"))))
    return spans.select("account", change.alias("c")).groupBy("account", "c.step").agg(F.sum("c.by").alias("change"))


def with_history(txns: DataFrame, hours: int = 24) -> DataFrame:
    """Each transaction with what its sender sent and its receiver received in the ``hours`` before its own.

    A missing name leaves its side's columns null, a missing step all of them; no transaction is lost or repeated.
    """
    if hours < 1:
        raise ValueError("hours must be at least 1")
    txns = txns.withColumn("step", F.col("step").cast("long"))
    before = Window.partitionBy("account").orderBy("step").rangeBetween(-hours, -1)
    so_far = Window.partitionBy("account").orderBy("step").rangeBetween(Window.unboundedPreceding, 0)
    count = F.coalesce(F.sum("n").over(before), F.lit(0))
    amount = F.round(F.coalesce(F.sum("total").over(before), F.lit(0)), 2).cast("double")
    sent = _hourly(txns, "nameOrig").select(
        F.col("account").alias("nameOrig"), "step", count.alias("sent_count"), amount.alias("sent_amount"))
    steps = _hourly(txns, "nameDest").withColumn("change", F.lit(0).cast("long")).unionByName(
        _sender_changes(txns, hours), allowMissingColumns=True)
    received = steps.select(
        F.col("account").alias("nameDest"), "step", "n", count.alias("received_count"), amount.alias("received_amount"),
        F.sum("change").over(so_far).alias("received_senders")).where("n IS NOT NULL").drop("n")
    return txns.join(sent, ["nameOrig", "step"], "left").join(received, ["nameDest", "step"], "left")


def rings(txns: DataFrame) -> DataFrame:
    """Accounts that transactions link, directly or through others, with the size of their ring.

    A row with one missing name counts for the named account; one without names is left out.
    """
    rows = txns.select("nameOrig", "nameDest", exact_amount(F.col("amount")).alias("amount"))
    sides = F.explode(F.array(
        F.struct(F.coalesce("nameOrig", "nameDest").alias("account"), F.lit(1).alias("n"), F.col("amount")),
        F.struct(F.coalesce("nameDest", "nameOrig").alias("account"), F.lit(0).alias("n"), F.lit(0).cast(EXACT).alias("amount"))))
    # Each row counts at one of its accounts, so ring totals are plain sums over accounts.
    accounts = rows.select(sides.alias("s")).select("s.*").where("account IS NOT NULL").groupBy("account").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    links = rows.where("nameOrig IS NOT NULL AND nameDest IS NOT NULL").select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"))
    roots = connected(links).withColumnRenamed("node", "account")
    placed = cut_lineage(accounts.join(roots, "account", "left").withColumn("ring_id", F.coalesce("root", "account")))
    totals = placed.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("ring_accounts"), F.sum("n").alias("ring_frauds"), F.round(F.sum("amount"), 2).cast("double").alias("ring_amount"))
    return placed.select("account", "ring_id").join(totals, "ring_id").select("account", "ring_id", "ring_accounts", "ring_frauds", "ring_amount")
