"""Model registry as an append-only log: versions, promotion history and the champion over time.

Registration order is (registered_at, reg_id). A registration is promoted when it is the first or
its primary metric is strictly greater than every earlier one; the champion at time t is the last
promoted registration with registered_at <= t. Status: 'best' for the last promoted, 'archived'
for earlier promoted ones, 'validated' for the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloop.operators.ordering import asof_last, global_rank, running_max_before
from ledgerloop.session import cut_lineage

BROADCAST_PROMOTIONS = 5_000
ORDER = ["registered_at", "reg_id"]


def version_sql(rank: str) -> str:
    """'v' plus the 1-based registration rank, zero-padded to three digits (v1000 past 999)."""
    return f"format_string('v%03d', {rank})"


def with_versions(registrations: DataFrame) -> DataFrame:
    return global_rank(registrations, ORDER, name="reg_rank").withColumn(
        "model_version", F.expr(version_sql("reg_rank"))
    )


def with_promotions(registrations: DataFrame) -> DataFrame:
    """Registrations with model_version, promoted and status."""
    ranked = running_max_before(with_versions(registrations), ORDER, "primary_metric", name="_prev_max")
    ranked = ranked.withColumn("promoted", F.expr("_prev_max IS NULL OR primary_metric > _prev_max")).drop("_prev_max")
    last = ranked.where("promoted").agg(F.max("reg_rank").alias("m")).first()["m"]
    last = -1 if last is None else int(last)
    return ranked.withColumn(
        "status",
        F.expr(f"CASE WHEN promoted AND reg_rank = {last} THEN 'best' WHEN promoted THEN 'archived' ELSE 'validated' END"),
    )


def champion_asof(left: DataFrame, time_col: str, promotions: DataFrame,
                  values: tuple[str, ...] = ("reg_id", "model_version", "training_batch_id")) -> DataFrame:
    """Each left row with the champion registration at ``time_col`` (nulls before the first).

    Each promotion beats every metric before it, so there are few: up to ``BROADCAST_PROMOTIONS``
    are sent to the left rows as validity intervals, and the left side isn't shuffled. More of them
    are matched by a bucketed as-of scan.
    """
    promoted = cut_lineage(promotions.where("promoted").select("registered_at", F.col("reg_id").alias("_order"), *[
        F.col(v).alias(f"champion_{v}") for v in values]))
    names = [f"champion_{v}" for v in values]
    if promoted.count() > BROADCAST_PROMOTIONS:
        return asof_last(left, promoted, [], time_col, "registered_at", ["_order"], names)
    until = F.lead("registered_at").over(Window.orderBy("registered_at", "_order"))
    spans = promoted.select(F.col("registered_at").alias("_from"), until.alias("_until"), *names)
    valid = (F.col(time_col) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(time_col) < F.col("_until")))
    return left.join(F.broadcast(spans), valid, "left").drop("_from", "_until")
