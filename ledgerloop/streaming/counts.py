"""Lifecycle counts kept up to date as job writes, registrations and requests stream in.

Job writes and scoring requests are counted with stateful streaming aggregations (exact repeats of
a job write are dropped with streaming deduplication first); their state holds one row per
distinct job write and one per (kind, status). Registrations are appended per micro-batch, since
a model's status at registration depends on every earlier registration; the registry is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.operators.registry import with_promotions
from ledgerloop.plans.operations import PREDICT_PATH
from ledgerloop.session import new_run_dir
from ledgerloop.sources.tables import table_path
from ledgerloop.streaming.runner import read_latest, read_stream, read_written, run, write_micro_batch


def _complete_sink(path: str):
    """Each micro-batch restates the whole aggregate; it is appended under the micro-batch id."""
    def handle(df: DataFrame, batch_id: int) -> None:
        write_micro_batch(df, path, batch_id)
    return handle


def stream_lifecycle_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """(kind, status, n) over everything that has streamed in, equal to the batch counts."""
    root = root or new_run_dir(spark, "stream-counts")
    jobs = read_stream(spark, table_path(tables_dir, "job_events"))
    job_counts = jobs.where("status IN ('queued', 'completed', 'failed')").dropDuplicates().groupBy("status").agg(
        F.count(F.lit(1)).alias("n")).select(F.lit("training_jobs").alias("kind"), "status", "n")
    (job_counts.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoints/jobs")
     .foreachBatch(_complete_sink(f"{root}/job_counts")).trigger(availableNow=True).start().awaitTermination())

    http = read_stream(spark, table_path(tables_dir, "http_requests"))
    pred_counts = http.where(f"method = 'POST' AND path = '{PREDICT_PATH}'").selectExpr(
        "IF(coalesce(status < 400, false), 'predictions', 'prediction_errors') AS kind",
        "IF(coalesce(status < 400, false), 'ok', 'error') AS status",
    ).groupBy("kind", "status").agg(F.count(F.lit(1)).alias("n"))
    (pred_counts.writeStream.outputMode("complete").option("checkpointLocation", f"{root}/checkpoints/predictions")
     .foreachBatch(_complete_sink(f"{root}/prediction_counts")).trigger(availableNow=True).start().awaitTermination())

    regs_path = f"{root}/registrations"
    run(read_stream(spark, table_path(tables_dir, "registrations")), f"{root}/checkpoints/registrations",
        lambda df, b: write_micro_batch(df, regs_path, b), None)

    parts = []
    for path in (f"{root}/job_counts", f"{root}/prediction_counts"):
        df = read_latest(spark, path)
        if df is not None:
            parts.append(df.select("kind", "status", "n"))
    regs = read_written(spark, regs_path)
    if regs is not None:
        parts.append(with_promotions(regs).selectExpr("IF(promoted, 'best', 'validated') AS status").groupBy(
            "status").agg(F.count(F.lit(1)).alias("n")).select(F.lit("models_registered").alias("kind"), "status", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
