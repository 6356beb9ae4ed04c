"""Lifecycle messages read as a stream: parsed, checked, routed, with rejects kept.

Each micro-batch appends its parsed messages, its rejects and its accepted events (partitioned by
event type) under its micro-batch id; a replay after a restart finds them written and adds
nothing. Whether a message repeats an earlier one (same queue and body, smaller msg_id) is decided
over everything written, so the flag does not depend on how deliveries were cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.operators.operations import parse_messages
from ledgerloop.session import new_run_dir
from ledgerloop.sources.tables import table_path
from ledgerloop.streaming.runner import read_micro_batch, read_stream, read_written, run, write_micro_batch

EVENT_COLUMNS = ["msg_id", "event_type", "batch_id", "dataset_version", "client_id", "job_id", "model_version",
                 "mlflow_run_id", "primary_metric", "model_path", "service", "reason", "accepted", "reject_reason",
                 "duplicate"]


def with_redeliveries(parsed: DataFrame) -> DataFrame:
    """Mark messages whose queue and body an earlier msg_id already carried.

    Bodies are compared through a 256-bit digest, so the aggregation shuffles fixed-size keys; the
    first msg_id per (queue, digest) is a partial aggregate, cheap even when one body repeats often.
    """
    keyed = parsed.withColumn("_digest", F.sha2(F.col("body"), 256))
    first = keyed.groupBy("queue", "_digest").agg(F.min("msg_id").alias("_first"))
    return keyed.join(first, ["queue", "_digest"]).withColumn("duplicate", F.col("msg_id") > F.col("_first")).drop(
        "_digest", "_first")


def stream_lifecycle_events(spark: SparkSession, tables_dir: str, root: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Every lifecycle message parsed and checked as the messages stream in; rejects and routes kept.

    ``max_files`` limits how many new files a micro-batch takes.
    """
    root = root or new_run_dir(spark, "events")

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch)
        write_micro_batch(parsed, f"{root}/parsed", batch_id)
        mine = read_micro_batch(spark, f"{root}/parsed", batch_id)
        write_micro_batch(mine.where("NOT accepted"), f"{root}/rejects", batch_id)
        write_micro_batch(mine.where("accepted"), f"{root}/routed", batch_id, by=("event_type",))

    run(read_stream(spark, table_path(tables_dir, "bus_messages"), max_files), f"{root}/checkpoints/events", handle)
    parsed = read_written(spark, f"{root}/parsed")
    if parsed is None:
        parsed = parse_messages(spark.read.parquet(table_path(tables_dir, "bus_messages")).limit(0))
    return with_redeliveries(parsed).select(*EVENT_COLUMNS)
