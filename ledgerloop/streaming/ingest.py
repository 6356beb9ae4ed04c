"""Ingest as a stream: uploads are checked, landed, catalogued and announced as they arrive.

An upload row arrives after all its lines, so each micro-batch of uploads joins the lines table.
New batch ids continue after the largest id in the catalog and in earlier micro-batches, in
upload_id order; the ingest log written by each micro-batch makes a replay skip uploads it has
already decided, so no upload is landed, catalogued or announced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.operators.ordering import global_rank
from ledgerloop.plans.ingest import apply_decisions, decide
from ledgerloop.session import new_run_dir
from ledgerloop.sources import landing
from ledgerloop.sources.tables import read_table, table_path
from ledgerloop.streaming.runner import read_stream, run

RESULT_COLUMNS = ["upload_id", "accepted", "reason", "rows_count", "batch_id"]


def ingest_micro_batch(spark: SparkSession, root: str, uploads: DataFrame, upload_lines: DataFrame,
                       catalog_max_id: int) -> None:
    done = landing.read_or_none(spark, f"{root}/ingest_log")
    catalog = landing.read_or_none(spark, f"{root}/catalog")
    new = uploads
    next_id = catalog_max_id
    if done is not None:
        new = new.join(done.select("upload_id"), "upload_id", "left_anti")
        next_id = max(next_id, int(done.agg(F.max("batch_id")).first()[0] or 0))
    if catalog is not None:
        next_id = max(next_id, int(catalog.agg(F.max("batch_id")).first()[0] or 0))
    decided = decide(new, upload_lines, 0)
    accepted = global_rank(decided.where("accepted").select("upload_id"), ["upload_id"])
    numbered = decided.drop("batch_id").join(accepted, "upload_id", "left").withColumn(
        "batch_id", F.lit(next_id).cast("long") + F.col("rank")).drop("rank")
    apply_decisions(spark, root, numbered, upload_lines)


def stream_ingest_uploads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest every upload as it arrives; the decisions written by the stream."""
    root = root or new_run_dir(spark, "stream-ingest")
    lines = read_table(spark, tables_dir, "upload_lines")
    catalog_max = int(read_table(spark, tables_dir, "batches").agg(F.max("id")).first()[0] or 0)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_micro_batch(spark, root, batch, lines, catalog_max)

    run(read_stream(spark, table_path(tables_dir, "uploads")), f"{root}/checkpoints/ingest", handle, None)
    return spark.read.parquet(f"{root}/ingest_log").select(*RESULT_COLUMNS)
