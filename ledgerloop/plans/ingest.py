"""Ingest jobs: check received uploads, parse their lines, land and catalogue accepted ones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.operators import validation as val
from ledgerloop.schema import INGEST_COLUMNS
from ledgerloop.session import cut_lineage, new_run_dir
from ledgerloop.sources import landing
from ledgerloop.sources.tables import read_table

ONLY_CSV = "Only CSV files are supported."
EMPTY_CLIENT = "client_id must not be empty."


def _checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return val.upload_checks(read_table(spark, tables_dir, "uploads"), read_table(spark, tables_dir, "upload_lines"))


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every upload's ingest verdict, row count and message."""
    return val.verdicts(_checks(spark, tables_dir)).select("upload_id", "is_valid", "rows_count", "message")


def missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns each input contract needs that an upload's header lacks."""
    return val.missing_by_contract(val.with_missing(read_table(spark, tables_dir, "uploads")))


def empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and the required columns whose every field is empty, per upload."""
    return _checks(spark, tables_dir).where("header IS NOT NULL").selectExpr(
        "upload_id", "n_lines AS rows_count", "empty_columns AS empty"
    )


def invalid_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and numeric column: non-null fields that are not numbers."""
    return val.invalid_numeric(_checks(spark, tables_dir))


def invalid_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and text column: whether a type-inferring reader would not read it as text."""
    return val.invalid_string(_checks(spark, tables_dir))


def invalid_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload and flag column: non-null fields that are not the number 0 or 1."""
    return val.invalid_binary(_checks(spark, tables_dir))


def read_transactions(spark: SparkSession, tables_dir: str, nrows: int | None = None) -> DataFrame:
    """Typed transaction rows from the raw lines of every readable upload (optionally line_no <= nrows)."""
    uploads = read_table(spark, tables_dir, "uploads").where("header IS NOT NULL").select("upload_id")
    lines = read_table(spark, tables_dir, "upload_lines")
    if nrows is not None:
        lines = lines.where(F.col("line_no") <= F.lit(int(nrows)))
    return val.typed_lines(lines.join(uploads, "upload_id", "left_semi"))


def decide(uploads: DataFrame, upload_lines: DataFrame, id_base: int) -> DataFrame:
    """Per upload: accepted, reason, rows_count and the new batch id (id_base + upload_id).

    Checks in order: a '.csv' name (any case), a valid file, a non-blank client id.
    """
    lines = upload_lines.join(uploads.select("upload_id"), "upload_id", "left_semi")  # not those handled before
    v = val.verdicts(val.upload_checks(uploads, lines))
    reason = (
        f"CASE WHEN NOT coalesce(lower(file_name) LIKE '%.csv', false) THEN '{ONLY_CSV}' "
        "WHEN NOT is_valid THEN message "
        f"WHEN client_id IS NULL OR client_id RLIKE '^\\\\s*$' THEN '{EMPTY_CLIENT}' END"
    )
    return v.selectExpr("*", f"{reason} AS reason").selectExpr(
        "upload_id", "client_id", "dataset_version", "file_name", "received_at",
        "reason IS NULL AS accepted", "reason",
        "CAST(IF(reason IS NULL, n_lines, 0) AS BIGINT) AS rows_count",
        f"IF(reason IS NULL, CAST({int(id_base)} AS BIGINT) + upload_id, CAST(NULL AS BIGINT)) AS batch_id",
    )


def batch_id_base(batches: DataFrame, uploads: DataFrame) -> int:
    """Offset that makes id_base + upload_id larger than every catalogued id."""
    b = batches.agg(F.max("id").alias("m")).first()["m"] or 0
    u = uploads.agg(F.min("upload_id").alias("m")).first()["m"]
    low = 1 if u is None else int(u)
    return int(b) + max(0, 1 - low)


def apply_decisions(spark: SparkSession, root: str, decisions: DataFrame, upload_lines: DataFrame) -> None:
    """Land, catalogue and announce the accepted uploads of ``decisions``, then log every decision.

    The log is written last: an upload whose decision is logged has been fully handled, and one
    interrupted earlier is handled again. Uploads already catalogued keep their batch id and lines.
    """
    import uuid

    attempt = uuid.uuid4().hex[:12]
    decisions = cut_lineage(decisions)
    catalog = landing.read_or_none(spark, f"{root}/catalog")
    accepted = decisions.where("accepted")
    if catalog is not None:
        done = catalog.select("upload_id", F.col("batch_id").alias("_catalogued"))
        decisions = decisions.join(done, "upload_id", "left").withColumn(
            "batch_id", F.coalesce("_catalogued", "batch_id")).drop("_catalogued")
        accepted = accepted.join(done, "upload_id", "left_anti")
    landing.land(spark, root, accepted, upload_lines, attempt)
    catalog_rows = accepted.selectExpr(
        "upload_id", "batch_id", "client_id", "dataset_version", "file_name",
        f"{landing.storage_path_sql(root, attempt)} AS storage_path",
        "rows_count", "'uploaded' AS status", "received_at AS created_at",
    )
    landing.append_catalog(spark, root, catalog_rows)
    landing.announce(spark, root, spark.read.parquet(f"{root}/catalog"))
    decisions.select(*LOG_COLUMNS).write.mode("append").parquet(f"{root}/ingest_log")


LOG_COLUMNS = ["upload_id", "client_id", "dataset_version", "file_name", "received_at", "accepted", "reason",
               "rows_count", "batch_id"]


def ingest(spark: SparkSession, root: str, uploads: DataFrame, upload_lines: DataFrame,
           id_base: int) -> DataFrame:
    """Decide uploads not decided before, then land, catalogue and announce; returns the log."""
    done = landing.read_or_none(spark, f"{root}/ingest_log")
    if done is not None:
        uploads = uploads.join(done.select("upload_id"), "upload_id", "left_anti")
    apply_decisions(spark, root, decide(uploads, upload_lines, id_base), upload_lines)
    return spark.read.parquet(f"{root}/ingest_log")


def ingest_uploads(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Accept valid CSV uploads, land and catalogue them, announce them; reject the rest."""
    root = root or new_run_dir(spark, "ingest")
    uploads = read_table(spark, tables_dir, "uploads")
    lines = read_table(spark, tables_dir, "upload_lines")
    base = batch_id_base(read_table(spark, tables_dir, "batches"), uploads)
    log = ingest(spark, root, uploads, lines, base)
    return log.select("upload_id", "accepted", "reason", "rows_count", "batch_id")


def batch_catalog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The catalog rows ingest appends for accepted uploads."""
    root = root or new_run_dir(spark, "ingest")
    ingest_uploads(spark, tables_dir, root)
    return spark.read.parquet(f"{root}/catalog").select(
        "upload_id", "batch_id", "client_id", "dataset_version", "file_name", "rows_count", "status", "created_at"
    )


def resent_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per upload: how many of its lines an earlier upload already held, and which one most of them came from."""
    uploads = read_table(spark, tables_dir, "uploads").select("upload_id", F.struct("received_at", "upload_id").alias("at"))
    text = F.to_json(F.struct(*INGEST_COLUMNS))  # leaves nulls out, so they differ from empty fields
    lines = read_table(spark, tables_dir, "upload_lines").select("upload_id", F.sha2(text, 256).alias("line")).groupBy("upload_id", "line").agg(
        F.count(F.lit(1)).alias("n")).join(uploads, "upload_id")
    first = lines.groupBy("line").agg(F.min("at").alias("first"))
    held = lines.join(first, "line").groupBy("upload_id", "at", "first").agg(F.sum("n").alias("n"))
    earlier = "first < at"
    source = F.expr(f"min_by(IF({earlier}, first.upload_id, NULL), IF({earlier}, struct(-n, first), NULL))")
    found = held.groupBy("upload_id").agg(
        F.sum("n").alias("lines_count"), F.expr(f"sum(IF({earlier}, n, 0))").alias("repeated_lines"), source.alias("source_upload_id"))
    return uploads.join(found, "upload_id", "left").select(
        "upload_id", F.coalesce("lines_count", F.lit(0)).alias("lines_count"), F.coalesce("repeated_lines", F.lit(0)).alias("repeated_lines"),
        "source_upload_id")


def late_rows(spark: SparkSession, tables_dir: str, max_delay_hours: int = 24, root: str | None = None) -> DataFrame:
    """Per catalogued batch, how many of its rows are more than ``max_delay_hours`` older than the batch.

    Steps count hours from the start of 2024-03. The late rows themselves are written unchanged under ``root``.
    """
    path = f"{root or new_run_dir(spark, 'late')}/late_rows"
    first = int(datetime(2024, 3, 1, tzinfo=timezone.utc).timestamp()) * 1_000_000
    hour = F.floor((F.unix_micros("created_at") - first) / 3_600_000_000).cast("long") + 1
    hours = read_table(spark, tables_dir, "batches").select(F.col("id").alias("batch_id"), hour.alias("batch_hour"))
    txns = read_table(spark, tables_dir, "txns")
    late = F.coalesce(F.col("step") < F.col("batch_hour") - max_delay_hours, F.lit(False))
    txns.join(hours, "batch_id").where(late).select(*txns.columns).write.parquet(path)
    sizes = txns.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_count"))
    found = spark.read.parquet(path).groupBy("batch_id").agg(F.count(F.lit(1)).alias("late_rows"), F.min("step").alias("earliest_step"))
    return hours.join(sizes, "batch_id", "left").join(found, "batch_id", "left").fillna(0, ["rows_count", "late_rows"]).select(
        "batch_id", "batch_hour", "rows_count", "late_rows", "earliest_step")
