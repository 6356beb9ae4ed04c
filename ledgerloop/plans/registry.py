"""Catalog, registry and job jobs: latest batches, request resolution, versions, promotion, lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerloop.operators.registry import champion_asof, with_promotions, with_versions
from ledgerloop.schema import TXN_COLUMNS
from ledgerloop.session import new_run_dir
from ledgerloop.sources.tables import read_batches, read_table, read_txns


def latest_batch(spark: SparkSession, tables_dir: str, status: str = "uploaded") -> DataFrame:
    """Newest batch with the status per dataset version, plus one overall row (version null)."""
    b = read_batches(spark, tables_dir).where(F.col("status") == status)
    key = F.struct("created_at", "id")
    per = b.groupBy("dataset_version").agg(F.max_by("id", key).alias("batch_id"), F.max_by("created_at", key).alias("created_at"))
    overall = b.agg(F.max_by("id", key).alias("batch_id"), F.max_by("created_at", key).alias("created_at")).where(
        "batch_id IS NOT NULL").select(F.lit(None).cast("string").alias("dataset_version"), "batch_id", "created_at")
    return per.where("dataset_version IS NOT NULL").unionByName(overall)


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """v001, v002, ... in registration order."""
    return with_versions(read_table(spark, tables_dir, "registrations")).select("reg_id", "registered_at", "model_version")


def lookup_models(spark: SparkSession, tables_dir: str, model_version: str | None = None) -> DataFrame:
    """The champion, or a requested version, with its artifact paths; an unknown version fails."""
    reg = with_promotions(read_table(spark, tables_dir, "registrations"))
    pick = reg.where("status = 'best'") if model_version is None else reg.where(F.col("model_version") == model_version)
    out = pick.select("model_version", "reg_id", "training_batch_id", "dataset_version", "primary_metric",
                      "model_path", "metrics_path").cache()
    if out.count() == 0:
        out.unpersist()
        raise LookupError(f"unknown model version: {model_version or 'no champion'}")
    return out


def active_model_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The champion at each scoring request's arrival time (nulls before the first model)."""
    reqs = read_table(spark, tables_dir, "predict_requests").select("request_id", "received_at")
    promos = with_promotions(read_table(spark, tables_dir, "registrations"))
    return champion_asof(reqs, "received_at", promos, ("reg_id", "model_version")).selectExpr(
        "request_id", "received_at", "champion_reg_id AS reg_id", "champion_model_version AS model_version"
    )


def load_batch(spark: SparkSession, tables_dir: str, batch_ids: list[int] | None = None) -> DataFrame:
    """Landed rows of the requested catalogued batches (default all); unknown ids fail the job."""
    batches = read_batches(spark, tables_dir).select(F.col("id").alias("batch_id"))
    txns = read_table(spark, tables_dir, "txns")
    if batch_ids is None:
        return txns.join(batches, "batch_id", "left_semi").select(*TXN_COLUMNS)
    wanted = spark.createDataFrame([(int(b),) for b in batch_ids], "batch_id long")
    unknown = [r["batch_id"] for r in wanted.join(batches, "batch_id", "left_anti").collect()]
    if unknown:
        raise LookupError(f"batch ids not in the catalog: {sorted(unknown)}")
    return txns.where(F.col("batch_id").isin([int(b) for b in batch_ids])).select(*TXN_COLUMNS)


def lineage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disagreements between catalog, landed rows, jobs and registered models, one row per finding."""
    batches = read_batches(spark, tables_dir)
    landed = read_table(spark, tables_dir, "txns").groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed"))
    ev = read_table(spark, tables_dir, "job_events")
    reg = read_table(spark, tables_dir, "registrations")
    cat = batches.select(F.col("id").alias("batch_id"), "rows_count")
    joined = cat.join(landed, "batch_id", "full")
    mismatch = joined.where("rows_count <> coalesce(landed, 0)").selectExpr(
        "'rows_mismatch' AS check", "CAST(batch_id AS STRING) AS entity",
        "concat('catalog=', rows_count, ' landed=', coalesce(landed, 0)) AS detail")
    unlanded = joined.where("rows_count IS NOT NULL AND landed IS NULL").selectExpr(
        "'unlanded_batch' AS check", "CAST(batch_id AS STRING) AS entity", "CAST(NULL AS STRING) AS detail")
    orphan = joined.where("rows_count IS NULL").selectExpr(
        "'orphan_rows' AS check", "CAST(batch_id AS STRING) AS entity", "CAST(NULL AS STRING) AS detail")
    ids = cat.select("batch_id")
    model_unknown = reg.join(ids.withColumnRenamed("batch_id", "training_batch_id"), "training_batch_id", "left_anti").selectExpr(
        "'model_unknown_batch' AS check", "CAST(reg_id AS STRING) AS entity", "CAST(NULL AS STRING) AS detail")
    job_unknown = ev.where("batch_id IS NOT NULL").select("job_id", "batch_id").distinct().join(
        ids, "batch_id", "left_anti").select("job_id").distinct().selectExpr(
        "'job_unknown_batch' AS check", "job_id AS entity", "CAST(NULL AS STRING) AS detail")
    run_without = ev.where("run_id IS NOT NULL").select("run_id").distinct().join(
        reg.where("run_id IS NOT NULL").select("run_id"), "run_id", "left_anti").selectExpr(
        "'run_without_model' AS check", "run_id AS entity", "CAST(NULL AS STRING) AS detail")
    model_without = reg.join(ev.where("run_id IS NOT NULL").select("run_id").distinct(), "run_id", "left_anti").selectExpr(
        "'model_without_job' AS check", "CAST(reg_id AS STRING) AS entity", "CAST(NULL AS STRING) AS detail")
    out = mismatch
    for part in (unlanded, orphan, model_unknown, job_unknown, run_without, model_without):
        out = out.unionByName(part)
    return out
