"""Drift jobs over a folder of platform tables.

Each job reads ``txns`` (and ``batches`` where it needs the catalog) from ``tables_dir`` and
compares every landed batch with a reference batch, by default the smallest catalogued id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloop.operators import drift
from ledgerloop.operators.features import feature_frame
from ledgerloop.session import cut_lineage
from ledgerloop.sources.tables import read_batches, read_txns, smallest_batch_id


def _reference(spark: SparkSession, tables_dir: str, ref_batch_id: int | None) -> int:
    return ref_batch_id if ref_batch_id is not None else smallest_batch_id(read_batches(spark, tables_dir))


def _landed_reference(spark: SparkSession, tables_dir: str, ref_batch_id: int | None) -> int | None:
    """The given batch, else the smallest that has rows, whatever the catalog holds."""
    return ref_batch_id if ref_batch_id is not None else read_txns(spark, tables_dir).agg(F.min("batch_id")).first()[0]


def single_reference_run(
    spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None, bins: int = drift.DEFAULT_BINS
) -> drift.DriftRun:
    """Every batch in txns against one reference batch."""
    ref = _reference(spark, tables_dir, ref_batch_id)
    features = feature_frame(read_txns(spark, tables_dir))
    return drift.DriftRun(features, reference=ref, bins=bins)


def drift_bins(spark: SparkSession, tables_dir: str, bins: int = drift.DEFAULT_BINS) -> DataFrame:
    """Equal-width bin edges per batch and numeric feature from the batch's own values."""
    features = feature_frame(read_txns(spark, tables_dir))
    return drift.bin_edges(features, bins).select("batch_id", "feature", "min_value", "max_value", "edges")


def feature_histogram(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None,
                      bins: int = drift.DEFAULT_BINS) -> DataFrame:
    """Counts of each batch's feature values in the reference batch's bins, empty bins included."""
    return single_reference_run(spark, tables_dir, ref_batch_id, bins).histogram()


def smoothed_distribution(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None,
                          bins: int = drift.DEFAULT_BINS) -> DataFrame:
    """Floored, renormalised bin shares of each batch over the reference bins."""
    return single_reference_run(spark, tables_dir, ref_batch_id, bins).shares()


def feature_psi(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None,
                bins: int = drift.DEFAULT_BINS) -> DataFrame:
    """Population stability index per batch and feature against the reference batch."""
    run = single_reference_run(spark, tables_dir, ref_batch_id, bins)
    return run.feature_psi().select("batch_id", "feature", "psi", "out_of_range_rows")


def feature_mean_shift(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None) -> DataFrame:
    """Reference mean, current mean and their signed difference per batch and feature."""
    run = single_reference_run(spark, tables_dir, ref_batch_id)
    return run.mean_shift().select("batch_id", "feature", "reference_mean", "current_mean", "mean_delta")


def positive_rate_shift(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None) -> DataFrame:
    """Absolute change in fraud rate of each batch against the reference batch."""
    run = single_reference_run(spark, tables_dir, ref_batch_id)
    return run.rate_shift().select(
        "batch_id", "reference_positive_rate", "current_positive_rate", "positive_rate_delta"
    )


def drift_verdict(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None,
                  psi_threshold: float = drift.PSI_THRESHOLD,
                  positive_rate_threshold: float = drift.POSITIVE_RATE_THRESHOLD) -> DataFrame:
    """Per batch: drifted or not from the reference batch, with per-feature results."""
    run = single_reference_run(spark, tables_dir, ref_batch_id)
    return run.verdict(psi_threshold, positive_rate_threshold).select(
        "batch_id", "current_rows_count", "max_feature_psi", "positive_rate_delta",
        "out_of_range_rows", "degraded", "feature_results",
    )


def drift_vs_previous_batch(spark: SparkSession, tables_dir: str,
                            psi_threshold: float = drift.PSI_THRESHOLD,
                            positive_rate_threshold: float = drift.POSITIVE_RATE_THRESHOLD) -> DataFrame:
    """Each batch against the previous batch of its dataset version; none if that one has no landed rows."""
    txns = read_txns(spark, tables_dir)
    features = feature_frame(txns)
    landed = txns.select(F.col("batch_id").alias("reference_batch_id")).distinct()
    catalog = read_batches(spark, tables_dir).select("id", "dataset_version", "created_at")
    order = Window.partitionBy("dataset_version").orderBy("created_at", "id")
    pairs = catalog.select(F.col("id").alias("batch_id"), F.lag("id").over(order).alias("reference_batch_id"), "dataset_version")
    # One small row per batch, used several times below; so the transactions are scanned for it once.
    pairs = cut_lineage(pairs.join(landed, "reference_batch_id", "left_semi").select("batch_id", "reference_batch_id", "dataset_version"))
    n_pairs = pairs.count()
    run = drift.DriftRun(features, pairs=pairs.select("batch_id", "reference_batch_id"), n_pairs=n_pairs)
    verdict = run.verdict(psi_threshold, positive_rate_threshold)
    return pairs.join(verdict.drop("reference_batch_id"), "batch_id", "left").select(
        "batch_id", F.col("reference_batch_id").alias("previous_batch_id"), "dataset_version",
        "max_feature_psi", "positive_rate_delta", "degraded",
    )


def drift_by_client(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None) -> DataFrame:
    """Drift from the reference batch for each client's pooled rows (batch_id null) and for each of its batches."""
    ref = _landed_reference(spark, tables_dir, ref_batch_id)
    features = feature_frame(read_txns(spark, tables_dir))
    client = F.regexp_replace(F.regexp_replace("client_id", r"^\s+|\s+$", ""), " ", "_").alias("client_id")
    catalog = read_batches(spark, tables_dir).select(F.col("id").alias("batch_id"), client)
    same = Window.partitionBy("client_id")
    # One small row per batch. A client's pool is known by the complement of its smallest batch id, which no batch has.
    owners = cut_lineage(features.select("batch_id").distinct().join(catalog, "batch_id", "left").withColumns({
        "pool": F.bitwise_not(F.min("batch_id").over(same)), "size": F.count(F.lit(1)).over(same)}))
    pooled = features.join(owners.select("batch_id", "pool"), "batch_id").withColumn("batch_id", F.col("pool")).drop("pool")
    both = features.unionByName(pooled.select(*features.columns))
    verdict = drift.DriftRun(both, reference=-1 if ref is None else ref).verdict()
    groups = owners.selectExpr("client_id", "batch_id", "batch_id AS key", "1L AS batches_count").unionByName(
        owners.selectExpr("client_id", "CAST(NULL AS BIGINT) AS batch_id", "pool AS key", "size AS batches_count").distinct())
    return groups.join(verdict.withColumnRenamed("batch_id", "key"), "key").select(
        "client_id", "batch_id", "batches_count", "current_rows_count", "max_feature_psi", "positive_rate_delta",
        "out_of_range_rows", "degraded", "feature_results")


def type_drift(spark: SparkSession, tables_dir: str, ref_batch_id: int | None = None,
               psi_threshold: float = drift.PSI_THRESHOLD) -> DataFrame:
    """How far each batch's mix of transaction types has moved from the reference batch's."""
    ref = _landed_reference(spark, tables_dir, ref_batch_id)
    counts = read_txns(spark, tables_dir).groupBy("batch_id", "type").agg(F.count(F.lit(1)).alias("n"))
    entries = F.collect_list(F.when(F.col("type").isNotNull(), F.struct("type", "n")))
    batches = cut_lineage(counts.groupBy("batch_id").agg(
        F.map_from_entries(entries).alias("cur"), F.expr("CAST(coalesce(sum(IF(type IS NOT NULL, n, 0)), 0) AS BIGINT)").alias("typed_rows")))
    base = F.broadcast(batches.where(F.col("batch_id") == F.lit(ref)).select(  # one row
        F.lit(True).alias("_one"), F.col("cur").alias("ref"), F.col("typed_rows").alias("ref_rows")))
    joined = batches.withColumn("_one", F.lit(True)).join(base, "_one").withColumn(
        "types", F.expr("array_sort(array_union(map_keys(cur), map_keys(ref)))"))
    floor = "transform(types, t -> greatest(coalesce({m}[t], 0) / greatest({n}, 1), 1e-6D))"
    joined = joined.withColumns({"c": F.expr(floor.format(m="cur", n="typed_rows")), "r": F.expr(floor.format(m="ref", n="ref_rows"))})
    total = "aggregate({a}, 0D, (s, x) -> s + x)"
    shares = (f"transform(types, (t, i) -> named_struct('type', t, 'reference_share', r[i] / {total.format(a='r')}, "
              f"'current_share', c[i] / {total.format(a='c')}))")
    psi = "aggregate(type_shares, 0D, (s, x) -> s + (x.current_share - x.reference_share) * ln(x.current_share / x.reference_share))"
    unseen = "aggregate(map_values(map_filter(cur, (t, n) -> NOT map_contains_key(ref, t))), 0L, (s, n) -> s + n)"
    return joined.withColumn("type_shares", F.expr(shares)).withColumn("psi", F.expr(psi)).select(
        "batch_id", "typed_rows", F.expr(unseen).alias("unseen_rows"), "psi", (F.col("psi") >= psi_threshold).alias("drifted"), "type_shares")
