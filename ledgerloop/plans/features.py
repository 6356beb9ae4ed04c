"""Feature jobs: engineered balances, the model's feature frame, trainability, split, imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.operators import split as sp
from ledgerloop.operators.features import (
    FittedPreprocessor, exact_medians, feature_frame, long_features, type_modes, with_balance_features,
)
from ledgerloop.schema import BALANCE_FEATURES, NUMERIC_FEATURES
from ledgerloop.sources.tables import read_batches, read_txns


def balance_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four balance deltas and errors of every transaction row."""
    return with_balance_features(read_txns(spark, tables_dir)).select("batch_id", "line_no", *BALANCE_FEATURES)


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction as the model's 11 numeric features, its type and its label."""
    return feature_frame(read_txns(spark, tables_dir))


def _trainability(spark: SparkSession, tables_dir: str, fraction: float) -> tuple[DataFrame, DataFrame]:
    txns = read_txns(spark, tables_dir)
    counts = sp.class_counts(txns)
    ids = read_batches(spark, tables_dir).select(F.col("id").alias("batch_id"))
    return sp.trainability(ids, counts, fraction), counts


def trainable_batches(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """Whether each catalogued batch can be trained on, and the first reason it cannot."""
    return _trainability(spark, tables_dir, fraction)[0]


def stratified_split(spark: SparkSession, tables_dir: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Training and validation rows of every trainable batch, exact per-class sizes, seeded."""
    status, counts = _trainability(spark, tables_dir, fraction)
    ok = status.where("trainable").select("batch_id")
    quotas = sp.class_quotas(counts.join(ok, "batch_id", "left_semi"), fraction)
    rows = read_txns(spark, tables_dir).join(ok, "batch_id", "left_semi").select(
        "batch_id", "line_no", F.col("isFraud").alias("label")
    )
    return sp.assign_split(rows, quotas, seed).select("batch_id", "line_no", "label", "is_validation")


def dataset_summary(spark: SparkSession, tables_dir: str, fraction: float = 0.2) -> DataFrame:
    """Raw, training and validation sizes and positive rates of each trainable batch."""
    status, counts = _trainability(spark, tables_dir, fraction)
    ok = status.where("trainable").select("batch_id")
    q = sp.class_quotas(counts.join(ok, "batch_id", "left_semi"), fraction)
    per = q.groupBy("batch_id").agg(
        F.expr("first(n) AS raw_rows"), F.expr("first(v) AS validation_rows"),
        F.expr("sum(IF(label = 1, n_c, 0)) AS pos"), F.expr("sum(IF(label = 1, q_c, 0)) AS vpos"),
    )
    feats = "array(" + ", ".join(f"'{c}'" for c in NUMERIC_FEATURES) + ")"
    return per.selectExpr(
        "batch_id", "CAST(raw_rows AS BIGINT) AS raw_rows",
        "CAST(raw_rows - validation_rows AS BIGINT) AS train_rows",
        "CAST(validation_rows AS BIGINT) AS validation_rows",
        "pos / raw_rows AS raw_positive_rate",
        "(pos - vpos) / (raw_rows - validation_rows) AS train_positive_rate",
        "vpos / validation_rows AS validation_positive_rate",
        f"{feats} AS numeric_features", "array('type') AS categorical_features",
    )


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median per batch and numeric feature, the fill value and the count of missing values."""
    f = feature_frame(read_txns(spark, tables_dir))
    med = exact_medians(f, ["batch_id"])
    missing = long_features(f, ["batch_id"]).groupBy("batch_id", "feature_index", "feature").agg(
        F.expr("CAST(count_if(value IS NULL) AS BIGINT) AS n_missing")
    )
    return missing.join(med.select("batch_id", "feature_index", "median"), ["batch_id", "feature_index"], "left").selectExpr(
        "batch_id", "feature", "median", "coalesce(median, 0.0D) AS fill_value", "n_missing"
    )


def approx_feature_medians(spark: SparkSession, tables_dir: str, relative_rank_error: float = 0.001) -> DataFrame:
    """Approximate median per batch and feature; its rank is within 0.001 * m of m / 2."""
    accuracy = int(round(1.0 / relative_rank_error))
    f = feature_frame(read_txns(spark, tables_dir))
    return long_features(f, ["batch_id"]).groupBy("batch_id", "feature_index", "feature").agg(
        F.expr(f"percentile_approx(value, 0.5D, {accuracy}) AS median_approx"),
        F.expr("CAST(count(value) AS BIGINT) AS n_values"),
    ).select("batch_id", "feature", "median_approx", "n_values")


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent non-null type per batch (ties to the smallest) and its count."""
    txns = read_txns(spark, tables_dir)
    ids = txns.select("batch_id").distinct()
    return ids.join(type_modes(txns, ["batch_id"]), "batch_id", "left").selectExpr(
        "batch_id", "type_mode", "CAST(coalesce(mode_count, 0) AS BIGINT) AS mode_count"
    )


def _fit_batch(spark: SparkSession, tables_dir: str, fit_batch_id: int | None) -> int:
    if fit_batch_id is not None:
        return int(fit_batch_id)
    return int(read_txns(spark, tables_dir).agg(F.min("batch_id")).first()[0])


def one_hot(spark: SparkSession, tables_dir: str, fit_batch_id: int | None = None) -> DataFrame:
    """Every transaction's type as indicators over the fitting batch's sorted distinct types."""
    fb = _fit_batch(spark, tables_dir, fit_batch_id)
    txns = read_txns(spark, tables_dir)
    cats = sorted(r[0] for r in txns.where(F.col("batch_id") == fb).where("type IS NOT NULL")
                  .select("type").distinct().collect())
    pre = FittedPreprocessor([0.0] * len(NUMERIC_FEATURES), None, cats)
    return txns.selectExpr(
        "batch_id", "line_no", f"{pre.categories_sql()} AS categories",
        f"transform({pre.categories_sql()}, c -> IF(coalesce(type = c, false), 1.0D, 0.0D)) AS type_vector",
    )


def preprocess(spark: SparkSession, tables_dir: str, fit_batch_id: int | None = None) -> DataFrame:
    """Every transaction as one feature vector, imputation and encoding fitted on one batch."""
    fb = _fit_batch(spark, tables_dir, fit_batch_id)
    f = feature_frame(read_txns(spark, tables_dir))
    pre = FittedPreprocessor.fit(f.where(F.col("batch_id") == fb))
    return f.selectExpr("batch_id", "line_no", f"{pre.features_array_sql()} AS features", "label")
