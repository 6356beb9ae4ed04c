"""Versions and champions of large registries, medians, quotas, restarts of training jobs and of streams.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerloop.operators import  split
from ledgerloop.operators import stored_models as sm
from ledgerloop.operators.features import exact_medians, feature_frame
from ledgerloop.operators.registry import champion_asof, with_promotions
from ledgerloop.plans import drift, features, models, registry
from ledgerloop.streaming.events import stream_lifecycle_events

START = datetime(2024, 3, 1)
TXN = ("batch_id long, line_no long, step long, type string, amount double, nameOrig string, oldbalanceOrg double, newbalanceOrig double, "
       "nameDest string, oldbalanceDest double, newbalanceDest double, isFraud int, isFlaggedFraud int")


def transactions(spark, batch, n, dest=1.0):
    rows = [(batch, i, i % 7, "PAYMENT" if i % 3 else "TRANSFER", float(i % 50 + 40 * (i % 5 == 0)), "a", 10.0, 5.0, "b", dest, 2.0,
             int(i % 5 == 0), 0) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, TXN)


def save(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def tables(spark, scratch):
    """Two batches of one dataset version, and a registry with one model."""
    save(transactions(spark, 1, 300).unionByName(transactions(spark, 2, 300)), scratch, "txns")
    cat = [(1, "c", "d1", "f.csv", "p", 300, "uploaded", START), (2, "c", "d1", "g.csv", "p", 300, "uploaded", START + timedelta(hours=1))]
    save(spark.createDataFrame(cat, "id long, client_id string, dataset_version string, file_name string, storage_path string, "
                                    "rows_count long, status string, created_at timestamp"), scratch, "batches")
    regs = [(1, START, "d1", 1, 0.5, "GBT", None, "1" * 32, "m", "m", None)]
    save(spark.createDataFrame(regs, "reg_id long, registered_at timestamp, dataset_version string, training_batch_id long, primary_metric double, "
                                     "algorithm string, hyperparameters string, run_id string, model_path string, metrics_path string, notes string"),
         scratch, "registrations")
    return scratch


def test_large_registry_has_exact_versions_and_one_champion(spark, monkeypatch):
    n = 50_000
    regs = spark.range(n).select(
        (F.lit(n) - F.col("id")).alias("reg_id"), F.timestamp_seconds(F.col("id") * 7 % 20_000).alias("registered_at"),
        (F.pmod(F.xxhash64("id"), F.lit(10_007)) / 10_007).alias("primary_metric"), F.repeat(F.lit("x"), 50).alias("notes")).repartition(9)
    monkeypatch.setattr("ledgerloop.operators.ordering.order_range.__defaults__", (3_000,))
    monkeypatch.setattr("ledgerloop.operators.ordering.global_rank.__defaults__", ("rank", 3_000))
    monkeypatch.setattr("ledgerloop.operators.ordering.running_max_before.__defaults__", ("max_before", 3_000))
    got = with_promotions(regs).orderBy("registered_at", "reg_id").collect()
    assert [r["model_version"] for r in got] == [f"v{i:03d}" for i in range(1, n + 1)]
    best, promoted = -1.0, []
    for r in got:
        if r["primary_metric"] > best:
            best = r["primary_metric"]
            promoted.append(r["reg_id"])
    assert [r["reg_id"] for r in got if r["promoted"]] == promoted
    assert [r["reg_id"] for r in got if r["status"] == "best"] == promoted[-1:]


def test_champion_lookup_gives_the_same_by_intervals_and_by_scan(spark, monkeypatch):
    regs = spark.createDataFrame([(1, START, 0.5, 7), (2, START, 0.6, 8), (3, START + timedelta(days=1), 0.9, 9)],
                                 "reg_id long, registered_at timestamp, primary_metric double, training_batch_id long")
    asked = spark.createDataFrame([(k, START + timedelta(hours=h)) for k, h in enumerate((-1, 0, 5, 24, 99))], "k long, at timestamp")
    promos = with_promotions(regs)
    near = {r["k"]: r["champion_reg_id"] for r in champion_asof(asked, "at", promos).collect()}
    assert near == {0: None, 1: 2, 2: 2, 3: 3, 4: 3}
    monkeypatch.setattr("ledgerloop.operators.registry.BROADCAST_PROMOTIONS", 0)
    assert {r["k"]: r["champion_reg_id"] for r in champion_asof(asked, "at", promos).collect()} == near


def test_median_of_a_column_that_mostly_repeats_one_value(spark):
    rows = transactions(spark, 1, 1000).withColumn("oldbalanceDest", F.when(F.col("line_no") <= 990, 4.0).otherwise(F.col("line_no")))
    got = {r["feature"]: r["median"] for r in exact_medians(feature_frame(rows), ["batch_id"]).collect()}
    values = sorted(r["amount"] for r in rows.collect())
    assert got["oldbalanceDest"] == 4.0 and got["amount"] == (values[499] + values[500]) / 2


def test_quotas_of_ten_billion_rows(spark):
    counts = spark.createDataFrame([(1, 0, 9_999_999_997), (1, 1, 3)], "batch_id long, label int, n_c long")
    got = {r["label"]: r["q_c"] for r in split.class_quotas(counts, 0.2).collect()}
    assert got == split.split_sizes_python({0: 9_999_999_997, 1: 3}, 0.2)


def test_unknown_batches_and_versions_fail(spark, tables):
    with pytest.raises(LookupError):
        registry.load_batch(spark, tables, [1, 99])
    with pytest.raises(LookupError):
        registry.lookup_models(spark, tables, "v999")


def test_prepared_data_keep_what_was_fitted(spark, tables, scratch):
    rows = models.prepare_dataset(spark, tables, batch_id=1, root=f"{scratch}/kept")
    fitted = spark.read.parquet(f"{scratch}/kept/*/fitted").first()
    assert fitted["categories"] == ["PAYMENT", "TRANSFER"] and fitted["type_mode"] == "PAYMENT" and len(fitted["medians"]) == 11
    assert rows.count() == 300 and rows.where("is_validation").count() == 60


class Stop(BaseException):
    """Stands for a process that ends in the middle of a job."""


def test_the_first_catalogued_batch_may_have_no_rows(spark, tables, scratch):
    save(transactions(spark, 2, 300), f"{scratch}/late", "txns")
    save(spark.read.parquet(f"{tables}/batches.parquet"), f"{scratch}/late", "batches")
    assert [(r["batch_id"], r["psi"]) for r in drift.type_drift(spark, f"{scratch}/late").collect()] == [(2, 0.0)]
    assert {r["max_feature_psi"] for r in drift.drift_by_client(spark, f"{scratch}/late").collect()} == {0.0}


def test_split_and_summary_of_a_batch_agree(spark, tables):
    sizes = {r["batch_id"]: r["validation_rows"] for r in features.dataset_summary(spark, tables).collect()}
    drawn = features.stratified_split(spark, tables).where("is_validation").groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in drawn} == sizes == {1: 60, 2: 60}
