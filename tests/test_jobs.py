"""Jobs without a fixed output, checked by their promises: rank bounds, documents, sizes, failures."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from ledgerloop.operators.features import feature_frame, long_features
from ledgerloop.plans import drift, features, models
from ledgerloop.sources.tables import read_txns


def test_approx_medians_are_within_the_stated_rank_error(spark, small_dir):
    approx = {(r["batch_id"], r["feature"]): r for r in features.approx_feature_medians(spark, small_dir).collect()}
    values = long_features(feature_frame(read_txns(spark, small_dir)), ["batch_id"]).where("value IS NOT NULL")
    grouped = values.groupBy("batch_id", "feature").agg(F.sort_array(F.collect_list("value")).alias("vs")).collect()
    assert grouped
    for r in grouped:
        vs, got = r["vs"], approx[(r["batch_id"], r["feature"])]
        m = len(vs)
        assert got["n_values"] == m
        below = sum(1 for v in vs if v < got["median_approx"])
        upto = sum(1 for v in vs if v <= got["median_approx"])
        # some rank of the value lies within 0.001 * m of m / 2
        assert below - 0.001 * m - 1 <= m / 2 <= upto + 0.001 * m + 1


def test_exact_medians_match_python(spark, odd_dir):
    got = {(r["batch_id"], r["feature"]): r["median"] for r in features.impute_median(spark, odd_dir).collect()}
    values = long_features(feature_frame(read_txns(spark, odd_dir)), ["batch_id"]).where("value IS NOT NULL")
    for r in values.groupBy("batch_id", "feature").agg(F.sort_array(F.collect_list("value")).alias("vs")).collect():
        vs = r["vs"]
        want = (vs[(len(vs) - 1) // 2] + vs[len(vs) // 2]) / 2
        assert math.isclose(got[(r["batch_id"], r["feature"])], want, rel_tol=1e-12, abs_tol=1e-12)


def test_prepare_dataset_sizes_and_failures(spark, small_dir):
    status = {r["batch_id"]: r for r in features.trainable_batches(spark, small_dir).collect()}
    ok = min(b for b, r in status.items() if r["trainable"])
    prepared = models.prepare_dataset(spark, small_dir, batch_id=ok)
    n = status[ok]["rows_count"]
    assert prepared.count() == n
    assert prepared.where("is_validation").count() == math.ceil(0.2 * n)
    widths = {len(r["features"]) for r in prepared.select("features").collect()}
    assert len(widths) == 1 and widths.pop() >= 11
    with pytest.raises(models.TrainingError):
        models.prepare_dataset(spark, small_dir, batch_id=10**12)
    bad = [b for b, r in status.items() if not r["trainable"]]
    if bad:
        with pytest.raises(models.TrainingError):
            models.prepare_dataset(spark, small_dir, batch_id=bad[0])


def test_jobs_keep_methods_compilable_in_any_session(spark, small_dir):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    try:
        for given, want in (("65535", "8000"), ("5000", "5000")):
            spark.conf.set(key, given)
            drift.drift_vs_previous_batch(spark, small_dir)
            assert spark.conf.get(key) == want
    finally:
        spark.conf.set(key, before)
