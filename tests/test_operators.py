"""Operators on small rows built here, odd cases included, against brute-force Python versions."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerloop.functions.parsing import number_value
from ledgerloop.operators import drift, evaluation, split
from ledgerloop.operators.ordering import global_rank, running_max_before
from ledgerloop.operators.registry import with_promotions


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    pos_total = sum(y for _, y in rows)
    if pos_total == 0 or pos_total == len(rows):
        return None
    ap = 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        tp = sum(1 for t, y in rows if t >= s and y == 1)
        fp = sum(1 for t, y in rows if t >= s and y == 0)
        p = sum(1 for t, y in rows if t == s and y == 1)
        ap += p / pos_total * tp / (tp + fp)
    return ap


def test_threshold_grid_is_built_from_the_formula():
    grid = evaluation.THRESHOLD_GRID
    assert len(grid) == 99 and grid[0] == 0.01 and grid[-1] == 0.99
    assert grid[5] == 5 * ((0.99 - 0.01) / 98) + 0.01
    assert sum(1 for i, t in enumerate(grid) if t != round(0.01 + i / 100, 2)) > 0


def test_confusion_counts_at_grid_edges(spark):
    grid = evaluation.THRESHOLD_GRID
    scores = [(0, grid[3], 1), (0, grid[3] - 1e-12, 0), (0, 1.0, 1), (0, 0.0, 0), (0, grid[-1], 0)]
    df = spark.createDataFrame(scores, "g int, score double, label int")
    conf = evaluation.confusion_arrays(evaluation.grid_slot_counts(df, ["g"]), ["g"]).first()
    for i, t in enumerate(grid):
        tp = sum(1 for _, s, y in scores if s >= t and y == 1)
        fp = sum(1 for _, s, y in scores if s >= t and y == 0)
        assert (conf["tp"][i], conf["fp"][i]) == (tp, fp)
        assert conf["tp"][i] + conf["fp"][i] + conf["fn"][i] + conf["tn"][i] == len(scores)


@pytest.mark.parametrize("values", [[0.0, 0.0, 0.0], [50.0, 50.0], [1.0, 2.0, 3.0, 10.0], [-5.0, 5.0]])
def test_bins_and_psi_of_identical_data(spark, values):
    rows = [(1, i, v) for i, v in enumerate(values)] + [(2, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "batch_id long, line_no long, v double")
    feats = df.select("batch_id", *[F.col("v").alias(c) for c in drift.FEATURES], F.lit(0).alias("label"))
    run = drift.DriftRun(feats, reference=1)
    psi = run.feature_psi().where("batch_id = 2").collect()
    assert all(r["psi"] == 0.0 for r in psi)
    edges = drift.bin_edges(feats.where("batch_id = 1")).first()["edges"]
    mn, mx = min(values), max(values)
    if abs(mn - mx) <= 1e-8 + 1e-5 * abs(mx):
        pad = 1.0 if abs(mn) <= 1e-8 else 0.1 * abs(mn)
        assert edges == [mn - pad, mx + pad]
    else:
        assert edges == [i * ((mx - mn) / 10) + mn for i in range(10)] + [mx]
    counts = run.histogram().where("batch_id = 2 AND feature = 'step'").orderBy("bin").collect()
    assert sum(r["count"] for r in counts) == len(values)


def test_out_of_range_values_and_shares(spark):
    ref = [(1, i, float(i)) for i in range(11)]
    cur = [(2, 0, -1.0), (2, 1, 10.0), (2, 2, 100.0), (2, 3, None), (2, 4, float("nan"))]
    df = spark.createDataFrame(ref + cur, "batch_id long, line_no long, v double").withColumn(
        "v", F.when(~F.isnan("v"), F.col("v")))
    feats = df.select("batch_id", *[F.col("v").alias(c) for c in drift.FEATURES], F.lit(0).alias("label"))
    run = drift.DriftRun(feats, reference=1)
    r = run.feature_psi().where("batch_id = 2 AND feature = 'amount'").first()
    assert r["out_of_range_rows"] == 2 and r["psi"] >= 0
    shares = [x["share"] for x in run.shares().where("batch_id = 2 AND feature = 'amount'").orderBy("bin").collect()]
    assert math.isclose(sum(shares), 1.0, rel_tol=1e-12) and shares[-1] == max(shares)


@pytest.mark.parametrize("counts", [{0: 97, 1: 3}, {0: 5, 1: 5}, {0: 2, 1: 2}, {0: 1000, 1: 7}, {0: 3, 1: 50}])
def test_split_quotas_are_exact_and_stable(spark, counts):
    rows = [(1, n, label) for label, k in counts.items() for n in range(k * 10 + label, k * 10 + label + k)]
    rows = [(1, i, label) for i, (_, _, label) in enumerate(rows)]
    df = spark.createDataFrame(rows, "batch_id long, line_no long, label int")
    cc = df.groupBy("batch_id", "label").agg(F.count(F.lit(1)).alias("n_c"))
    quotas = split.class_quotas(cc, 0.2)
    want = split.split_sizes_python(counts, 0.2)
    got = {r["label"]: r["q_c"] for r in quotas.collect()}
    assert got == want and sum(got.values()) == math.ceil(0.2 * sum(counts.values()))
    a = {(r["line_no"], r["is_validation"]) for r in split.assign_split(df, quotas, 42).collect()}
    b = {(r["line_no"], r["is_validation"]) for r in split.assign_split(df.repartition(5), quotas, 42).collect()}
    assert a == b
    per_class = {}
    for (line, is_val), (_, _, label) in zip(sorted(a), sorted(rows, key=lambda r: r[1])):
        per_class[label] = per_class.get(label, 0) + int(is_val)
    assert per_class == {k: v for k, v in want.items()}


def test_number_parsing_rules(spark):
    texts = ["1", " 2.5 ", "-3e2", ".5", "1.", "inf", "-Infinity", "12k", "1d", "1f", "abc", "1,000", "", None]
    got = dict((r[0], r[1]) for r in spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", number_value(F.col("t")).alias("v")).collect())
    assert got["1"] == 1.0 and got[" 2.5 "] == 2.5 and got["-3e2"] == -300.0 and got[".5"] == 0.5
    assert got["1."] == 1.0 and got["inf"] == float("inf") and got["-Infinity"] == float("-inf")
    assert all(got[t] is None for t in ["12k", "1d", "1f", "abc", "1,000", "", None])


def test_promotion_with_ties_and_equal_times(spark):
    import datetime as dt

    t = dt.datetime(2024, 3, 1)
    regs = [(1, t, 0.7), (2, t, 0.7), (3, t + dt.timedelta(hours=1), 0.9), (4, t + dt.timedelta(hours=2), 0.9),
            (5, t + dt.timedelta(hours=3), 0.8)]
    df = spark.createDataFrame(regs, "reg_id long, registered_at timestamp, primary_metric double")
    got = {r["reg_id"]: (r["model_version"], r["promoted"], r["status"]) for r in with_promotions(df).collect()}
    assert got == {1: ("v001", True, "archived"), 2: ("v002", False, "validated"), 3: ("v003", True, "best"),
                   4: ("v004", False, "validated"), 5: ("v005", False, "validated")}


def test_global_rank_and_running_max_over_partitions(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 5), rng.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, t int, v double")
    ranked = {r["id"]: r["rank"] for r in global_rank(df, ["t", "id"], rows_per_range=40).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    assert ranked == {r[0]: i + 1 for i, r in enumerate(order)}
    got = {r["id"]: r["max_before"] for r in running_max_before(df, ["t", "id"], "v", rows_per_range=40).collect()}
    best = None
    for r in order:
        assert got[r[0]] == best
        best = r[2] if best is None else max(best, r[2])
