"""Stored models scored row by row in plain Python, and drift of clients and requests, on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerloop.operators import stored_models as sm
from ledgerloop.plans import drift
from ledgerloop.schema import NUMERIC_FEATURES
from ledgerloop.sources.tables import read_table


def plain_score(row, model, trees) -> float:
    numbers = [m if row[c] is None else row[c] for c, m in zip(NUMERIC_FEATURES, model["medians"], strict=True)]
    kind = model["type_mode"] if row["type"] is None else row["type"]
    inputs = numbers + [float(kind == c) for c in model["categories"]]
    total = model["bias"]
    for tree in trees:
        leaf = sum(2**j for j, (f, b) in enumerate(zip(tree["split_features"], tree["split_borders"], strict=True)) if inputs[f] > b)
        total += tree["leaf_values"][leaf]
    return 1 / (1 + math.exp(-total))


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    models = {r["reg_id"]: r for r in read_table(spark, small_dir, "models").collect()}
    trees: dict[int, list] = {}
    for r in read_table(spark, small_dir, "model_trees").orderBy("tree_no").collect():
        trees.setdefault(r["reg_id"], []).append(r)
    return models, trees


def test_coded_features_give_exactly_the_same_scores():
    """Values on, between and beyond the borders, missing ones, and types that a model doesn't know; all made up."""
    draw = np.random.default_rng(3)
    width = len(NUMERIC_FEATURES)
    models = [sm.StoredModel(k, list(draw.normal(size=width)), mode, ["PAYMENT", "TRANSFER"], 0.1, [
        ([int(f) for f in draw.integers(0, width + 2, depth)], [float(b) for b in draw.choice([-1.5, -0.0, 0.5, 1.0, 2.0], depth)], list(draw.normal(size=2**depth)))
        for depth in (0, 1, 5, 9)]) for k, mode in enumerate(("PAYMENT", None, "OTHER"))]
    numbers = draw.choice([-np.inf, -1.5, 0.0, 0.3, 0.5, 1.0, 2.0, 7.0, np.nan], (500, width))
    types = draw.choice(np.array(["PAYMENT", "TRANSFER", "CASH", None], object), 500)
    codes, gone = sm._Codes(models), list(np.isnan(numbers).T)
    for model in models:
        fills = [codes.of(f, np.array([m]))[0] for f, m in enumerate(model.medians)]
        got = sm._coded_log_odds(model, codes.splits(model), fills, [codes.of(f, v) for f, v in enumerate(numbers.T)], gone, sm._type_codes(types))
        assert (got == model.log_odds(numbers, types)).all()


def test_client_pools_add_up_and_batches_equal_the_plain_check(spark, small_dir):
    rows = drift.drift_by_client(spark, small_dir).collect()
    batches = {r["batch_id"]: r for r in rows if r["batch_id"] is not None}
    plain = {r["batch_id"]: r for r in drift.drift_verdict(spark, small_dir).collect()}
    assert set(batches) == set(plain)
    assert all(batches[k]["max_feature_psi"] == pytest.approx(r["max_feature_psi"]) and batches[k]["degraded"] == r["degraded"] for k, r in plain.items())
    pools = [r for r in rows if r["batch_id"] is None]
    assert len(pools) == len({r["client_id"] for r in pools})
    for pool in pools:
        own = [r for r in batches.values() if r["client_id"] == pool["client_id"]]
        assert pool["batches_count"] == len(own) and pool["current_rows_count"] == sum(r["current_rows_count"] for r in own)
        if len(own) == 1:
            assert pool["max_feature_psi"] == pytest.approx(own[0]["max_feature_psi"])
