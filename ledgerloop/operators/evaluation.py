"""Evaluation of labelled scores, grouped (by batch, model, iteration, ...).

Every operator takes rows of (group columns, score, label) and returns one result per group, so
one job evaluates many models or batches.

Plan shape:

* Rows are first counted per (group, distinct score): p positives and n negatives. This is a
  partial aggregation, so the later steps see at most one row per distinct score.
* Exact ROC-AUC and average precision need running sums over scores in descending order. A window
  over a whole group would put a large group on one task, so the scores of each group are cut
  into ranges at approximate quantiles; range totals give each range its offset, and the running
  sum inside a range is a window over that range alone.
* The threshold sweep needs no ordering: each distinct score falls in one slot of the fixed grid,
  and per-group slot counts give every confusion matrix with array arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The 99-point threshold grid: t_i = i * ((0.99 - 0.01) / 98) + 0.01 in double arithmetic for
# i = 0..97, then exactly 0.99 (25 of these points differ from i / 100 + 0.01 in the last bits).
THRESHOLD_GRID = [i * ((0.99 - 0.01) / 98) + 0.01 for i in range(98)] + [0.99]

METRICS = ["precision", "recall", "f1_score", "accuracy"]

# Score ranges per group for the running sums: each window sees about 1/64 of a group's distinct
# scores, and the range offsets table holds 64 rows per group.
DEFAULT_RANGES = 64


def grid_sql(grid: list[float] | None = None) -> str:
    grid = THRESHOLD_GRID if grid is None else grid
    return "array(" + ", ".join(f"{float(t)!r}D" for t in grid) + ")"


def score_counts(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per (group, distinct score): p positives and n negatives."""
    return scored.groupBy(*groups, score).agg(
        F.expr(f"CAST(sum({label}) AS BIGINT) AS p"),
        F.expr(f"CAST(count(1) - sum({label}) AS BIGINT) AS n"),
    ).withColumnRenamed(score, "score")


def running_totals(counts: DataFrame, groups: list[str], ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add TP and FP: positives and negatives with a score >= this one, within the group."""
    probs = "array(" + ", ".join(f"{k / ranges!r}D" for k in range(1, ranges)) + ")"
    splits = counts.groupBy(*groups).agg(F.expr(f"array_distinct(percentile_approx(score, {probs}, 10000)) AS splits"))
    ranged = counts.join(splits, groups, "left").withColumn(
        "range_id", F.expr("size(filter(splits, x -> x < score))")
    ).drop("splits")
    totals = ranged.groupBy(*groups, "range_id").agg(F.expr("sum(p) AS rp"), F.expr("sum(n) AS rn"))
    above = Window.partitionBy(*groups).orderBy(F.col("range_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "range_id",
        F.coalesce(F.sum("rp").over(above), F.lit(0)).alias("p_above"),
        F.coalesce(F.sum("rn").over(above), F.lit(0)).alias("n_above"),
    )
    inside = Window.partitionBy(*groups, "range_id").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return ranged.join(offsets, [*groups, "range_id"]).select(
        *groups, "score", "p", "n",
        (F.col("p_above") + F.sum("p").over(inside)).alias("tp"),
        (F.col("n_above") + F.sum("n").over(inside)).alias("fp"),
    )


def auc_metrics(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label",
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Per group: n_positive, n_negative, roc_auc (ties count half) and step-wise pr_auc.

    roc_auc = sum(n * (TP - p/2)) / (P * N); pr_auc = sum(p / P * TP / (TP + FP)); both null when
    a class is missing.
    """
    return auc_of_counts(score_counts(scored, groups, score, label), groups, ranges)


def auc_of_counts(counts: DataFrame, groups: list[str], ranges: int = DEFAULT_RANGES) -> DataFrame:
    """``auc_metrics`` from the positives p and negatives n of each (group, distinct score)."""
    run = running_totals(counts, groups, ranges)
    agg = run.groupBy(*groups).agg(
        F.expr("CAST(sum(p) AS BIGINT) AS n_positive"),
        F.expr("CAST(sum(n) AS BIGINT) AS n_negative"),
        F.expr("sum(n * (tp - p / 2.0D)) AS _auc_num"),
        F.expr("sum(p * (tp / (tp + fp))) AS _ap_num"),
    )
    return agg.selectExpr(
        *groups, "n_positive", "n_negative",
        "CASE WHEN n_positive > 0 AND n_negative > 0 THEN _auc_num / (CAST(n_positive AS DOUBLE) * n_negative) END AS roc_auc",
        "CASE WHEN n_positive > 0 AND n_negative > 0 THEN _ap_num / n_positive END AS pr_auc",
    )


def grid_slot_counts(scored: DataFrame, groups: list[str], score: str = "score", label: str = "label",
                     grid: list[float] | None = None) -> DataFrame:
    """Per group: positives and negatives per grid slot (slot k = number of thresholds <= score)."""
    grid = THRESHOLD_GRID if grid is None else grid
    k = len(grid)
    counts = score_counts(scored, groups, score, label).withColumn(
        "slot", F.expr(f"size(filter({grid_sql(grid)}, t -> t <= score))")
    )
    return counts.groupBy(*groups).agg(
        F.expr("array(" + ", ".join(f"CAST(coalesce(sum(IF(slot = {j}, p, 0)), 0) AS BIGINT)" for j in range(k + 1)) + ") AS slot_p"),
        F.expr("array(" + ", ".join(f"CAST(coalesce(sum(IF(slot = {j}, n, 0)), 0) AS BIGINT)" for j in range(k + 1)) + ") AS slot_n"),
    )


def confusion_arrays(slots: DataFrame, groups: list[str], grid: list[float] | None = None) -> DataFrame:
    """Per group: arrays tp, fp, fn, tn over the grid; row i predicts positive when score >= t_i."""
    grid = THRESHOLD_GRID if grid is None else grid
    k = len(grid)
    above = "transform(sequence(0, {km1}), i -> aggregate(slice({a}, i + 2, {k} - i), CAST(0 AS BIGINT), (s, x) -> s + x))"
    df = slots.selectExpr(
        *groups,
        "aggregate(slot_p, CAST(0 AS BIGINT), (s, x) -> s + x) AS P",
        "aggregate(slot_n, CAST(0 AS BIGINT), (s, x) -> s + x) AS N",
        above.format(km1=k - 1, a="slot_p", k=k) + " AS tp",
        above.format(km1=k - 1, a="slot_n", k=k) + " AS fp",
    )
    return df.selectExpr(
        *groups, "tp", "fp",
        "transform(tp, x -> P - x) AS fn",
        "transform(fp, x -> N - x) AS tn",
    )


def metric_arrays(conf: DataFrame, groups: list[str]) -> DataFrame:
    """Precision, recall, F1 and accuracy arrays over the grid; a division by zero gives 0."""
    def safe(num: str, den: str) -> str:
        return f"CASE WHEN ({den}) = 0 THEN 0.0D ELSE CAST({num} AS DOUBLE) / ({den}) END"

    zipped = "arrays_zip(tp, fp, fn, tn) AS z"
    return conf.selectExpr(*groups, "tp", "fp", "fn", "tn", zipped).selectExpr(
        *groups, "tp", "fp", "fn", "tn",
        f"transform(z, c -> {safe('c.tp', 'c.tp + c.fp')}) AS precision",
        f"transform(z, c -> {safe('c.tp', 'c.tp + c.fn')}) AS recall",
        f"transform(z, c -> {safe('2 * c.tp', '2 * c.tp + c.fp + c.fn')}) AS f1_score",
        f"transform(z, c -> {safe('c.tp + c.tn', 'c.tp + c.fp + c.fn + c.tn')}) AS accuracy",
    )


def explode_grid(arrays: DataFrame, groups: list[str], columns: list[str], grid: list[float] | None = None) -> DataFrame:
    """One row per group and grid index with the threshold and the chosen array columns."""
    zipped = "arrays_zip(" + ", ".join(columns) + ") AS _z"
    return arrays.selectExpr(*groups, zipped).selectExpr(
        *groups, "posexplode(_z) AS (grid_index, _v)"
    ).selectExpr(
        *groups, "CAST(grid_index AS INT) AS grid_index",
        f"element_at({grid_sql(grid)}, grid_index + 1) AS threshold",
        *[f"_v.{c} AS {c}" for c in columns],
    )


def best_threshold_columns(metrics: DataFrame, groups: list[str], grid: list[float] | None = None) -> DataFrame:
    """Per group and metric: best value and the threshold of the smallest grid index reaching it."""
    g = grid_sql(grid)
    cols = []
    for m in METRICS:
        cols += [f"array_max({m}) AS {m}",
                 f"element_at({g}, CAST(array_position({m}, array_max({m})) AS INT)) AS {m}_threshold"]
    return metrics.selectExpr(*groups, *cols)
