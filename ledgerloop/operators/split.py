"""Checks that a batch can be trained on, and the exact, seeded, class-proportional split.

Sizes: with n rows, v = ceil(fraction * n) go to validation; class c with n_c rows gets
floor(v * n_c / n) of them, and the remaining slots go one each to the classes with the largest
fractional part of v * n_c / n, ties to the smaller label. All of this is integer arithmetic on a
per-(batch, class) table.

Membership: each row gets a seeded 64-bit hash of (seed, batch_id, line_no); the v_c rows of a
class with the smallest (hash, line_no) go to validation. The cut is found without ranking a whole
class on one task: rows are counted per hash bucket (top 16 bits), cumulative bucket counts locate
the bucket holding the cut, and only that bucket's rows are ranked. Copies of a line share a hash;
they are identical rows, so which copy falls on which side does not change the result.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NO_ROWS = "no_rows"
NULL_LABEL = "null_label"
ONE_CLASS = "one_class"
CLASS_TOO_SMALL = "class_too_small"
SPLIT_TOO_SMALL = "split_too_small"

HASH_BUCKET_BITS = 16


def check_fraction(fraction: float) -> None:
    if not (0.0 < float(fraction) < 1.0):
        raise ValueError(f"validation fraction must lie strictly between 0 and 1, got {fraction}")


def validation_size_sql(n: str, fraction: float) -> str:
    """ceil(fraction * n) computed in double arithmetic, as an integer."""
    return f"CAST(ceil({float(fraction)!r}D * {n}) AS BIGINT)"


def class_counts(txns: DataFrame) -> DataFrame:
    """Per (batch, label): row count (label null included as its own row)."""
    return txns.groupBy("batch_id", F.col("isFraud").alias("label")).agg(F.count(F.lit(1)).alias("n_c"))


def trainability(batch_ids: DataFrame, counts: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Per batch: rows_count, n_positive, n_null_label, trainable and the first failing reason."""
    check_fraction(fraction)
    per = counts.groupBy("batch_id").agg(
        F.expr("CAST(sum(n_c) AS BIGINT) AS rows_count"),
        F.expr("CAST(coalesce(sum(IF(label = 1, n_c, 0)), 0) AS BIGINT) AS n_positive"),
        F.expr("CAST(coalesce(sum(IF(label IS NULL, n_c, 0)), 0) AS BIGINT) AS n_null_label"),
        F.expr("count_if(label IS NOT NULL) AS n_classes"),
        F.expr("min(IF(label IS NOT NULL, n_c, NULL)) AS smallest_class"),
    )
    v = validation_size_sql("rows_count", fraction)
    out = batch_ids.join(per, "batch_id", "left").fillna(0, ["rows_count", "n_positive", "n_null_label", "n_classes"])
    reason = (
        f"CASE WHEN rows_count = 0 THEN '{NO_ROWS}' WHEN n_null_label > 0 THEN '{NULL_LABEL}' "
        f"WHEN n_classes < 2 THEN '{ONE_CLASS}' WHEN smallest_class < 2 THEN '{CLASS_TOO_SMALL}' "
        f"WHEN {v} < 2 OR rows_count - {v} < 2 THEN '{SPLIT_TOO_SMALL}' END"
    )
    return out.selectExpr("batch_id", "rows_count", "n_positive", "n_null_label", f"{reason} AS reason").selectExpr(
        "batch_id", "rows_count", "n_positive", "n_null_label", "reason IS NULL AS trainable", "reason"
    )


def class_quotas(counts: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Per (batch, label) of labelled rows: n, v, n_c and the validation quota q_c."""
    check_fraction(fraction)
    labelled = counts.where("label IS NOT NULL")
    w = Window.partitionBy("batch_id")
    base = labelled.withColumn("n", F.sum("n_c").over(w)).withColumn("v", F.expr(validation_size_sql("n", fraction)))
    product = "(CAST(v AS DECIMAL(19,0)) * CAST(n_c AS DECIMAL(19,0)))"  # exceeds a long from billions of rows
    base = base.withColumns({
        "floor_q": F.expr(f"CAST({product} div n AS BIGINT)"),
        "rem": F.expr(f"CAST(pmod({product}, n) AS BIGINT)"),
    })
    base = base.withColumn("left_over", F.col("v") - F.sum("floor_q").over(w))
    rank = Window.partitionBy("batch_id").orderBy(F.col("rem").desc(), F.col("label").asc())
    return base.withColumn("_r", F.row_number().over(rank)).selectExpr(
        "batch_id", "label", "n", "v", "n_c",
        "CAST(floor_q + IF(_r <= left_over, 1, 0) AS BIGINT) AS q_c",
    )


def assign_split(rows: DataFrame, quotas: DataFrame, seed: int = 42) -> DataFrame:
    """Add is_validation to labelled rows of batches in ``quotas`` (batch_id, label, q_c).

    ``rows`` needs batch_id, line_no and label.
    """
    shift = 64 - HASH_BUCKET_BITS
    hashed = rows.withColumns({
        "_h": F.expr(f"xxhash64(CAST({int(seed)} AS BIGINT), batch_id, line_no)"),
    }).withColumn("_b", F.expr(f"shiftright(_h, {shift})"))
    q = quotas.select("batch_id", "label", "q_c")
    hashed = hashed.join(q, ["batch_id", "label"])
    buckets = hashed.groupBy("batch_id", "label", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy("batch_id", "label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cut = buckets.withColumn("_below", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).join(
        q, ["batch_id", "label"]
    ).where("_below < q_c AND _below + _cnt >= q_c").selectExpr(
        "batch_id", "label", "_b AS _cut_bucket", "q_c - _below AS _take"
    )
    marked = hashed.join(cut, ["batch_id", "label"], "left")
    decided = marked.where("_cut_bucket IS NULL OR _b <> _cut_bucket").withColumn(
        "is_validation", F.expr("coalesce(_b < _cut_bucket, false)")
    )
    edge = marked.where("_b = _cut_bucket")
    order = Window.partitionBy("batch_id", "label").orderBy("_h", "line_no")
    edge = edge.withColumn("is_validation", F.row_number().over(order) <= F.col("_take"))
    drop = ["_h", "_b", "q_c", "_cut_bucket", "_take"]
    return decided.drop(*drop).unionByName(edge.drop(*drop))


def split_sizes_python(n_by_class: dict[int, int], fraction: float) -> dict[int, int]:
    """The per-class validation quotas of the rule above, in plain Python (for checks)."""
    n = sum(n_by_class.values())
    v = math.ceil(fraction * n)
    floors = {c: (v * k) // n for c, k in n_by_class.items()}
    left = v - sum(floors.values())
    order = sorted(n_by_class, key=lambda c: (-((v * n_by_class[c]) % n), c))
    for c in order[:left]:
        floors[c] += 1
    return floors
