"""Order-dependent operators that scale: global ranks, running maxima and as-of lookups.

A window with no partition key, or one partitioned by a key that holds most rows, runs on one
task. These helpers cut the order into value ranges (or time buckets) instead: each range is scanned
on its own, and a small table of per-range totals carries the result from earlier ranges into later
ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_range(df: DataFrame, column: str, rows_per_range: int = 100_000) -> Column:
    """The number of the value range each row falls into, ascending with ``column``.

    The ranges are cut at approximate quantiles, which are computed once and stand in the expression
    as literals: every evaluation puts a row into the same range. Nulls come first.
    """
    value = F.unix_micros(column) if dict(df.dtypes)[column].startswith("timestamp") else F.col(column)
    ranges = df.count() // rows_per_range + 1
    if ranges == 1:
        return F.lit(0)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(df.agg(F.percentile_approx(value, shares, 20 * ranges)).first()[0] or []))
    return F.when(value.isNull(), -1).otherwise(F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda cut: cut < value)))


def _earlier_ranges(ranged: DataFrame, total: Column, carry: Callable[[Column], Column]) -> DataFrame:
    """One row per range: ``carry`` of the totals of all earlier ranges."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.groupBy("_range").agg(total.alias("_total")).select("_range", carry(F.col("_total")).over(before).alias("_carry"))


def global_rank(df: DataFrame, order: list[str], name: str = "rank", rows_per_range: int = 100_000) -> DataFrame:
    """Add the 1-based rank of each row in the total order ``order`` (which must be unique)."""
    ranged = df.withColumn("_range", order_range(df, order[0], rows_per_range))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    earlier = _earlier_ranges(ranged, F.count(F.lit(1)), F.sum)
    ranked = ranged.withColumn("_local", local).join(earlier, "_range")
    return ranked.withColumn(name, F.coalesce("_carry", F.lit(0)) + F.col("_local")).drop("_range", "_local", "_carry")


def running_max_before(df: DataFrame, order: list[str], value: str, name: str = "max_before", rows_per_range: int = 100_000) -> DataFrame:
    """Add the maximum of ``value`` over all rows strictly earlier in the total order ``order``."""
    ranged = df.withColumn("_range", order_range(df, order[0], rows_per_range))
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = _earlier_ranges(ranged, F.max(value), F.max)
    # greatest() skips nulls: a range's first row has no local maximum, the first range nothing carried.
    ranked = ranged.withColumn("_local", F.max(value).over(inside)).join(earlier, "_range")
    return ranked.withColumn(name, F.greatest("_carry", "_local")).drop("_range", "_local", "_carry")


def asof_last(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str,
              right_order: list[str], values: list[str], bucket: str = "HOUR") -> DataFrame:
    """For each left row, ``values`` of the last right row with right_time <= left_time (same ``by``).

    "Last" is by (right_time, *right_order). Left and right rows are bucketed by time; within a
    (by, bucket) a window carries the last right row forward, and the last right row of earlier
    buckets comes from a small per-bucket table. Left keeps all its columns; values are null when
    no right row qualifies.
    """
    key = ["_t", "_kind", *[f"_o{i}" for i in range(len(right_order))]]
    val_type = F.struct(*[F.col(v) for v in values])
    r = right.select(
        *by, F.col(right_time).alias("_t"), F.lit(0).alias("_kind"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(right_order)],
        val_type.alias("_val"),
    )
    r = r.withColumn("_left", F.lit(None).cast(left.select(F.struct(*left.columns).alias("s")).schema["s"].dataType))
    lrows = left.select(
        *by, F.col(left_time).alias("_t"), F.lit(1).alias("_kind"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"_o{i}") for i, c in enumerate(right_order)],
        F.lit(None).cast(r.schema["_val"].dataType).alias("_val"),
        F.struct(*left.columns).alias("_left"),
    )
    both = r.unionByName(lrows).withColumn("_bucket", F.date_trunc(bucket, "_t"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(*key).rowsBetween(Window.unboundedPreceding, 0)
    scanned = both.withColumn("_in", F.last("_val", ignorenulls=True).over(inside))
    last_per_bucket = r.withColumn("_bucket", F.date_trunc(bucket, "_t")).groupBy(*by, "_bucket").agg(
        F.max_by("_val", F.struct(*key)).alias("_bval")
    )
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Every bucket holding left rows takes the last right row of the buckets before it.
    all_b = both.where("_kind = 1").select(*by, "_bucket").distinct().unionByName(
        last_per_bucket.select(*by, "_bucket")).distinct()
    carry = all_b.join(last_per_bucket, [*by, "_bucket"], "left").withColumn(
        "_carry", F.last("_bval", ignorenulls=True).over(earlier)
    ).select(*by, "_bucket", "_carry")
    hits = scanned.where("_kind = 1").join(carry, [*by, "_bucket"], "left").select(
        "_left", F.coalesce("_in", "_carry").alias("_match")
    )
    return hits.select("_left.*", *[F.col(f"_match.{v}").alias(v) for v in values])
