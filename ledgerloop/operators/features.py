"""Feature preparation: balance features, the model's feature frame, imputation and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloop.functions.parsing import nan_to_null, sql_text
from ledgerloop.schema import BALANCE_FEATURES, NUMERIC_FEATURES, RAW_NUMERIC_FEATURES


def balance_feature_columns(
    amount: Column, old_org: Column, new_orig: Column, old_dest: Column, new_dest: Column
) -> dict[str, Column]:
    """The two balance deltas and two balance errors, operands in this order (floats)."""
    return {
        "origin_balance_delta": nan_to_null(old_org - new_orig),
        "destination_balance_delta": nan_to_null(new_dest - old_dest),
        "origin_balance_error": nan_to_null((old_org - amount) - new_orig),
        "destination_balance_error": nan_to_null((old_dest + amount) - new_dest),
    }


def with_balance_features(df: DataFrame) -> DataFrame:
    """Add the four balance features; a null or NaN operand gives null."""
    cols = {c: nan_to_null(F.col(c).cast("double")) for c in
            ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]}
    return df.withColumns(balance_feature_columns(
        cols["amount"], cols["oldbalanceOrg"], cols["newbalanceOrig"],
        cols["oldbalanceDest"], cols["newbalanceDest"],
    ))


def feature_frame(txns: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keys, the 11 numeric features as doubles (NaN as null), type as stored and the label."""
    keys = keys if keys is not None else ["batch_id", "line_no"]
    raw = {c: nan_to_null(F.col(c).cast("double")) for c in RAW_NUMERIC_FEATURES}
    derived = balance_feature_columns(
        raw["amount"], raw["oldbalanceOrg"], raw["newbalanceOrig"],
        raw["oldbalanceDest"], raw["newbalanceDest"],
    )
    cols = [F.col(k) for k in keys]
    cols += [raw[c].alias(c) for c in RAW_NUMERIC_FEATURES]
    cols += [derived[c].alias(c) for c in BALANCE_FEATURES]
    cols += [F.col("type"), F.col("isFraud").cast("int").alias("label")]
    return txns.select(*cols)


def long_features(features: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Unpivot the numeric features to (keys, feature_index, feature, value).

    Used after a per-row computation; every aggregate over it is keyed by (keys, feature), so the
    map side combines before the shuffle.
    """
    extra = extra or []
    stack = ", ".join(f"{i}, '{c}', `{c}`" for i, c in enumerate(NUMERIC_FEATURES))
    return features.selectExpr(
        *[f"`{k}`" for k in keys + extra],
        f"stack({len(NUMERIC_FEATURES)}, {stack}) AS (feature_index, feature, value)",
    )


FEATURE_INDEX = {c: i for i, c in enumerate(NUMERIC_FEATURES)}


def _q(name: str) -> str:
    return f"`{name}`"


# Rank error of the bracketing pass as a share of a group's values.
MEDIAN_SKETCH_ACCURACY = 10_000
# Types are text as received; a column with more distinct values than this doesn't hold categories.
MAX_CATEGORIES = 10_000


def exact_medians(features: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Exact median per (keys, feature) of non-null values; the mean of the two middle values
    when their count is even.

    No group is gathered: an approximate-percentile pass brackets the two middle ranks by more than
    its error, a second pass counts the values below the bracket and the rows of each distinct value
    inside it, and running sums over these counts find the middle values. However often a value
    repeats, it is one counted row.
    """
    group = [*keys, "feature_index", "feature"]
    long = long_features(features, keys).where("value IS NOT NULL")
    if columns is not None:
        long = long.where(F.col("feature").isin(columns))
    margin = 3.0 / MEDIAN_SKETCH_ACCURACY
    brackets = long.groupBy(*group).agg(
        F.expr("count(1) AS m"),
        F.expr(f"percentile_approx(value, array({0.5 - margin!r}D, {0.5 + margin!r}D), {MEDIAN_SKETCH_ACCURACY}) AS _br"),
    )
    # Null stands for all values below the bracket.
    counted = long.join(brackets, group).where("value <= _br[1]").groupBy(
        *group, "m", F.expr("IF(value < _br[0], NULL, value) AS value")).agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("value")))
    return counted.withColumn("_upto", running).groupBy(*group, "m").agg(
        F.expr("(min(IF(_upto > (m - 1) div 2, value, NULL)) + min(IF(_upto > m div 2, value, NULL))) / 2.0D AS median"))


def type_modes(txns: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: the most frequent non-null type (ties to the smallest) and its count."""
    counts = txns.where("type IS NOT NULL").groupBy(*keys, "type").agg(F.count(F.lit(1)).alias("mode_count"))
    w = Window.partitionBy(*keys).orderBy(F.col("mode_count").desc(), F.col("type").asc())
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        *keys, F.col("type").alias("type_mode"), "mode_count"
    )


class FittedPreprocessor:
    """Fitted imputation and encoding: per-feature fill values, the type mode and categories.

    The fitted values are small (11 doubles, one string, the distinct types of the fitting rows),
    so they are held as literals and applied as one projection, which also saves with a pipeline.
    """

    def __init__(self, fill_values: list[float], type_mode: str | None, categories: list[str]):
        self.fill_values = [float(v) for v in fill_values]
        self.type_mode = type_mode
        self.categories = list(categories)

    @staticmethod
    def fit(features: DataFrame) -> "FittedPreprocessor":
        """Fit on feature-frame rows (one group): exact medians, type mode, sorted categories."""
        f = features.withColumn("_g", F.lit(1))
        med = {r["feature"]: r["median"] for r in exact_medians(f, ["_g"]).collect()}
        fills = [med.get(c) if med.get(c) is not None else 0.0 for c in NUMERIC_FEATURES]
        mode_rows = type_modes(f, ["_g"]).collect()
        mode = mode_rows[0]["type_mode"] if mode_rows else None
        types = f.where("type IS NOT NULL").select("type").distinct().limit(MAX_CATEGORIES + 1).collect()
        if len(types) > MAX_CATEGORIES:
            raise ValueError(f"type has more than {MAX_CATEGORIES} distinct values; it doesn't hold categories")
        cats = sorted(r["type"] for r in types)
        return FittedPreprocessor(fills, mode, cats)

    def categories_sql(self) -> str:
        return "array(" + ", ".join(sql_text(c) for c in self.categories) + ")" if self.categories \
            else "CAST(array() AS ARRAY<STRING>)"

    def features_array_sql(self) -> str:
        """One array<double>: imputed numeric features in order, then the one-hot type."""
        nums = [f"coalesce({_q(c)}, {v!r}D)" for c, v in zip(NUMERIC_FEATURES, self.fill_values)]
        t = f"coalesce(type, {sql_text(self.type_mode)})"
        hot = [f"IF(coalesce({t} = {sql_text(c)}, false), 1.0D, 0.0D)" for c in self.categories]
        return "array(" + ", ".join(nums + hot) + ")"


def fitted_groups(features: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of feature-frame rows what ``FittedPreprocessor.fit`` finds: fill_values, type_mode and categories.

    Groups with more than ``MAX_CATEGORIES`` types are left out.
    """
    medians = exact_medians(features, keys).groupBy(*keys).agg(F.array(*[
        F.coalesce(F.max(F.when(F.col("feature") == c, F.col("median"))), F.lit(0.0)) for c in NUMERIC_FEATURES]).alias("fill_values"))
    types = features.where("type IS NOT NULL").select(*keys, "type").distinct().groupBy(*keys).agg(F.array_sort(F.collect_list("type")).alias("categories"))
    fitted = features.select(*keys).distinct().join(medians, keys, "left").join(type_modes(features, keys), keys, "left").join(types, keys, "left")
    zeros = F.array(*[F.lit(0.0) for _ in NUMERIC_FEATURES])
    return fitted.select(
        *keys, F.coalesce("fill_values", zeros).alias("fill_values"), "type_mode",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories")).where(F.size("categories") <= MAX_CATEGORIES)


def group_features_sql() -> str:
    """``FittedPreprocessor.features_array_sql`` for rows that carry their group's fitted values as columns."""
    nums = ", ".join(f"coalesce({_q(c)}, fill_values[{i}])" for i, c in enumerate(NUMERIC_FEATURES))
    return f"concat(array({nums}), transform(categories, c -> IF(coalesce(coalesce(type, type_mode) = c, false), 1.0D, 0.0D)))"
