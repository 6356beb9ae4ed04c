"""Scoring with models kept as tables: fill values, type categories and trees with one split per level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.functions.parsing import sql_text
from ledgerloop.schema import NUMERIC_FEATURES


@dataclass
class StoredModel:
    reg_id: int | None
    medians: list[float]
    type_mode: str | None
    categories: list[str]
    bias: float
    trees: list[tuple[list[int], list[float], list[float]]]

    def leaves(self, numbers: np.ndarray, types: np.ndarray) -> Iterator[np.ndarray]:
        """Per tree the leaf of each row of numeric features (NaN if missing) and types (None if missing)."""
        types = np.where(pd.isna(types), self.type_mode, types)
        inputs = np.column_stack([np.where(np.isnan(numbers), self.medians, numbers), *[types == c for c in self.categories]])
        for features, borders, _ in self.trees:
            yield (inputs[:, features] > np.asarray(borders)) @ (1 << np.arange(len(features)))

    def log_odds(self, numbers: np.ndarray, types: np.ndarray) -> np.ndarray:
        total = np.full(len(numbers), self.bias)
        for leaf, (_, _, values) in zip(self.leaves(numbers, types), self.trees, strict=True):
            total += np.asarray(values)[leaf]
        return total

    def score(self, numbers: np.ndarray, types: np.ndarray) -> np.ndarray:
        """The positive-class probability of the rows."""
        return 1 / (1 + np.exp(-self.log_odds(numbers, types)))

    def score_sql(self) -> str:
        """The same probability as an expression over the columns of a feature-frame row, without Python workers."""
        kind = f"coalesce(type, {sql_text(self.type_mode)})"
        inputs = [f"coalesce(`{c}`, {float(m)!r}D)" for c, m in zip(NUMERIC_FEATURES, self.medians, strict=True)]
        inputs += [f"IF({kind} <=> {sql_text(c)}, 1.0D, 0.0D)" for c in self.categories]
        values = []
        for features, borders, leaves in self.trees:
            bits = [f"IF({inputs[f]} > {float(b)!r}D, {1 << j}, 0)" for j, (f, b) in enumerate(zip(features, borders, strict=True))]
            values.append(f"get(array({', '.join(f'{float(v)!r}D' for v in leaves)}), {' + '.join(bits) or '0'})")
        sums = [" + ".join(values[i : i + TREES_PER_SUM]) for i in range(0, len(values), TREES_PER_SUM)]
        return f"1 / (1 + exp(-({' + '.join([f'{float(self.bias)!r}D', *(f'({s})' for s in sums)])})))"

    def explanations(self) -> Explanations:
        """What each feature adds to the log-odds, for every leaf that a row can fall into.

        A row's leaf in a tree says on which side of each split it lies, and the filled-in row's sides are fixed.
        So a feature's Shapley value depends on the leaf alone and is worked out once, not once per row.
        """
        player = [*range(len(NUMERIC_FEATURES)), *[len(NUMERIC_FEATURES)] * len(self.categories)]
        filled = [*self.medians, *[float(c == self.type_mode) for c in self.categories]]
        base, tables = self.bias, []
        for features, borders, leaves in self.trees:
            players = sorted({player[f] for f in features})
            bits = [sum(1 << j for j, f in enumerate(features) if player[f] == p) for p in players]
            start = sum(1 << j for j, (f, b) in enumerate(zip(features, borders, strict=True)) if filled[f] > b)
            leaf, values = np.arange(1 << len(features)), np.asarray(leaves)
            # Per set of features with the row's own values: the tree's value for each leaf of the row.
            by_set = []
            for members in range(1 << len(players)):
                own = sum(m for k, m in enumerate(bits) if members >> k & 1)
                by_set.append(values[(leaf & own) | (start & ~own)])
            table = np.zeros((len(leaf), len(NUMERIC_FEATURES) + 1))
            for members in range(1 << len(players)):
                size = members.bit_count()
                for k, p in enumerate(players):
                    if not members >> k & 1:
                        weight = 1 / (len(players) * comb(len(players) - 1, size))
                        table[:, p] += weight * (by_set[members | 1 << k] - by_set[members])
            base += values[start]
            tables.append(table)
        return Explanations(self, float(base), tables)

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the model as one row each of the tables ``models`` and ``model_trees`` hold."""
        about = (self.reg_id, self.medians, self.type_mode, self.categories, self.bias)
        trees = [(self.reg_id, i, *tree) for i, tree in enumerate(self.trees, 1)]
        spark.createDataFrame([about], MODEL_SCHEMA).coalesce(1).write.parquet(f"{path}/model")
        spark.createDataFrame(trees, TREE_SCHEMA).coalesce(1).write.parquet(f"{path}/trees")


@dataclass
class Explanations:
    """``tables`` holds, per tree and leaf, the contribution of each numeric feature and of the type."""

    model: StoredModel
    base_log_odds: float
    tables: list[np.ndarray]

    def contributions(self, numbers: np.ndarray, types: np.ndarray) -> np.ndarray:
        total = np.zeros((len(numbers), len(NUMERIC_FEATURES) + 1))
        for leaf, table in zip(self.model.leaves(numbers, types), self.tables, strict=True):
            total += table[leaf]
        return np.where(np.abs(total) < NOTHING, 0.0, total)


#: Contributions smaller than this are left over from rounding.
NOTHING = 1e-9
#: Nesting of the sum over all trees stays shallow.
TREES_PER_SUM = 20
MODEL_SCHEMA = "reg_id long, medians array<double>, type_mode string, categories array<string>, bias double"
TREE_SCHEMA = "reg_id long, tree_no long, split_features array<int>, split_borders array<double>, leaf_values array<double>"


def read_saved(spark: SparkSession, path: str) -> StoredModel:
    """A model that ``save`` wrote."""
    return load(spark.read.parquet(f"{path}/model"), spark.read.parquet(f"{path}/trees"))[0]


def load(models: DataFrame, trees: DataFrame) -> list[StoredModel]:
    """The given models with their trees, on the driver: pass few at a time."""
    grown: dict[int, list] = {}
    for r in trees.join(models.select(F.col("reg_id").alias("_id")), F.col("reg_id").eqNullSafe(F.col("_id")), "left_semi").dropDuplicates(["reg_id", "tree_no"]).orderBy("reg_id", "tree_no").collect():
        grown.setdefault(r["reg_id"], []).append((r["split_features"], r["split_borders"], r["leaf_values"]))
    return [StoredModel(r["reg_id"], r["medians"], r["type_mode"], r["categories"], r["bias"], grown.get(r["reg_id"], [])) for r in models.collect()]


def _inputs(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return pdf[NUMERIC_FEATURES].to_numpy(np.float64), pdf["type"].to_numpy(object)


def with_score(rows: DataFrame, model: StoredModel) -> DataFrame:
    """Feature-frame rows with their ``fraud_score``."""
    return rows.withColumn("fraud_score", F.expr(model.score_sql()))


def with_explanation(rows: DataFrame, model: StoredModel) -> DataFrame:
    """Batch, line, log-odds and each feature's contribution to them (the type last) of feature-frame rows."""
    explained = model.explanations()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            inputs = _inputs(pdf)
            yield pd.DataFrame({
                "batch_id": pdf["batch_id"], "line_no": pdf["line_no"], "log_odds": model.log_odds(*inputs),
                "base_log_odds": explained.base_log_odds, "contributions": list(explained.contributions(*inputs))})

    return rows.select("batch_id", "line_no", *NUMERIC_FEATURES, "type").mapInPandas(
        run, "batch_id long, line_no long, log_odds double, base_log_odds double, contributions array<double>")


class _Codes:
    """Numeric features as the number of split borders below each value, over the borders of all given models.

    A value lies above a border if its code is greater than the border's place, so a split compares small whole
    numbers, and a row's values are looked up once for all models.
    """

    def __init__(self, models: list[StoredModel]):
        wanted: list[list[float]] = [[] for _ in NUMERIC_FEATURES]
        for model in models:
            for features, borders, _ in model.trees:
                for f, b in zip(features, borders, strict=True):
                    if f < len(wanted):
                        wanted[f].append(b)
        self.borders = [np.unique(np.array(w, np.float64)) for w in wanted]

    def of(self, feature: int, values: np.ndarray) -> np.ndarray:
        borders = self.borders[feature]
        return np.where(np.isnan(values), 0, np.searchsorted(borders, values)).astype(np.min_scalar_type(len(borders)))

    def splits(self, model: StoredModel) -> list[tuple[list[tuple[int, int]], np.ndarray]]:
        """Per tree its splits, as columns and the codes they compare with, and its leaves' values."""
        def place(f: int, b: float) -> int:
            return int(np.searchsorted(self.borders[f], b)) if f < len(self.borders) else int(np.floor(np.clip(b, -1, 1)))

        return [([(f, place(f, b)) for f, b in zip(features, borders, strict=True)], np.asarray(leaves, np.float64))
                for features, borders, leaves in model.trees]


def _type_codes(types: np.ndarray) -> tuple[np.ndarray, list]:
    """Types as numbers, and the types they stand for; the last one is the missing type."""
    codes, names = pd.factorize(types)
    return np.where(codes < 0, len(names), codes), [*names, None]


def _coded_log_odds(model: StoredModel, splits: list, fills: list, codes: list, missing: list, types: tuple[np.ndarray, list]) -> np.ndarray:
    """``log_odds`` of rows whose features are codes."""
    columns = [np.where(gone, fill, code) if gone is not None else code for code, gone, fill in zip(codes, missing, fills, strict=True)]
    kind, names = types
    names = [model.type_mode if name is None else name for name in names]
    columns += [np.array([name == c for name in names], np.uint8).take(kind) for c in model.categories]
    above: dict[tuple[int, int], np.ndarray] = {}
    total, value = np.full(len(kind), model.bias), np.empty(len(kind))
    for levels, values in splits:
        small = np.min_scalar_type(len(values) - 1).type
        leaf = np.zeros(len(kind), small)
        for level, split in enumerate(levels):
            if split not in above:
                above[split] = (columns[split[0]] > split[1]).view(np.uint8)
            leaf += above[split] * small(1 << level)
        total += np.take(values, leaf.astype(np.intp), out=value, mode="clip")
    return total


#: Rows of a task whose scores are counted together.
ROWS_PER_COUNT = 200_000


def score_counts(rows: DataFrame, models: list[StoredModel]) -> DataFrame:
    """Per model and distinct score: p positives and n negatives among labelled feature-frame rows.

    Scores are counted before they are shuffled, so the shuffle doesn't hold a row per model and transaction.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _Codes(models)
        ready = [(model, coder.splits(model), [coder.of(f, np.array([m], np.float64))[0] for f, m in enumerate(model.medians)]) for model in models]

        def count(parts: list) -> Iterator[pd.DataFrame]:
            positive = np.concatenate([p[-1] for p in parts])
            for model, splits, fills in ready:
                score = 1 / (1 + np.exp(-np.concatenate([_coded_log_odds(model, splits, fills, *p[:-1]) for p in parts])))
                for side, (p, n) in ((positive, (1, 0)), (~positive, (0, 1))):
                    found, times = np.unique(score[side], return_counts=True)
                    yield pd.DataFrame({"reg_id": model.reg_id, "score": found, "p": times * p, "n": times * n})

        parts, held = [], 0
        for pdf in batches:
            numbers, types = _inputs(pdf)
            gone = np.isnan(numbers)
            parts.append(([coder.of(f, v) for f, v in enumerate(numbers.T)], [g if g.any() else None for g in gone.T], _type_codes(types), pdf["label"].to_numpy() == 1))
            held += len(pdf)
            if held >= ROWS_PER_COUNT:
                yield from count(parts)
                parts, held = [], 0
        if parts:
            yield from count(parts)

    counts = rows.select(*NUMERIC_FEATURES, "type", "label").mapInPandas(run, "reg_id long, score double, p long, n long")
    return counts.groupBy("reg_id", "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
