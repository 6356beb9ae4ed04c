"""Text quality as a sparse ensemble of rules, scored by Spark column expressions alone.

Shallow trees are grown over simple statistics of labelled texts. Each path from a root to a node is
a rule (a conjunction of comparisons), and a logistic regression with lasso penalty keeps the few
that matter. The fitted model is that short list of rules with weights; it compiles into one column
expression, so scoring needs no Python and no model server.

Results for odd input: a null text counts as an empty one and gets a score like any other; rows
without a label teach nothing; with labels of one kind only, every text gets the same score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.llm.language import held_out
from ledgerloop.llm.tables import read_documents
from ledgerloop.session import cut_lineage
from ledgerloop.sources.tables import read_table

GOOD = 0.7


def statistics(text: Column) -> dict[str, Column]:
    """What rules compare: sizes, and shares of characters or words between 0 and 1."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, " ")
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: 1 - F.length(F.regexp_replace(text, pattern, "")) / chars
    return {
        "chars": F.length(text).cast("double"),
        "word_chars": F.length(text) / F.size(words),
        "capitals": share(r"\p{Lu}+"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:'-]+"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
    }


@dataclass(frozen=True)
class Rule:
    """Holds if every comparison (statistic, is above, threshold) does."""

    parts: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        tests = [F.col(name) > at if above else F.col(name) <= at for name, above, at in self.parts]
        return reduce(lambda a, b: a & b, tests).cast("double")


@dataclass(frozen=True)
class RuleModel:
    intercept: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self) -> Column:
        """The probability of a good text, over columns named as in ``statistics``."""
        total = reduce(lambda a, b: a + b, [rule.column() * weight for rule, weight in self.weights], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, names: list[str], parts: tuple = ()) -> list[Rule]:
    """The rules of all nodes below a node of a fitted tree."""
    found = [Rule(parts)] if parts else []
    if node.subtreeDepth() == 0:
        return found
    name, at = names[node.split().featureIndex()], node.split().threshold()
    return found + _paths(node.leftChild(), names, (*parts, (name, False, at))) + _paths(node.rightChild(), names, (*parts, (name, True, at)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleModel:
    """Learns from about ``sample`` labelled documents at most, chosen by a hash of their ids."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label"))
    known = known.filter(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    share = sample / max(known.count(), sample)
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    rows = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", *[c.alias(n) for n, c in statistics(F.col("text")).items()]))
    size, good = rows.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.5))).first()
    if size == 0 or good in (0, 1):
        good = (good * size + 0.5) / (size + 1)
        return RuleModel(math.log(good / (1 - good)))
    names = [c for c in rows.columns if c != "label"]
    forest = RandomForestClassifier(labelCol="label", numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", subsamplingRate=0.5, seed=5)
    grown = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows))
    rules = list(dict.fromkeys(r for tree in grown.trees for r in _paths(tree._call_java("rootNode"), names)))
    held = cut_lineage(rows.select("label", *[r.column().alias(f"r{i}") for i, r in enumerate(rules)]))
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=50, standardization=False)
    fitted = lasso.fit(VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held))
    return RuleModel(fitted.intercept, tuple((r, float(w)) for r, w in zip(rules, fitted.coefficients, strict=True) if w))


def score_texts(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the statistics it rests on."""
    measured = docs.select("doc_id", *[c.alias(n) for n, c in statistics(F.col("text")).items()])
    return measured.withColumn("score", model.score())


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, and whether the model could have learned from it."""
    docs = read_documents(spark, tables_dir)
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
