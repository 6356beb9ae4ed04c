"""Documents for the tests. All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that the operators don't know, some named like columns that they use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, line string, words string, place string, found string, runs string, first string"


def documents(spark: SparkSession, texts: list[str | None] | dict[int | None, str | None] | list[tuple]) -> DataFrame:
    pairs = texts.items() if isinstance(texts, dict) else texts if texts and isinstance(texts[0], tuple) else enumerate(texts)
    rows = [(i, t, "xx", "s", len(t or ""), "a", "b", "c", "d", "e", "f") for i, t in pairs]
    return spark.createDataFrame(rows, SCHEMA)


def words(seed: int, n: int, kinds: int = 10_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


#: Null, empty, blank and very long texts, single words, unusual white space and scripts, and copies.
ODD = [None, "", "  \n\t ", "word", "a b", "é ü ñ\n\nß", "梦想 こんにちは", "x" * 50_000, " ".join(words(1, 30_000)), "a b", None, "end  of  it \n "]
