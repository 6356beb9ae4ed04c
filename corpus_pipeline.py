"""Raw documents to SentencePiece ids in five stages.

Each stage takes what the one before it kept, written as Parquet and read again:

1. language ID drops documents whose language can't be told;
2. line dedup removes lines that repeat an earlier one;
3. SimHash keeps one document of each group of near-duplicates;
4. decontamination cuts benchmark passages out of texts;
5. SentencePiece turns each text into ids with the source bytes they stand for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloop.llm import contamination, language, lines, pieces, simhash
from ledgerloop.llm.tables import small_batches
from ledgerloop.session import new_run_dir
from ledgerloop.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return language.keep_identified(docs, language.fit(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return lines.drop_repeated(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return simhash.keep_first(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return contamination.cut_passages(docs, contamination.benchmark_phrases(read_table(spark, sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return pieces.encode_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; what each kept stays in the shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
