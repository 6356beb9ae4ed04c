"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits form groups.

A fingerprint bit is 1 if it is set in more than half of the hashes of the text's word shingles,
repeats included. Fingerprints within ``max_bits`` bits of each other are linked, and a group is
everything reachable over links.

Copies share a fingerprint, so the search runs over distinct fingerprints only. Two fingerprints
within ``max_bits`` bits agree in two of ``max_bits + 2`` blocks of bits, so those that share a pair
of blocks are the pairs to look at. Each fingerprint carries its Hamming distances to fixed pivots; a pair is
discarded as soon as one of these differs by more than ``max_bits`` (the triangle inequality), and
the survivors' differing bits are counted.

Results for odd input: a null or blank text has fingerprint zero and is linked like any other;
repeated rows are in one group; a null id never is a group's name unless all its ids are null.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.llm.memo import held
from ledgerloop.llm.tables import read_documents
from ledgerloop.operators.components import connected
from ledgerloop.session import cut_lineage

HASH_SEED = 42
BITS = 64
#: Fingerprints that every distance table refers to; any fixed set gives the same result.
PIVOTS = np.random.default_rng(64).integers(-(2**63), 2**63, 16).tolist()


def text_fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(len(words) - shingle + 1, 1)
    starts = np.concatenate([[0], ends[: n - 1] + 1])
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[-n:].tolist(), strict=True)])
    ones = np.zeros(BITS, np.int64)
    for at in range(0, 8 * n, 8 * 255):  # sums of so many bits fit into a byte
        bits = np.unpackbits(np.frombuffer(hashes[at : at + 8 * 255], np.uint8)).reshape(-1, BITS)
        ones += np.add.reduce(bits, 0, np.uint8)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    def column(texts: pd.Series) -> pd.Series:
        held("fingerprints", lambda: None)
        return pd.Series([text_fingerprint(t or "", shingle) for t in texts], dtype="int64")

    return F.pandas_udf(column, "long")(text)


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of distinct fingerprints ``p`` that differ in at most ``max_bits`` bits."""
    edges = [BITS * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:], strict=False)]
    masks = [m - (m >> 63 << 64) for m in (x | y for x, y in combinations(blocks, 2))]
    shared = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("p").bitwiseAND(m).alias("part")) for i, m in enumerate(masks)]))
    distances = [F.bit_count(F.col("p").bitwiseXOR(pivot)).alias(f"d{k}") for k, pivot in enumerate(PIVOTS)]
    table = prints.select("p", *distances).select("*", shared.alias("at")).select("*", "at.i", "at.part").drop("at")
    x, y = table.alias("x"), table.alias("y")
    near = F.lit(True)
    for k in range(len(PIVOTS)):
        near &= F.abs(F.col(f"x.d{k}") - F.col(f"y.d{k}")) <= max_bits
    same = (F.col("x.i") == F.col("y.i")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.p") < F.col("y.p"))
    differ = F.bit_count(F.col("x.p").bitwiseXOR(F.col("y.p")))
    return x.join(y, same & near & (differ <= max_bits)).select(F.col("x.p").alias("a"), F.col("y.p").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` (the group's smallest doc_id) of every document."""
    marked = cut_lineage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("p")))
    prints = marked.groupBy("p").agg(F.min("doc_id").alias("first"))
    roots = connected(_links(prints, max_bits))
    named = prints.join(roots, prints["p"] == roots["node"], "left").select("p", "first", F.coalesce("root", "p").alias("root"))
    least = named.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = named.join(least, "root").select("p", "component_id")
    return marked.join(groups, "p").select("doc_id", F.col("p").alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicates(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Documents without the later ones of each group; the one with the smallest id stays, with rows repeated under that id."""
    later = near_duplicates(docs, shingle, max_bits).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti")
