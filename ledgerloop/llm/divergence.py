"""Which sources of a language use words differently, and which words set a source apart.

Terms are runs of letters (any character beyond ASCII counts as one), with A-Z in lower case. A language
keeps the terms that occur in at least ``min_docs`` of its documents. Each source of a language, and the
language as a whole, gives every kept term a smoothed share p in billionths; the divergence of p from q is
floor((p - q)^2 / q), summed over terms for a pair of sources.

Strings are materialised late. Tasks tally their terms and write the tallies once, strings in a column of
their own. Counting then reads and shuffles 64-bit digests only. The smallest and largest string of each
kept digest show whether two terms share it; such digests are split by their strings in a second count.
Texts are joined back just for the terms that the result names.

Results for odd input: null text, lang and source are read as ''. A source without terms is compared like
any other. Repeated rows and ids count as separate documents. Without kept terms all values are 0 and no terms are
listed; an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloop.llm.tables import read_documents, stored

SCALE = 1_000_000_000
#: Bytes of UTF-8 as they count in terms: A-Z in lower case, other ASCII bytes but a-z as blanks.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: A task writes its tallies when it holds so many; more make fewer rows, and no other result.
TALLIES_HELD = 400_000
#: Numbers in one block of the comparison of sources.
BLOCK = 2_000_000


def tallies(docs: DataFrame, digest_bits: int = 64, shared: frozenset[int] = frozenset()) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of each term per language and source, once or more per task.

    ``term`` is null where the same task has named it already. ``twin`` is '' unless the term's digest is in ``shared``.
    """
    shift = 64 - digest_bits

    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}
        for (lang, source), (n, seen) in counts.items():
            new = n.keys() - known.keys()
            known.update((t, xxhash.xxh64_intdigest(t) >> shift) for t in new)
            digests = np.array([known[t] for t in n], np.uint64).view(np.int64)
            twins = [t if d in shared else b"" for t, d in zip(n, digests.tolist(), strict=True)] if shared else [b""] * len(n)
            columns = {
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()), "digest": pa.array(digests),
                "twin": pa.array(twins, pa.binary()).cast(pa.string()), "term": pa.array([t if t in new else None for t in n], pa.binary()).cast(pa.string()),
                "n": pa.array(n.values(), pa.int64()), "docs": pa.array([seen[t] for t in n], pa.int64()),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(lambda: (Counter(), Counter())), 0
        for batch in batches:
            for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source")), strict=True):
                n, seen = counts[lang, source]
                words = text.encode().translate(TERM_BYTES).split()
                held -= len(n)
                n.update(words)
                seen.update(set(words))
                held += len(n)
                if held > TALLIES_HELD:
                    yield from rows(counts)
                    counts.clear()
                    held = 0
        yield from rows(counts)

    filled = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return filled.mapInArrow(tally, "lang string, source string, digest long, twin string, term string, n long, docs long")


def _kept(parts: DataFrame, min_docs: int) -> DataFrame:
    """Each kept term of a language with its occurrences per source; ``twin`` tells terms of one digest apart."""
    dealt = parts.select("lang", "digest", "twin", "source", "n", "docs").repartition("lang", "digest", "twin")
    by_source = dealt.groupBy("lang", "digest", "twin", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = by_source.groupBy("lang", "digest", "twin").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return terms.filter(F.col("docs") >= min_docs).drop("docs")


def kept_terms(docs: DataFrame, min_docs: int, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The kept terms, and the tallies that name them. Terms that share a digest, if there are any, are told apart by ``twin``."""
    parts = stored(tallies(docs, digest_bits), "tallies")
    kept = stored(_kept(parts, min_docs), "terms")
    texts = parts.select("digest", "term").filter("term IS NOT NULL").join(kept.select("digest").distinct(), "digest", "left_semi")
    ends = texts.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
    # Among n terms about n^2 / 2^65 pairs share a digest: a handful even among billions.
    shared = frozenset(r["digest"] for r in ends.filter("low != high").select("digest").collect())
    if shared:
        parts = stored(tallies(docs, digest_bits, shared), "tallies")
        kept = stored(_kept(parts, min_docs), "terms")
    return kept, parts


def _share(count: str, total: str, kept: str) -> str:
    """A smoothed share in billionths."""
    return f"(1 + ({SCALE} * ({count} + 1)) div ({total} + {kept}))"


def compare_sources(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``value``, the divergence of each source from each other source of its language.

    ``groups`` has one row per language: its number of kept terms and its sources with their totals. Every task
    adds up its terms' divergences for all pairs of sources at once.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, sums = {}, {}
        for batch in batches:
            langs, counts = batch.column("lang").dictionary_encode(), batch.column("counts")
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = np.flatnonzero(langs.indices.to_numpy() == code)
                if lang not in about:
                    sources = json.loads(batch.column("sources")[rows[0]].as_py())
                    about[lang] = pa.array([s["source"] for s in sources]), np.array([s["total"] + s["kept"] for s in sources], np.int64)
                    sums[lang] = np.zeros((len(sources), len(sources)), np.int64)
                names, totals = about[lang]
                step = max(BLOCK // len(names) ** 2, 1)
                for at in range(0, len(rows), step):
                    block = counts.take(pa.array(rows[at : at + step]))
                    used = block.flatten()
                    n = np.zeros((len(block), len(names)), np.int64)
                    n[pc.list_parent_indices(block).to_numpy(), pc.index_in(used.field("source"), names).to_numpy()] = used.field("n").to_numpy()
                    n, times = np.unique(n, axis=0, return_counts=True)  # most terms are rare and have the counts of others
                    p = 1 + SCALE * (n + 1) // totals
                    sums[lang] += np.einsum("tij,t->ij", np.square(p[:, :, None] - p[:, None, :]) // p[:, None, :], times)
        for lang, total in sums.items():
            names = about[lang][0].to_pylist()
            for i, source in enumerate(names):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(names), "source": [source] * len(names), "item": names, "value": total[i]})

    packed = F.to_json(F.transform("sources", lambda s: s.withField("kept", F.col("kept")))).alias("sources")
    parts = kept.select("lang", "counts").join(groups.select("lang", packed), "lang").mapInArrow(pairs, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def telling_terms(kept: DataFrame, groups: DataFrame, parts: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each source uses more than its language does, by their divergence."""
    by_source = kept.select("lang", "digest", "twin", "total", F.inline("counts")).withColumnRenamed("total", "lang_n")
    totals = groups.select("lang", "kept", "lang_total", F.inline("sources"))
    p, q = _share("n", "total", "kept"), _share("lang_n", "lang_total", "kept")
    shares = by_source.join(totals, ["lang", "source"]).selectExpr("lang", "source", "digest", "twin", f"{p} AS p", f"{q} AS q").filter("p > q")
    values = shares.selectExpr("lang", "source", "digest", "twin", "((p - q) * (p - q)) div q AS value")
    # The value of the last listed term, from counted values: equal values may be very many.
    falling = W.partitionBy("lang", "source").orderBy(F.desc("value"))
    highest = values.groupBy("lang", "source", "value").count().withColumn("place", F.row_number().over(falling)).filter(F.col("place") <= top)
    above = highest.withColumn("above", F.sum("count").over(falling) - F.col("count")).filter(F.col("above") < top)
    last = above.groupBy("lang", "source").agg(F.min("value").alias("least"))
    listed = values.join(last, ["lang", "source"]).filter("value >= least").drop("least")
    named = parts.select("digest", "twin", "term").filter("term IS NOT NULL").join(listed.select("digest", "twin").distinct(), ["digest", "twin"], "left_semi").distinct()
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = listed.join(named.withColumnRenamed("term", "item"), ["digest", "twin"]).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= top).select("lang", "source", "item", "value", "rank")


def audit(docs: DataFrame, min_docs: int = 3, top: int = 200, digest_bits: int = 64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Part 'pair' compares a source with every other one of its language, part 'term' lists its most telling terms.
    """
    kept, parts = kept_terms(docs, min_docs, digest_bits)
    occurring = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    used = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_source = occurring.join(used, ["lang", "source"], "left").fillna(0, ["total"])
    sources = by_source.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"), F.sum("total").alias("lang_total"))
    groups = sources.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").fillna(0, ["kept"])
    groups = stored(groups, "sources")

    names = groups.select("lang", F.explode("sources.source").alias("source"), "sources")
    others = names.select("lang", "source", F.explode("sources.source").alias("item")).filter("source != item")
    values = others.join(compare_sources(kept, groups), ["lang", "source", "item"], "left").fillna(0, ["value"])
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = values.withColumn("rank", F.row_number().over(order))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(telling_terms(kept, groups, parts, top).withColumn("part", F.lit("term")))
    return both.select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit(read_documents(spark, tables_dir))
