"""Document fingerprints from closed syncmers, in DataFrame functions only.

A text is read as words (a letter of a script without blanks counts as a word). Of all runs of five
words, those are anchors whose smallest inner pair of words, by hash, is the first or the last.
Whether a run is an anchor depends on its own words alone, so equal passages have the same anchors
wherever they stand, and anchors can be matched by position.

A fingerprint is all anchors of a text in text order, each as 16 hexadecimal digits of its hash and 8
of its position. Anchors start at most three words apart, so that an edit anywhere but in the outermost
two words changes some. The likeness of two texts is the share of anchors that have a partner in the
other text, wherever it stands; each is the partner of one, so repetitions count as often as they occur.

Results for odd input: a null text counts as an empty one; a text without an anchor has one hash, of
all its words; equal texts have equal fingerprints and likeness 1.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloop.llm.tables import read_documents

BREAK = r"\s+|(?<=[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def anchors(text: Column) -> Column:
    """The anchors of a text as (position in words, hash), in text order."""
    words = F.transform(F.split(F.coalesce(text, F.lit("")), BREAK), lambda word: F.xxhash64(word))

    def of_pairs(pairs: Column) -> Column:
        after = lambda i, k: F.get(pairs, i + k)
        edge = lambda pair, i: F.least(pair, after(i, 3)) <= F.least(after(i, 1), after(i, 2))
        run = lambda pair, i: F.when(
            (i < F.size(pairs) - 3) & edge(pair, i), F.struct(i.alias("position"), F.xxhash64(pair, after(i, 1), after(i, 3)).alias("hash"))
        )
        found = F.filter(F.transform(pairs, run), lambda x: x.isNotNull())
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(pairs).alias("hash")))
        return F.when(F.size(found) > 0, found).otherwise(whole)

    # Each word with its successor; the last one with null, so that a single word has a hash too.
    return _let(_let(words, lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))), of_pairs)


def as_text(found: Column) -> Column:
    digits = lambda value, n: F.lpad(F.hex(value), n, "0")
    return F.lower(F.array_join(F.transform(found, lambda x: F.concat(digits(x["hash"], 16), digits(x["position"], 8))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of common anchors among all anchors of two texts, 0 to 1."""
    # Sorted, equal hashes stand together, those of a (even) before those of b (odd).
    both = F.sort_array(F.concat(F.transform(a["hash"], lambda h: h.bitwiseAND(-2)), F.transform(b["hash"], lambda h: h.bitwiseOR(1))))
    start = F.struct(F.lit(0).cast("long").alias("last"), F.lit(0).alias("open"), F.lit(0).alias("pairs"))

    def step(state: Column, h: Column) -> Column:
        of_b, before = h.bitwiseAND(1).cast("int"), F.when(h.bitwiseOR(1) == state["last"], state["open"]).otherwise(0)
        pair = F.least(of_b, before)
        return F.struct(h.bitwiseOR(1).alias("last"), (before + 1 - of_b - pair).alias("open"), (state["pairs"] + pair).alias("pairs"))

    return _let(F.aggregate(both, start, step, lambda state: state["pairs"]), lambda pairs: pairs / (F.size(a) + F.size(b) - pairs))


def _place(cuts: list[int], value: Column) -> Column:
    """How many of the ascending cuts are below the value: first by blocks of cuts, then within one block."""
    if not cuts:
        return F.lit(0)
    size = math.isqrt(len(cuts)) + 1
    blocks = [cuts[i : i + size] for i in range(0, len(cuts), size)]
    below = lambda some: F.size(F.filter(some, lambda cut: cut < value))
    text = F.lit(";".join(",".join(map(str, b)) for b in blocks))
    table = F.transform(F.split(text, ";"), lambda b: F.split(b, ",").cast("array<bigint>"))
    block = F.greatest(below(F.transform(table, lambda b: b[0])) - 1, F.lit(0))
    return block * size + below(F.get(table, block))


def with_next(docs: DataFrame, columns: list[str], rows_per_range: int = 4_000) -> DataFrame:
    """Adds ``next_<column>``: the values of the row with the next smaller doc_id, and of the largest after the last.

    Rows are dealt into ranges of doc_id of about equal size. Each range also gets a copy of the row
    that follows its last one, so that no window spans the table.
    """
    n = max(docs.count() // rows_per_range, 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10 * n + 1000)).first()[0] or []
    cuts = sorted(set(cuts)) if n > 1 else []
    part = _place(cuts, F.col("doc_id"))
    dealt = docs.withColumn("_part", F.when(F.col("doc_id").isNull(), -1).otherwise(part)).withColumn("_copy", F.lit(0))
    heads = {r["_part"]: r["head"] for r in dealt.select("_part", "doc_id").groupBy("_part").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads, reverse=True)
    before = F.create_map(*[F.lit(x) for k, p in enumerate(order) for x in (p, order[k - 1])]) if order else F.lit(None)
    leads = F.col("doc_id").isin([h for h in heads.values() if h is not None]) | F.col("doc_id").isNull()
    copies = dealt.filter(leads).withColumn("_part", before[F.col("_part")] if order else F.col("_part")).withColumn("_copy", F.lit(1))
    row = Window.partitionBy("_part").orderBy("_copy", F.desc_nulls_last("doc_id"), *[F.xxhash64(c) for c in columns])
    followed = dealt.unionByName(copies).withColumns({f"next_{c}": F.lead(c).over(row) for c in columns})
    return followed.filter("_copy = 0").drop("_part", "_copy")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of its next document and of a half-edited copy.

    The copy has its last half replaced by the start of the next document, which shows how far the
    fingerprint follows a text that is half the same.
    """
    docs = read_documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs, ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
    prints = {"print": "text", "edited_print": "edited", "next_print": "next_text"}  # much larger than the texts, so made after the shuffle
    rows = rows.withColumns({name: anchors(F.col(text)) for name, text in prints.items()})
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
