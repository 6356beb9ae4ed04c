"""Line deduplication by an exact set-similarity join, in DataFrame functions only.

Words are what white space separates; how much of it, and indentation, don't matter.
A line is the set of its runs of five words. A line goes if an earlier one (smaller doc_id, or
earlier in the same document) has a Jaccard similarity of ``SIMILARITY`` or more. The only run of a
line of fewer than five words is the whole line, so it goes if an earlier one has the same words.

Blank lines stay, and so do short lines that give a text its structure: indented ones, as in source
code, those that end in a semicolon, an opening bracket or "):", and those without a letter or digit. Pass
``structure=None`` to compare every line but the blank ones.

1. Lines whose very words stood earlier are found by hash and take no part in the rest.
2. Words are counted in hash classes over all documents. Each line's runs are ordered by how rare
   their first word is; two similar lines must share one of their first few runs (prefix filter).
3. Runs in the first few of one line only are dropped. What is left is a small part of the corpus.
4. Each line is compared with the first holder of each run that it shares. This settles near copies,
   however many there are, with one comparison or a few each.
5. Lines that this didn't settle are compared with the last few holders before them, and then with every
   earlier one; each time only with those that pass the length and positional filters, and whose runs,
   marked as bits in a few numbers, don't differ in too many bits.

Runs that many lines hold are dealt over several tasks in step 3; later steps join on keys that
Spark splits if they are skewed.

Results for odd input: null and empty texts have no line to remove; rows repeated under one doc_id
count as one document; documents with a null id stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloop.llm.tables import free_shuffles, read_documents, stored

RUN = 5
SIMILARITY = 0.8
#: Lines of at most four words that are indented, have no letter or digit, or end like source code; a long text in a script without blanks isn't short.
STRUCTURE = (
    r"^(?=\s*+(?:\S++\s*+){0,4}+$)(?!.*[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{5})"
    r"(?:[ \t]|[^\p{L}\p{N}]*+$|.*(?:[{(\[;]|\):)\s*$)"
)
MARKS = 4
NEIGHBOURS = 3
CLASSES = 1 << 16
SPREAD = 64
#: A hash keeps its lower 57 bits; the 6 bits above hold the rarity.
LOW = (1 << 57) - 1


def _words(text: str) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _lines(docs: DataFrame) -> DataFrame:
    parted = docs.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    return parted.select("doc_id", "line", "text", _words("text").alias("words"))


def _rarity(docs: DataFrame) -> tuple[Column, int]:
    """How often the words of each hash class occur, as powers of two in a run's upper bits; and the power from which a run may be a hot key."""
    word = F.explode(_words("text")).alias("word")
    of = F.pmod(F.xxhash64("word"), F.lit(CLASSES)).alias("class")
    counts = {r["class"]: r["n"] for r in docs.select(word).groupBy(of).agg(F.count("*").alias("n")).collect()}
    powers = [counts.get(k, 0).bit_length() << 57 for k in range(CLASSES)]
    hot = (2 * sum(counts.values()) // CLASSES + 1).bit_length() + 1
    return F.split(F.lit(",".join(map(str, powers))), ",").cast("array<bigint>"), hot


def _runs(lines: DataFrame, powers: Column) -> DataFrame:
    """Adds ``runs``: hashes of all different runs of a line, rare ones first."""
    hashed = lines.withColumn("words", F.transform("words", lambda w: F.xxhash64(w)))

    def run(first: Column, i: Column) -> Column:
        rarity = F.get(powers, F.pmod(first, F.lit(CLASSES)).cast("int"))
        return rarity.bitwiseOR(F.xxhash64(F.slice("words", i + 1, F.lit(RUN))).bitwiseAND(LOW))

    runs = F.slice(F.transform("words", run), F.lit(1), F.size("words") - (RUN - 1))
    return hashed.select("doc_id", "line", F.sort_array(F.array_distinct(runs)).alias("runs"))


def _shared(lines: DataFrame, hot: int) -> DataFrame:
    """(run, doc_id, line, size, place) for runs that are in the prefix of more than one line."""
    size = F.size("runs")
    prefix = F.slice("runs", F.lit(1), size - F.ceil(size * SIMILARITY - 1e-9).cast("int") + 1)
    rows = lines.select("doc_id", "line", size.alias("size"), F.posexplode(prefix).alias("place", "run"))
    spread = F.when(F.shiftright("run", 57) >= hot, F.pmod("doc_id", F.lit(SPREAD)) + 1).otherwise(0)
    rows = rows.withColumn("spread", spread)
    same = Window.partitionBy("run", "spread").orderBy("run")
    alone = F.lag("size").over(same).isNull() & F.lead("size").over(same).isNull() & (F.col("spread") == 0)
    return rows.withColumn("alone", alone).filter("not alone").select("run", "doc_id", "line", "size", "place")


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Of pairs (doc_id, line, of_doc, of_line), those whose sets are similar."""
    later = lines.select("doc_id", "line", "runs")
    earlier = lines.select(F.col("doc_id").alias("of_doc"), F.col("line").alias("of_line"), F.col("runs").alias("of_runs"))
    common = F.size(F.array_intersect("runs", "of_runs"))
    both = pairs.join(later, ["doc_id", "line"]).join(earlier, ["of_doc", "of_line"])
    likeness = common / (F.size("runs") + F.size("of_runs") - common)
    return both.select("doc_id", "line", "of_doc", "of_line", likeness.alias("similarity")).filter(F.col("similarity") >= SIMILARITY - 1e-9)


def _copies(docs: DataFrame, structure: str | None) -> DataFrame:
    """(doc_id, line, of_doc, of_line) of lines whose very words stood earlier."""
    size = F.size("words")
    compared = size > 0 if structure is None else (size >= RUN) | ~F.col("text").rlike(structure)
    hashed = _lines(docs).filter(compared).select("doc_id", "line", F.xxhash64("words").alias("h1"), F.xxhash64("words", F.lit(1)).alias("h2"))
    place = F.struct("doc_id", "line")
    firsts = hashed.groupBy("h1", "h2").agg(F.min(place).alias("of"), F.max(place).alias("last")).filter("of != last").drop("last")
    return hashed.join(firsts, ["h1", "h2"]).filter(place > F.col("of")).select("doc_id", "line", F.col("of.doc_id").alias("of_doc"), F.col("of.line").alias("of_line"))


def _marks(runs: Column) -> list[Column]:
    """``MARKS`` numbers in which each run sets one bit; two sets differ in at least as many runs as their marks in bits."""
    def mark(k: int) -> Column:
        mine = F.filter(runs, lambda r: F.pmod(F.shiftright(r, 6), F.lit(MARKS)) == k)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda bits, r: bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), r.bitwiseAND(63).cast("int"))))

    return [mark(k) for k in range(MARKS)]


def repeated_lines(docs: DataFrame, structure: str | None = STRUCTURE) -> DataFrame:
    """(doc_id, line, of_doc, of_line, similarity): each line to remove, with an earlier one that is similar."""
    powers, hot = _rarity(docs)
    place = ["doc_id", "line"]
    copies = stored(_copies(docs, structure), "line-copies")
    once = _shared(_runs(_lines(docs).filter(F.size("words") >= RUN), powers), hot).join(copies.select(*place), place, "left_anti")
    once = stored(once, "line-runs")
    several = once.groupBy("run").agg(F.count("*").alias("n"), F.min(F.struct(*place, "size")).alias("first")).filter("n > 1")
    shared = stored(once.join(several, "run").drop("n"), "line-shared")

    held = shared.groupBy("doc_id").agg(F.collect_set("line").alias("held"))  # at most a document's own lines
    parted = docs.select("doc_id", "text").join(held, "doc_id").select("doc_id", "held", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    some = parted.filter(F.array_contains("held", F.col("line"))).select(*place, _words("text").alias("words"))
    lines = stored(_runs(some, powers), "line-sets")

    long_enough = lambda a, b: F.least(a, b) >= F.greatest(a, b) * SIMILARITY - 1e-9
    is_later = (F.col("doc_id") > F.col("of_doc")) | ((F.col("doc_id") == F.col("of_doc")) & (F.col("line") > F.col("of_line")))
    tied = shared.withColumns({"of_doc": F.col("first.doc_id"), "of_line": F.col("first.line")})
    pairs = tied.filter(is_later & long_enough(F.col("size"), F.col("first.size"))).select(*place, "of_doc", "of_line").distinct()
    settled = stored(_similar(pairs, lines), "line-settled")
    free_shuffles(docs.sparkSession)

    marked = lines.select(*place, F.array(*_marks(F.col("runs"))).alias("marks"))
    held = stored(shared.join(marked, place).drop("first"), "line-marks")
    needed = F.ceil((F.col("size") + F.col("of_size")) * SIMILARITY / (1 + SIMILARITY) - 1e-9)
    possible = F.least(F.col("size") - F.col("place"), F.col("of_size") - F.col("of_place")) >= needed
    differ = sum((F.bit_count(F.col("marks")[k].bitwiseXOR(F.col("of_marks")[k])) for k in range(MARKS)), F.lit(0))
    possible &= is_later & long_enough(F.col("size"), F.col("of_size")) & (differ <= F.col("size") + F.col("of_size") - 2 * needed)
    names = {c: f"of_{c.replace('doc_id', 'doc')}" for c in (*place, "size", "place", "marks")}

    # Near copies mostly resemble the holder just before them.
    before = Window.partitionBy("run", F.pmod("doc_id", F.lit(SPREAD))).orderBy(*place)
    last = F.array(*[F.lag(F.struct(*[F.col(c).alias(n) for c, n in names.items()]), k).over(before) for k in range(1, NEIGHBOURS + 1)])
    beside = held.withColumn("last", last).join(settled.select(*place).distinct(), place, "left_anti").select("*", F.inline("last"))
    settled = stored(settled.union(_similar(beside.filter(possible).select(*place, "of_doc", "of_line").distinct(), lines)), "line-settled")

    open_rows = held.join(settled.select(*place).distinct(), place, "left_anti")
    of = held.select("run", *[F.col(c).alias(n) for c, n in names.items()])
    rest = open_rows.join(of, (open_rows["run"] == of["run"]) & possible).select(*place, "of_doc", "of_line").distinct()
    found = copies.withColumn("similarity", F.lit(1.0)).union(settled).union(_similar(rest, lines))
    return found.groupBy(*place).agg(F.min(F.struct("of_doc", "of_line", "similarity")).alias("of")).select(*place, "of.*")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines every document has, and which of them repeat an earlier line."""
    docs = read_documents(spark, tables_dir)
    removed = repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("removed"))
    counted = docs.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"))
    removed = counted.join(removed, "doc_id", "left").withColumn("removed", F.coalesce("removed", F.lit([]).cast("array<int>")))
    return removed.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def drop_repeated(docs: DataFrame, structure: str | None = STRUCTURE) -> DataFrame:
    """Documents without their repeated lines; a document of which no line is left goes."""
    removed = repeated_lines(docs, structure).groupBy("doc_id").agg(F.collect_list("line").alias("_removed_lines"))
    joined = docs.join(removed, "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_removed_lines", i))
    text = F.when(F.col("_removed_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    left = F.col("_removed_lines").isNull() | (F.size("_removed_lines") < F.size(F.split("text", "\n")))
    return joined.filter(left).withColumn("text", text).select(*docs.columns)
