"""Substring deduplication: removes every passage of ``WINDOW`` or more words that started earlier.

The corpus is its own reference, so its suffix automata can't all be sent everywhere. They are built
for small shards instead, and text is sent only to the shard that can match it:

1. Every window of words has one anchor: of its runs of ``GRAM`` words, the one with the smallest
   hash. Equal windows have equal anchors. Anchors that occur once can't belong to a repeat.
2. Stretches of text whose windows share a repeated anchor form that anchor's shard. Equal stretches
   are merged before they are sent; all but the first of them go whole.
3. A shard's stretches stream through its suffix automaton in document order. The automaton gives,
   for each word, the longest passage ending there that it has met before (the matching statistics);
   where that is ``WINDOW`` words or more, the passage goes. Then the word is added.

An anchor that very many stretches share is split: each of its windows becomes a shard of its own,
in which all stretches are equal. So no task gets a group that grows with the corpus.

Results for odd input: a null text has no words; a null doc_id comes before all others; rows
with the same doc_id, or none, are told apart by their texts. Of rows equal in both, one is the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloop.llm.tables import free_shuffles, read_documents, stored

WINDOW = 20
GRAM = 6
MANY = 2_000
SPANS = "array<struct<first:int,after:int>>"
#: Odd factors that make a run's hash depend on the order of its words.
FACTORS = np.random.default_rng(6).integers(0, 2**63, GRAM, np.uint64) * np.uint64(2) + np.uint64(1)


def _least(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The smallest (or ``pick``) of each ``width`` consecutive values."""
    have = 1
    while 2 * have <= width:
        values, have = pick(values[:-have], values[have:]), 2 * have
    return pick(values[: len(values) - (width - have)], values[width - have :]) if width > have else values


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 48-bit hash of each run of ``GRAM`` words, and of each window's anchor. For at least ``WINDOW`` words."""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), "<u8")
    n = len(words) - GRAM + 1
    grams = sum(hashes[k : k + n] * factor for k, factor in enumerate(FACTORS))
    grams = (grams ^ (grams >> np.uint64(31))) * FACTORS[0] >> np.uint64(16)
    return grams, _least(grams, WINDOW - GRAM + 1)


def _anchors(text: Column) -> Column:
    """The anchors of a text; one that stands in several places is given twice."""

    def one(text: str | None) -> np.ndarray:
        words = (text or "").encode().split()
        if len(words) < WINDOW:
            return np.zeros(0, np.int64)
        grams, keys = _grams(words)
        pad = np.zeros(WINDOW - GRAM, np.uint64)
        chosen = grams[_least(np.concatenate([pad, keys, pad]), WINDOW - GRAM + 1, np.maximum) == grams]
        found, counts = np.unique(chosen, return_counts=True)
        return np.concatenate([found, found[counts > 1]]).astype(np.int64)

    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([one(t) for t in texts], dtype=object)

    return F.pandas_udf(column, "array<long>")(text)


def _stretches(text: Column, shared: Column) -> Column:
    """(shard, first word, word after the last, words) of the stretches whose anchors are ``shared``, an array of (gram, count).

    What repeats a window of the same text can be told here: such spans have neither shard nor words.
    """

    def one(text: str, shared: list) -> list[tuple[int | None, int, int, str | None]]:
        words, counts = text.encode().split(), {x["gram"]: x["n"] for x in shared}
        _, keys = _grams(words)
        keys = keys.astype(np.int64)
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        out, met = [], set()
        for a, b in zip(cuts, cuts[1:], strict=False):
            n = counts.get(int(keys[a]), 0)
            if n > MANY:
                for i in range(a, b):
                    passage = b" ".join(words[i : i + WINDOW])
                    if passage not in met:
                        met.add(passage)
                        out.append((xxhash.xxh64_intdigest(passage) >> 1, i, i + WINDOW, passage.decode()))
                    elif out[-1][0] is None and out[-1][2] >= i:
                        out[-1] = (None, out[-1][1], i + WINDOW, None)
                    else:
                        out.append((None, i, i + WINDOW, None))
            elif n:
                out.append((int(keys[a]), a, b + WINDOW - 1, b" ".join(words[a : b + WINDOW - 1]).decode()))
        return out

    def column(texts: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([one(t, s) for t, s in zip(texts, shared, strict=True)], dtype=object)

    return F.pandas_udf(column, "array<struct<shard:long,first:int,after:int,words:string>>")(text, shared)


class SuffixAutomaton:
    """Of all word sequences added so far; built word by word."""

    def __init__(self):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.size = [-1], [0]

    def _state(self, size: int, link: int, following: dict[str, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.size.append(size)
        return len(self.size) - 1

    def _split(self, state: int, word: str) -> int:
        """The state for exactly the strings of ``state`` followed by the word."""
        target, size = self.next[state][word], self.size[state] + 1
        if self.size[target] == size:
            return target
        copy = self._state(size, self.link[target], self.next[target].copy())
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def stream(self, words: list[str]) -> Iterator[int]:
        """For each word, the length of the longest passage ending there that started earlier; then adds the word."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
                yield self.size[last]
                continue
            new, state = self._state(self.size[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            self.link[new] = self._split(state, word) if state >= 0 else 0
            last = new
            yield self.size[self.link[new]]


def _repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans to remove from stretches that come sorted by shard and place."""
    shard, automaton, waiting = None, None, None
    for batch in batches:
        out = []
        for key, row, first, text in zip(batch["shard"], batch["row"], batch["first"], batch["words"], strict=True):
            words = text.split(" ")
            if key != shard:
                shard, automaton, waiting = key, None, words
                if len(set(words)) > len(words) - WINDOW:
                    continue  # alone so far, and too few words recur for a repeat inside it
                waiting = []
            if automaton is None:
                automaton = SuffixAutomaton()
                for _ in automaton.stream(waiting):
                    pass
            for i, size in enumerate(automaton.stream(words), 1):
                if size >= WINDOW:
                    if out and out[-1][0] == row and out[-1][2] >= first + i - WINDOW >= out[-1][1]:
                        out[-1][2] = first + i
                    else:
                        out.append([row, first + i - WINDOW, first + i])
        yield pd.DataFrame(out, columns=["row", "first", "after"])


def _row() -> Column:
    """Tells rows apart, also without a doc_id; equal for equal rows only."""
    return F.xxhash64(F.coalesce("doc_id", F.lit(-(2**63))), "text")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(row, spans): by ``_row``, the word spans to remove; they may overlap."""
    docs = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("place"), _row().alias("row"), "text")
    anchors = docs.select("row", F.explode(_anchors(F.col("text"))).alias("gram"))
    often = anchors.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1")
    shared = anchors.join(often, "gram").groupBy("row").agg(F.collect_set(F.struct("gram", "n")).alias("shared"))
    found = docs.join(shared, "row").filter(F.length("text") >= 2 * WINDOW - 1)
    found = found.select("place", "row", F.explode(_stretches(F.col("text"), F.col("shared"))).alias("s")).select("place", "row", "s.*")
    found = stored(found.withColumn("content", F.xxhash64("words")), "stretches")
    free_shuffles(docs.sparkSession)

    same, sent = ["shard", "content"], found.filter("shard is not null")
    firsts = sent.groupBy(*same).agg(F.min(F.struct("place", "row", "first")).alias("at"), F.first("words").alias("words"))
    sorted_shards = firsts.select("shard", "at.*", "words").repartition("shard").sortWithinPartitions("shard", "place", "row", "first")
    partly = sorted_shards.mapInPandas(_repeats, "row long, first int, after int")
    later = F.struct("place", "row", "first") > F.col("at")
    firsts = sent.groupBy(*same).agg(F.min(F.struct("place", "row", "first")).alias("at"), F.count("*").alias("n")).filter("n > 1")
    whole = sent.drop("words").join(firsts, same).filter(later).select("row", "first", "after")
    inside = found.filter("shard is null").select("row", "first", "after")
    spans = whole.union(partly).union(inside).groupBy("row").agg(F.collect_set(F.struct("first", "after")).alias("spans"))
    return stored(spans, "repeated-spans")


def _cut(text: Column, spans: Column, copy: Column) -> Column:
    """The text without the spans; without any word if it is a copy of an equal row."""

    def one(text: str | None, spans: list | None, copy: bool) -> tuple[int, list[dict[str, int]], str]:
        words, merged, at, kept = (text or "").encode().split(), [], 0, []
        if copy and len(words) >= WINDOW:
            spans = [{"first": 0, "after": len(words)}]
        for first, after in sorted((s["first"], s["after"]) for s in (spans if spans is not None else ())):
            if merged and first <= merged[-1]["after"]:
                merged[-1]["after"] = max(after, merged[-1]["after"])
            else:
                merged.append({"first": first, "after": after})
        for span in merged:
            kept += words[at : span["first"]]
            at = span["after"]
        return len(words), merged, b" ".join(kept + words[at:]).decode()

    def column(texts: pd.Series, spans: pd.Series, copies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(*x) for x in zip(texts, spans, copies, strict=True)], columns=["n_words", "removed", "kept"])

    return F.pandas_udf(column, f"n_words long, removed {SPANS}, kept string")(text, spans, copy)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``removed`` word spans, and the ``kept`` words joined by blanks."""
    passages = repeated_passages(docs)
    free_shuffles(docs.sparkSession)  # the stretches' words make room before whole texts are shuffled
    joined = docs.select("doc_id", "text", _row().alias("row")).join(passages, "row", "left")
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row")) > 1
    joined = joined.withColumn("copy", copy)
    return joined.select("doc_id", _cut(F.col("text"), F.col("spans"), F.col("copy")).alias("found")).select("doc_id", "found.*")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document started earlier in the corpus, with a digest of the words kept."""
    found = remove_repeats(read_documents(spark, tables_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["after"] - span["first"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
