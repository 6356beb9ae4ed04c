"""Benchmark decontamination: finds and cuts passages of test items in training documents.

A phrase is a run of ``window`` words of an item (a shorter item is one phrase). Each shard of the
documents, a few million characters, gets an FM-index: phrases are looked up from their last word to
their first through the ranks of a wavelet matrix, and the places of occurrences come from sampled
suffix positions. Overlapping occurrences merge into one span to remove. Stretches of words that no
phrase contains can't hold an occurrence and stay out of the index, which shortens it losslessly.

Results for odd input: a null text has no words; an item without words has no phrase; rows of one
item_id count as one item; an item with a null id removes its passages but isn't listed.
"""

from __future__ import annotations

import re
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.llm.memo import held, slices
from ledgerloop.llm.tables import read_documents
from ledgerloop.sources.tables import read_table

#: Everything that isn't part of a word becomes a blank, A-Z become small letters.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
END, OTHER = 0, 1
MAX_PHRASE_CHARS = 16_000_000


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(FOLD).split()


class Phrases:
    """The phrases of all items as rows of word numbers, by their length, with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = 10):
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in split_words(text)]
            for i in range(max(len(ids) - window + 1, min(len(ids), 1))):
                holders.setdefault(tuple(ids[i : i + window]), set()).update([] if item is None else [item])
        groups: dict[int, list[tuple[int, ...]]] = {}
        for phrase in holders:
            groups.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(found), [sorted(holders[p]) for p in found]) for _, found in sorted(groups.items())]
        self.shortest = min(groups, default=0)


def _suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix positions in lexicographic order, by doubling the compared length."""
    n, width = len(text), 1
    rank = np.unique(text, return_inverse=True)[1]
    while True:
        after = np.zeros(n, np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class ShardIndex:
    """FM-index of a sequence of numbers that ends with the only 0."""

    def __init__(self, text: np.ndarray, every: int = 8):
        order = _suffixes(text)
        self.last = text[order - 1]
        counts = np.bincount(text)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        marked = order % every == 0
        self.marks, self.marked, self.places = np.cumsum(marked) - 1, marked, order[marked]
        self.levels, rows = [], self.last
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = rows >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(rows) - int(ones.sum())))
            rows = np.concatenate([rows[ones == 0], rows[ones == 1]])

    def _before(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The first row that starts with the symbol, plus the symbol's count in the last column above ``row``."""
        start = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            start, row = (np.where(up, zeros + ones[x], x - ones[x]) for x in (start, row))
        return self.first[symbol] + row - start

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases: the phrase's row and the place of its first word."""
        alive = np.flatnonzero((phrases < len(self.first) - 1).all(1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[alive, column]
            low, high = self._before(symbol, low), self._before(symbol, high)
            alive, low, high = (x[low < high] for x in (alive, low, high))
        counts = high - low
        which = np.repeat(alive, counts)
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        steps = np.zeros_like(rows)
        while len(walk := np.flatnonzero(~self.marked[rows])):
            rows[walk] = self._before(self.last[rows[walk]], rows[walk])
            steps[walk] += 1
        return which, self.places[self.marks[rows]] + steps


def _occurrences(phrases: Phrases, ids: np.ndarray) -> list[tuple[int, int, list[str]]]:
    """(first word, word after the last, items) of each phrase found in a shard's numbered words."""
    inside = np.concatenate([[0], ids > OTHER, [0]]).astype(np.int8)
    starts, ends = (np.flatnonzero(np.diff(inside) == way) for way in (1, -1))
    long = ends - starts >= phrases.shortest
    starts, sizes = starts[long], (ends - starts)[long] + 1  # each stretch with one place for what parts it from the next
    if not len(starts):
        return []
    origin = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    text = ids[np.minimum(origin, len(ids) - 1)]
    text[np.cumsum(sizes) - 1] = OTHER
    index = ShardIndex(np.append(text, END))
    out = []
    for rows, items in phrases.groups:
        which, places = index.find(rows)
        out += [(at, at + rows.shape[1], items[k]) for k, at in zip(which.tolist(), origin[places].tolist(), strict=True)]
    return out


def _shard(phrases: Phrases, texts: list[str]) -> list[tuple]:
    """Per text: word count, starts and ends of merged spans in words, items found, text without the spans (null if unchanged)."""
    words = [split_words(t) for t in texts]
    counts = np.array([len(w) + 1 for w in words])  # one more, so that no phrase reaches over two documents
    bounds = np.concatenate([[0], np.cumsum(counts)])
    flat = chain.from_iterable(chain(w, (b" ",)) for w in words)
    ids = np.fromiter(map(phrases.numbers.get, flat, repeat(OTHER)), np.int64, bounds[-1])
    found: dict[int, list] = {}
    for hit in sorted(_occurrences(phrases, ids), key=lambda x: x[0]) if phrases.groups else []:
        found.setdefault(int(np.searchsorted(bounds, hit[0], "right")) - 1, []).append(hit)
    out = []
    for k, text in enumerate(texts):
        spans, items, cut = [], set(), None
        for first, after, held in found.get(k, ()):
            first, after = first - int(bounds[k]), after - int(bounds[k])
            items.update(held)
            if spans and first <= spans[-1][1]:
                spans[-1][1] = max(after, spans[-1][1])
            else:
                spans.append([first, after])
        if spans:
            places, at, parts = [m.span() for m in WORD.finditer(text)], 0, []
            for first, after in spans:
                parts.append(text[at : places[first][0]])
                at = places[after - 1][1]
            cut = "".join([*parts, text[at:]])
        out.append((len(words[k]), [a for a, _ in spans], [b for _, b in spans], sorted(items), cut))
    return out


def search(text: Column, phrases: Phrases, shard_chars: int = 4_000_000) -> Column:
    """What ``_shard`` finds in each text; the texts of a batch are dealt into shards."""

    def column(batch: pd.Series) -> pd.DataFrame:
        held("phrases", lambda: None)
        texts = [t or "" for t in batch]
        rows = [row for a, b in slices(texts, shard_chars) for row in _shard(phrases, texts[a:b])]
        return pd.DataFrame(rows, columns=["n_words", "firsts", "afters", "items", "cut"])

    return F.pandas_udf(column, "n_words long, firsts array<int>, afters array<int>, items array<string>, cut string")(text)


def benchmark_phrases(benchmark: DataFrame, window: int = 10) -> Phrases:
    """The phrases of a benchmark of at most ``MAX_PHRASE_CHARS`` characters, to send to every task."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_PHRASE_CHARS:
        raise ValueError(f"the benchmark has {size} characters; search for at most {MAX_PHRASE_CHARS} at a time")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").collect()
    return Phrases([(item, text or "") for item, text in rows], window)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document are part of benchmark passages, and of how many items."""
    phrases = benchmark_phrases(read_table(spark, tables_dir, "benchmark"))
    found = read_documents(spark, tables_dir).select("doc_id", search(F.col("text"), phrases).alias("found"))
    sizes = F.zip_with("found.afters", "found.firsts", lambda after, first: (after - first).cast("long"))
    hit = F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size)
    return found.select(
        "doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.firsts") > 0).alias("contaminated"),
    )


def cut_passages(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """All documents, without the words of benchmark passages; a text with none stays as it is."""
    cut = search(F.col("text"), phrases)["cut"]
    return docs.withColumn("text", F.coalesce(cut, F.col("text")))
