"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of each word (a run of letters, lower-cased, at most 16 letters
a piece) from both ends and gives every byte position a probability for each language. A document
pools the positions of all its words: its language has the largest sum of log-probabilities, and
the score is the mean probability of that language over all positions.

A word is a whole input sequence, so its positions get the same labels wherever it stands, and a
worker runs the network once per distinct word.

Results for odd input: a null text or one without a letter gives ``und`` and score 0; equal texts
get equal results; if nothing can be learned (no labelled row), every document is ``und``.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.llm.memo import Memo, held, slices
from ledgerloop.llm.tables import read_documents

#: Characters such as ½, ² and Ⅳ: word characters for regular expressions, but no letters.
NUMERALS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha())
WORD = re.compile(f"[^\\W\\d_{NUMERALS}]{{1,16}}")
#: The same without the numerals beyond U+FFFF. A pattern compares every letter with each of those in turn, which takes 18 times as long.
COMMON_WORD = re.compile(f"[^\\W\\d_{''.join(c for c in NUMERALS if ord(c) < 0x10000)}]{{1,16}}")
UNDETERMINED = "und"
MAX_LANGUAGES = 1000
RESULT = "lang_pred string, score double, positions map<string,long>"


def words_of(text: str) -> list[str]:
    """The text's words, lower-cased, as ``WORD`` finds them."""
    text = text.lower()
    found = COMMON_WORD.findall(text)
    return found if not found or "".join(found).isalpha() else WORD.findall(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the network; ``weights`` holds what ``_unpack`` names, as little-endian floats."""

    languages: tuple[str, ...]
    hidden: int
    weights: bytes


def _shapes(hidden: int, classes: int) -> dict[str, tuple[int, ...]]:
    """Per direction: input rows by byte, recurrent matrix, bias (update, reset, candidate gates), output rows."""
    one = {"x": (256, 3 * hidden), "u": (hidden, 3 * hidden), "b": (3 * hidden,), "o": (hidden, classes)}
    return {f"{d}{k}": shape for d in "fb" for k, shape in one.items()} | {"bias": (classes,)}


def _unpack(flat: np.ndarray, hidden: int, classes: int) -> dict[str, np.ndarray]:
    out, at = {}, 0
    for name, shape in _shapes(hidden, classes).items():
        size = int(np.prod(shape))
        out[name], at = flat[at : at + size].reshape(shape), at + size
    return out


def _steps(p: dict[str, np.ndarray], d: str, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each byte of equally long words: (length, words, hidden)."""
    x, u, b = p[f"{d}x"], p[f"{d}u"], p[f"{d}b"]
    size = u.shape[0]
    h = np.zeros((codes.shape[1], size), np.float32)
    out = np.empty((*codes.shape, size), np.float32)
    for t, row in enumerate(codes):
        given, past = x[row] + b, h @ u
        gates = _sigmoid(given[:, : 2 * size] + past[:, : 2 * size])
        z, r = gates[:, :size], gates[:, size:]
        new = 2 * _sigmoid(2 * (given[:, 2 * size :] + r * past[:, 2 * size :])) - 1
        if keep is not None:
            keep.append((h, z, r, new, past[:, 2 * size :]))
        h = new + z * (h - new)
        out[t] = h
    return out


def _log_probabilities(p: dict[str, np.ndarray], ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
    scores = ahead @ p["fo"] + back[::-1] @ p["bo"] + p["bias"]
    scores -= scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True))


def _gradient(p: dict[str, np.ndarray], grad: dict[str, np.ndarray], codes: np.ndarray, truth: np.ndarray) -> None:
    """Fills ``grad`` by backpropagation through time over one batch of equally long words."""
    kept: dict[str, list] = {"f": [], "b": []}
    states = {"f": _steps(p, "f", codes, kept["f"]), "b": _steps(p, "b", codes[::-1], kept["b"])}
    error = np.exp(_log_probabilities(p, states["f"], states["b"]))
    error[:, np.arange(len(truth)), truth] -= 1
    error /= codes.size
    grad["bias"][:] = error.sum((0, 1))
    for d, wrong, rows in (("f", error, codes), ("b", error[::-1], codes[::-1])):
        u, size = p[f"{d}u"], p[f"{d}u"].shape[0]
        grad[f"{d}o"][:] = np.tensordot(states[d], wrong, ((0, 1), (0, 1)))
        for k in "xub":
            grad[f"{d}{k}"][:] = 0
        later = np.zeros_like(states[d][0])
        for t in range(len(rows) - 1, -1, -1):
            h, z, r, new, past = kept[d][t]
            dh = wrong[t] @ p[f"{d}o"].T + later
            dnew = dh * (1 - z) * (1 - new * new)
            given = np.concatenate([dh * (h - new) * z * (1 - z), dnew * past * r * (1 - r), dnew], 1)
            back = given.copy()
            back[:, 2 * size :] *= r
            later = dh * z + back @ u.T
            grad[f"{d}u"] += h.T @ back
            grad[f"{d}b"] += given.sum(0)
            np.add.at(grad[f"{d}x"], rows[t], given)


def train(samples: dict[str, list[str]], hidden: int = 8, steps: int = 500, batch: int = 1024, seed: int = 7) -> LanguageModel:
    """Fits the network with Adam on words of the sample texts, as many from each language."""
    words = {lang: [w.encode() for t in texts for w in words_of(t)] for lang, texts in sorted(samples.items())}
    words = {lang: found for lang, found in words.items() if found}
    languages = tuple(words)
    if not languages:
        return LanguageModel((), hidden, b"")
    rng = np.random.default_rng(seed)
    pool: dict[int, tuple[list[bytes], list[int]]] = {}
    for k, found in enumerate(words.values()):
        for i in rng.integers(0, len(found), 60_000):
            into = pool.setdefault(len(found[i]), ([], []))
            into[0].append(found[i])
            into[1].append(k)
    groups = [(np.frombuffer(b"".join(w), np.uint8).reshape(len(w), n).T, np.array(k)) for n, (w, k) in sorted(pool.items())]
    weight = np.array([codes.size for codes, _ in groups], float)
    total = sum(int(np.prod(s)) for s in _shapes(hidden, len(languages)).values())
    flat = rng.normal(0, 0.15, total).astype(np.float32)
    change = np.zeros_like(flat)
    p, grad = _unpack(flat, hidden, len(languages)), _unpack(change, hidden, len(languages))
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    for step in range(1, steps + 1):
        codes, truth = groups[rng.choice(len(groups), p=weight / weight.sum())]
        take = rng.integers(0, len(truth), batch)
        _gradient(p, grad, codes[:, take], truth[take])
        mean += 0.1 * (change - mean)
        square += 0.01 * (change * change - square)
        rate = 0.02 * (1 - step / (steps + 1)) + 0.001
        flat -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, hidden, flat.astype("<f4").tobytes())


class _Reader:
    """Labels documents; keeps for each known word its sums over positions in one row of a table."""

    def __init__(self, model: LanguageModel, limit: int = 500_000):
        self.classes = len(model.languages)
        self.p = _unpack(np.frombuffer(model.weights, "<f4"), model.hidden, self.classes)
        self.rows, self.used = np.empty((limit, 3 * self.classes), np.float32), 0
        self.memo = Memo(self._label, limit)

    def _label(self, words: list[str], fresh: bool) -> np.ndarray:
        """Sums of log-probabilities, of probabilities, and of most likely labels, per language."""
        self.used = 0 if fresh else self.used
        if self.used + len(words) > len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty((len(words), self.rows.shape[1]), np.float32)])
        coded = [w.encode() for w in words]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        order = np.argsort(lengths, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            for at in range(0, len(same), 1024):
                part = same[at : at + 1024]
                codes = np.frombuffer(b"".join([coded[i] for i in part]), np.uint8).reshape(len(part), -1).T
                logs = _log_probabilities(self.p, _steps(self.p, "f", codes), _steps(self.p, "b", codes[::-1]))
                best = logs == logs.max(-1, keepdims=True)
                self.rows[self.used + part] = np.concatenate([logs.sum(0), np.exp(logs).sum(0), best.sum(0)], 1)
        self.used += len(words)
        return range(self.used - len(words), self.used)

    def __call__(self, texts: list[str]) -> np.ndarray:
        found = [words_of(t) for t in texts]
        counts = np.array([len(w) for w in found])
        sums = np.zeros((len(texts), 3 * self.classes))
        if counts.any():
            rows = np.array(self.memo([w for words in found for w in words]))
            starts = np.cumsum(counts) - counts
            sums[counts > 0] = np.add.reduceat(self.rows[rows], starts[counts > 0], 0, np.float64)
        return sums


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of a text, its score, and how many byte positions were labelled as each language."""
    names = np.array([*model.languages, UNDETERMINED], object)

    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in batches:
            texts = [t or "" for t in column]
            if not model.languages:
                yield pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "positions": [{}] * len(texts)})
                continue
            reader, n = held(model, lambda: _Reader(model)), len(model.languages)
            sums = np.concatenate([np.zeros((0, 3 * n)), *(reader(texts[a:b]) for a, b in slices(texts))])
            positions = sums[:, n : 2 * n].sum(1)
            best = np.where(positions > 0, sums[:, :n].argmax(1), n)
            score = np.pad(sums[:, n : 2 * n], ((0, 0), (0, 1)))[np.arange(len(best)), best] / np.maximum(positions, 1)
            labels = [{names[k]: int(v) for k, v in enumerate(row) if v} for row in sums[:, 2 * n :]]
            yield pd.DataFrame({"lang_pred": names[best], "score": np.clip(score, 0, 1), "positions": labels})

    return F.pandas_udf(label, RESULT)(text)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model here learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, texts_per_language: int = 250) -> LanguageModel:
    """Learns from about ``texts_per_language`` texts of each language in ``lang``, chosen by a hash of doc_id."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).limit(MAX_LANGUAGES + 1).collect()}
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values; it doesn't hold languages")
    if not counts:
        return train({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, texts_per_language / n)])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    samples: dict[str, list[str]] = {}
    for row in known.filter(place < share[F.col("lang")]).select("lang", "text").collect():
        samples.setdefault(row["lang"], []).append(row["text"] or "")
    return train({lang: sorted(texts) for lang, texts in samples.items()})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, and whether the model could have learned from it."""
    docs = read_documents(spark, tables_dir)
    found = docs.select("doc_id", identify(F.col("text"), fit(docs)).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.lang_pred", "found.score", "found.positions")


def keep_identified(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """Documents whose language is determined with at least ``min_score``; their columns stay as they are."""
    found = identify(F.col("text"), model)
    return docs.filter((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
