"""SentencePiece encoding that keeps, for every piece, the bytes of the source text it stands for.

Normalisation follows the model's compiled character map: at each place the longest known prefix is
replaced, anything else is kept, and every normalised character remembers the source bytes it came
from. The sentencepiece library then cuts the normalised text into pieces, whose ends are projected
back through that record. Pieces never reach over a blank, so a worker encodes each distinct word
once; models whose pieces do reach over blanks are run on whole texts.

Results for odd input: a null or empty text has no pieces and decodes to an empty text.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgerloop.llm.memo import Memo, held, slices
from ledgerloop.llm.tables import read_documents

BLANK = "▁"
RUNS = re.compile(f"{BLANK}+[^{BLANK}]*")
MODEL_FILE = "piece_bpe_32k.model"


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Normalizer:
    """Applies a model's character map and white-space rules."""

    def __init__(self, spec):
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.units, self.texts = (), b""
        if blob := spec.precompiled_charsmap:
            (size,) = struct.unpack_from("<I", blob)
            self.units, self.texts = struct.unpack_from(f"<{size // 4}I", blob, 4), blob[4 + size :]

    def _longest(self, source: bytes, at: int) -> tuple[int, str | None]:
        """Bytes and replacement of the longest entry of the map that the source has at this place."""
        units, best = self.units, (0, None)
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node = step(units[0])
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(units) or units[node] & 0x800000FF != source[i]:
                break
            unit = units[node]
            node ^= step(unit)
            if unit & 256:
                value = units[node] & 0x7FFFFFFF
                best = i + 1 - at, self.texts[value : self.texts.index(0, value)].decode()
        return best

    def _mapped(self, text: str) -> list[tuple[str, int, int]]:
        """Normalised characters with the source bytes they stand for."""
        source, at, out = text.encode(), 0, []
        while at < len(source):
            size, new = self._longest(source, at)
            if new is None:
                lead = source[at]
                size = 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
                new = source[at : at + size].decode()
            out += [(c, at, at + size) for c in new]
            at += size
        return out

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its characters the first source byte and the one after the last."""
        if not self.units and not self.squeeze:
            codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            ends = np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), dtype=np.int32)
            chars, begins = text, np.concatenate([np.zeros(1, np.int32), ends[:-1]])[: len(ends)]
        else:
            found = self._mapped(text) if self.units else [(c, a, b) for c, a, b in Normalizer.plain(text)]
            if self.squeeze:
                blank = [c == " " for c, _, _ in found]
                while blank and blank[-1]:
                    blank.pop()
                found = [found[i] for i, b in enumerate(blank) if not b or (i and not blank[i - 1])]
            chars = "".join(c for c, _, _ in found)
            begins, ends = (np.array([x[k] for x in found], np.int32) for k in (1, 2))
        if self.prefix and chars:
            first = begins[:1]
            chars, begins, ends = " " + chars, np.concatenate([first, begins]), np.concatenate([first, ends])
        return chars.replace(" ", BLANK), begins, ends

    @staticmethod
    def plain(text: str) -> Iterator[tuple[str, int, int]]:
        at = 0
        for c in text:
            yield c, at, (at := at + len(c.encode()))


class Encoder:
    """Encodes texts to rows of (id, first source byte, byte after the last)."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        if not model.trainer_spec.byte_fallback:
            raise ValueError("source bytes are only defined for models with byte fallback")
        self.normalize = Normalizer(model.normalizer_spec)
        self.by_word = model.normalizer_spec.add_dummy_prefix and not any(BLANK in p.piece.lstrip(BLANK) for p in model.pieces)
        # The characters each piece moves on by: a byte piece does so where its character begins.
        byte = [int(p.piece[3:5], 16) if p.type == p.BYTE else -1 for p in model.pieces]
        self.moves = np.array([len(p.piece) if b < 0 else int(b & 0xC0 != 0x80) for p, b in zip(model.pieces, byte, strict=True)], np.int32)
        plain = model.normalizer_spec
        plain.precompiled_charsmap, plain.add_dummy_prefix, plain.remove_extra_whitespaces, plain.name = b"", False, False, "identity"
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.memo = Memo(self._cut, 800_000)

    def _cut(self, words: list[str], _: bool) -> list[bytes]:
        """For each normalised word, rows of (id, first character, character after the last)."""
        found = self.library.encode([BLANK + w for w in words] if self.by_word else words, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        moves, bounds = self.moves[ids], np.concatenate([[0], np.cumsum(counts)])
        after = np.concatenate([[0], np.cumsum(moves)])
        ends = after[1:] - np.repeat(after[bounds[:-1]], counts)
        rows = np.stack([ids, ends - np.maximum(moves, 1), ends], 1).astype(np.int32).tobytes()
        return [rows[12 * a : 12 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def _words(self, chars: str) -> list[str]:
        """Parts that are encoded on their own; of those that are words, without the blank that each begins with."""
        if not self.by_word:
            return [chars]
        words = chars[1:].split(BLANK)
        return [run[1:] for run in RUNS.findall(chars)] if "" in words else words

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        for a, b in slices(texts):
            normal = [self.normalize(t) for t in texts[a:b]]
            words = [self._words(chars) if chars else [] for chars, _, _ in normal]
            for (_, begins, ends), parts, found in zip(normal, words, self.memo.each(words), strict=True):
                rows = np.frombuffer(b"".join(found), np.int32).reshape(-1, 3)
                sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + self.by_word
                counts = np.fromiter(map(len, found), np.int64, len(found)) // 12
                offset = np.repeat(np.cumsum(sizes) - sizes, counts)
                yield np.stack([rows[:, 0], begins[rows[:, 1] + offset], ends[rows[:, 2] + offset - 1]], 1)


@lru_cache(2)
def _library(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode(text: Column, model: str) -> Column:
    """Piece ids of a text, for each the source bytes ``begins`` up to ``ends``, and the text they decode to."""

    def column(texts: pd.Series) -> pd.DataFrame:
        rows = list(held(("pieces", model), lambda: Encoder(model))([t or "" for t in texts]))
        found = pd.DataFrame({name: [r[:, k] for r in rows] for k, name in enumerate(("ids", "begins", "ends"))})
        return found.assign(decoded=[_library(model).decode(r[:, 0].tolist()) if len(r) else "" for r in rows])

    return F.pandas_udf(column, "ids array<int>, begins array<int>, ends array<int>, decoded string")(text)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Every document's id with its pieces (``ids``, ``begins``, ``ends``) and the text they decode to."""
    return docs.select("doc_id", encode(F.col("text"), model or default_model()).alias("found")).select("doc_id", "found.*")


def document_pieces(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """How many pieces every document has, with digests of its ids and of the decoded text."""
    found = encode_documents(read_documents(spark, tables_dir), model)
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long").alias("n_bytes"),
    )
