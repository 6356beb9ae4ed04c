"""Token ids in Parquet files that can be read selectively.

``write_tokens`` encodes texts with a tokenizer file and writes one row per document, in ascending
doc_id order over all files: ``doc_id``, ``n_tokens`` and the list column ``ids``. Ids are dictionary
encoded (a vocabulary fits into one dictionary page), the two number columns are delta encoded, and
row groups and pages have fixed sizes with page indexes, so a reader can fetch the counts without
the ids, or the ids of a few documents without the others.

The vocabulary's pre-tokenizer cuts before every single blank or line end between words, so a worker encodes each
distinct word once; texts where that doesn't hold are encoded whole.

Results for odd input: a null or empty text is just the end id; repeated rows are written each;
a null doc_id sorts first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloop.llm.memo import Memo, held, slices
from ledgerloop.llm.tables import read_documents
from ledgerloop.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
#: A blank or line end inside or at the end of a run of white space belongs to the run's token. So it is at a special token like <|end|>. (NUL marks cuts below.)
LOOSE = re.compile(r"\0|<\||\s[ \n](?!\S)")
#: How the vocabulary writes a blank.
BLANK = "Ġ"
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


class Encoder:
    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.blank = np.zeros(self.library.get_vocab_size(), bool)
        self.blank[[i for token, i in self.library.get_vocab().items() if token[0] == BLANK]] = True
        self.memo = Memo(self._encode, 1_000_000)

    def _library(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> list[bytes]:
        """Ids of words that begin with their only blank: encoded as one text, cut where a token begins with a blank."""
        ids = np.array(self.library.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, "<u4")
        cuts = np.flatnonzero(self.blank[ids]) * 4
        if len(cuts) != len(words):
            return self._library(words)
        text = ids.tobytes()
        return [text[a:b] for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(text)], strict=True)]

    def _encode(self, words: list[str], _: bool) -> list[bytes]:
        """A full stop or comma after a letter is a token of its own, so the word before it may be known already."""
        parts = [(w[:-1], w[-1]) if w[-1:] in (".", ",") and w[-2:-1].isalpha() else (w, "") for w in words]
        new = list({p for pair in parts for p in pair if p and p not in self.memo.known})
        whole = [p for p in new if p[0] == " " and not p[-1].isspace()]
        rest = [p for p in new if p[0] != " " or p[-1].isspace()]
        ids = dict(zip(rest, self._library(rest), strict=True)) | {"": b""}
        for i in range(0, len(whole), 200):
            ids |= zip(whole[i : i + 200], self._joined(whole[i : i + 200]), strict=True)
        of = lambda part: ids[part] if part in ids else self.memo.known[part]
        return [of(word) + of(mark) for word, mark in parts]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        for a, b in slices(texts):
            loose = [i for i in range(a, b) if LOOSE.search(texts[i])]
            whole = dict(zip(loose, self._library([texts[i] for i in loose]), strict=True))
            words = [[] if i in whole else texts[i].replace(" ", "\0 ").replace("\n", "\0\n").split("\0") for i in range(a, b)]
            for i, found in zip(range(a, b), self.memo.each(words), strict=True):
                yield whole[i] if i in whole else b"".join(found)


def _encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return held(("tokens", path), lambda: Encoder(path))


def encode(text: Column, tokenizer: str, end_id: int = 0) -> Column:
    """The token ids of a text, followed by the end id."""
    end = np.array([end_id], "<u4").tobytes()

    def column(texts: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(ids + end, np.int32) for ids in _encoder(tokenizer)([t or "" for t in texts])], dtype=object)

    return F.pandas_udf(column, "array<int>")(text)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0) -> None:
    """Writes the ids of all documents to a new folder; a later file holds larger ids than an earlier one."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    coded = ordered.select("doc_id", encode(F.col("text"), tokenizer, end_id).alias("ids"))
    coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids").write.options(**FILE_OPTIONS).parquet(path)


def _checksum(ids: Column) -> Column:
    """The unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def column(lists: pa.Array) -> pa.Array:
        values = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
        bounds = lists.offsets.to_pylist()
        return pa.array([zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:], strict=False)], pa.int64())

    column.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(column, "long")(ids)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document of written files: its first token's place among all tokens, its length and its ids' checksum."""
    rows = spark.read.parquet(path).select("doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"), _checksum(F.col("ids")).alias("ids_crc32"))
    sums = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = sums.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(files, "file")
    return placed.select("doc_id", (F.col("base") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token ids of all documents to the shared folder and describes what the files hold."""
    path = new_run_dir(spark, "token-files")
    write_tokens(read_documents(spark, tables_dir), path)
    return read_index(spark, path)
