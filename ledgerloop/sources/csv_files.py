"""Raw CSV files as clients deliver them: each with its own columns, in its own order, fields with line breaks.

Spark's CSV reader gives every file the columns of one header. Here it only splits records into fields; the
first record of each file then says where each column is. A file with quoted line breaks can't be split, so a
task reads whole files from first to last record, and no row is shuffled or matched with its header by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_FIELDS = 200


def read_csv_folder(spark: SparkSession, path: str, columns: list[str], max_fields: int = MAX_FIELDS) -> DataFrame:
    """``file``, ``line_no`` (the record's place after the header, from 1) and the given columns as text, of all files under ``path``.

    Nothing is trimmed or read as null: an empty field is '', and null means that the file's header lacks the column.
    Of columns with the same name the first counts. Fields beyond a record's end are ''. Files without records give no
    rows. A header of more than ``max_fields`` names is an error.
    """
    fields = [f"f{i}" for i in range(max_fields + 1)]
    options = {"header": False, "multiLine": True, "quote": '"', "escape": '"', "recursiveFileLookup": True, "enforceSchema": True}
    raw = spark.read.schema(", ".join(f"{f} string" for f in fields)).options(**options).csv(path)

    def bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, places, line = None, {}, 0
        for batch in batches:
            names = batch.column("file").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)] if len(names) else []
            for start, end in zip(starts, starts[1:], strict=False):
                part = batch.slice(start, end - start)
                if names[start] != file:
                    file, line = names[start], 0
                    header = [part.column(f)[0].as_py() for f in fields]
                    if header[-1] is not None:
                        raise ValueError(f"{file} has more than {max_fields} columns")
                    places = {name: f for name, f in reversed(list(zip(header, fields, strict=True))) if name is not None}
                    part = part.slice(1)
                lines = pa.array(range(line + 1, line + 1 + len(part)), pa.int64())
                line += len(part)
                texts = [pc.fill_null(part.column(places[c]), "") if c in places else pa.nulls(len(part), pa.string()) for c in columns]
                yield pa.RecordBatch.from_arrays([part.column("file"), lines, *texts], ["file", "line_no", *columns])

    schema = "file string, line_no long, " + ", ".join(f"`{c}` string" for c in columns)
    return raw.select(F.col("_metadata.file_path").alias("file"), *fields).mapInArrow(bind, schema)
