"""Reading CSV files that each have their own header. The files are made up for the test."""

from __future__ import annotations

import csv
import os

import pytest

from ledgerloop.sources.csv_files import read_csv_folder


def test_columns_follow_each_files_header(spark, scratch):
    odd = ['a,"b"\nc', "", " NULL ", '"', "NaN", "x\r\ny"]
    files = {
        "one.csv": (["a", "b"], [[v, str(i)] for i, v in enumerate(odd)]),
        "two.csv": (["b", "more", "a", "a"], [["", "", "", "z"], ["1", "2", "3", "4"], ["1", "2", "3", "4"]]),
        "only-a.csv": (["a"], [["x"]]),
        "header.csv": (["b", "a"], []),
        "many.csv": (["B", "b"], [[str(i), str(-i)] for i in range(25_000)]),
    }
    for name, (header, rows) in files.items():
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as out:
            csv.writer(out, lineterminator="\n").writerows([header, *rows])
    open(f"{scratch}/empty.csv", "w").close()
    want = {(name, i, *(r[h.index(c)] if c in h else None for c in ("a", "b"))) for name, (h, rows) in files.items() for i, r in enumerate(rows, 1)}
    found = [(os.path.basename(r["file"]), r["line_no"], r["a"], r["b"]) for r in read_csv_folder(spark, scratch, ["a", "b"]).collect()]
    assert len(found) == len(want) and set(found) == want
    with pytest.raises(Exception, match="more than 3 columns"):
        read_csv_folder(spark, scratch, ["a"], max_fields=3).collect()
