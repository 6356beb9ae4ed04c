"""Merging into keyed tables, one after another and at the same time. All rows are made up for the tests."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from ledgerloop.sources.files import create_once, names, read_text


def rows_of(table):
    return sorted(((r["k"], r["v"]) for r in table.read().collect()), key=str)


def test_one_of_many_creates_a_file(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        won = list(pool.map(lambda i: create_once(spark, f"{scratch}/claims/one", f"é{i}"), range(40)))
    assert won.count(True) == 1 and names(spark, f"{scratch}/claims") == ["one"]
    assert read_text(spark, f"{scratch}/claims/one") == f"é{won.index(True)}"
