"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloop.session import cut_lineage


def _stars(links: DataFrame, down: bool) -> DataFrame:
    """Ties neighbours of each node to the smallest one: the larger ones, or with ``down`` the smaller ones."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if down:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = both.join(least, "a")
    out = tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if down:
        out = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return out.filter("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of links ``(a, b)`` but the roots; a root is its component's smallest node.

    Alternates two star operations until nothing changes, which takes a few rounds (about the
    logarithm of the longest chain). No step gathers a node's neighbours; each round is written to
    the checkpoint folder.
    """
    links = cut_lineage(links.filter("a != b").distinct())
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark[0] == 0 or mark == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = mark
        links = cut_lineage(_stars(_stars(links, down=False), down=True))
