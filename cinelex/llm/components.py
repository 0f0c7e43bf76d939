"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import join_counted, stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that isn't itself the smallest node it reaches.

    Edges are rewired in turns: first every node ties its larger neighbours to
    the smallest node it sees, then every node ties its smaller neighbours and
    itself to the smallest of them. In the end each component is a star around
    its smallest node. Edges never grow in number, and nodes with very many
    edges are joined by broadcast.
    """
    edges = stored(_down(edges), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = stored(_down(_rewire(both).where("b > a").select("b", F.col("_low").alias("a"))), "edges")
        smaller = _rewire(edges)
        edges = stored(_down(smaller.select(F.col("b").alias("a"), F.col("_low").alias("b")).union(smaller.select("a", "_low"))), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _down(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node to the smaller."""
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _rewire(edges: DataFrame) -> DataFrame:
    """Each edge with ``_low``: the smallest of its first node and that node's neighbours in ``edges``."""
    lowest = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("_low"), F.count("*").alias("_n")), "lowest")
    return join_counted(edges, lowest, ["a"], "_n", "b").drop("_n")
