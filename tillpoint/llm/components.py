"""Connected components of a graph that no single task or driver could hold."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.storage import SavedTables

EDGES_AT_ONCE = 200_000  # a task can hold a graph of this size


def _local_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the edges of one partition by links from each node to the least node that they connect it to."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    yield pd.DataFrame([(x, find(x)) for x in root if find(x) != x], columns=["a", "b"], dtype="int64")


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """For every ``node`` that is the a of an edge (a, b), the least of itself and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one link, to its least node, or only links from larger ones."""
    ends = edges.selectExpr("a AS node", "1 AS up", "0 AS down").unionByName(edges.selectExpr("b AS node", "0 AS up", "1 AS down"))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up + down > 1 and up > 0").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(edges: DataFrame, tables: SavedTables | None = None) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``edges`` (a, b).

    Each partition's edges are first reduced to links to their least node. That is all for a graph of up to EDGES_AT_ONCE
    edges, which is one partition. For a larger one, two steps alternate until all links lead to a least node: link each
    node's larger neighbours to its least neighbour, then each node's smaller neighbours. Every step only sends edges, so a
    node with very many neighbours is split over tasks like any other skewed join. The number of rounds grows with the
    logarithm of the graph's size.
    """
    tables = tables or SavedTables(edges.sparkSession)
    small = edges.count() <= EDGES_AT_ONCE
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = edges.coalesce(1) if small else edges.distinct()
    edges = tables.save(edges.mapInPandas(_local_stars, "a long, b long"))
    while not (small or _are_stars(edges)):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = tables.save(_least_neighbours(both))
        joined = both.join(least, both["a"] == least["node"])
        linked = tables.save(joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        tables.drop(edges, least)
        least = tables.save(_least_neighbours(linked))
        joined = linked.join(least, linked["a"] == least["node"])
        stars = joined.select("b", "least").where("b > least").union(joined.select("a", "least")).toDF("a", "b")
        edges = tables.save(stars.distinct())
        tables.drop(linked, least)
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.toDF("node", "component").unionByName(roots)
