"""Connected components of a table of links, without bringing links together in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brassworks.session import cut_lineage


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has either one smaller neighbour or only larger ones; ``a`` is a link's larger node."""
    ends = links.select("a", F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
    ends = ends.union(links.select("b", F.lit(0), F.lit(1)))
    neighbours = ends.groupBy("a").agg((F.sum("smaller") + F.max("larger")).alias("n"))
    return (neighbours.agg(F.max("n")).first()[0] or 0) <= 1


def component_ids(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); the component is its smallest node.

    Alternates two steps until the links are stars around the smallest nodes: every node ties
    its larger neighbours to its smallest one, then its smaller neighbours. This takes few
    rounds, also for long chains, and none for links that are such stars already. The links
    never outnumber those given.
    """
    links = cut_lineage(
        links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        tied = large.join(small, "a")
        links = cut_lineage(
            tied.filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b")))
            .distinct()
        )
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def smallest_connected(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` items, numbered by rank, the smallest one that the pairs connect it to."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
