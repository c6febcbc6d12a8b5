"""Connected components of links between nodes of any comparable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uascope.session import ensure_checkpoint_dir


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, and that one has none."""
    if not edges.groupBy("a").count().where("count > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each node of the links ``a`` - ``b``, save the roots themselves.

    The root is the smallest node that a chain of links reaches.  Every turn first hangs each
    node on the smallest neighbour of its own smaller neighbours, then joins those neighbours
    to each other, so a chain shrinks by a constant factor a turn, whatever its length.  No
    node's links are ever gathered: a node takes the minimum over them.  Minima are stored
    before they are joined, which lets Spark split the rows of a node with very many links.
    Links with a NULL end or from a node to itself connect nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while not _is_settled(edges):
        least = edges.groupBy("a").agg(F.min("b").alias("root")).checkpoint()
        above = least.select(F.col("a").alias("b"), "root")
        lifted = edges.join(above, "b", "left").select("a", F.coalesce("root", "b").alias("b")).distinct().checkpoint()
        least = lifted.groupBy("a").agg(F.min("b").alias("root")).checkpoint()
        across = lifted.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = across.union(least.select("a", "root")).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
