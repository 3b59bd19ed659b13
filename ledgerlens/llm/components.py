"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import kept, scratch_tables

LINKS_PER_TASK = 200_000

Store = Callable[[DataFrame], DataFrame]


def connected_components(links: DataFrame) -> DataFrame:
    """Label linked nodes with the smallest node that they reach.

    Args:
        links: ``a`` and ``b``, two linked nodes of one sortable type. Order, repeats and links of a
            node to itself don't matter; rows with a null are ignored.

    Returns:
        ``node`` and ``component``, one row per node that has a link to another node and isn't the smallest itself.

    Each node's smallest neighbour is stored before it is joined to the links. Spark can then broadcast this table, or
    split the join at a node with very many links. The number of steps grows with the logarithm of the longest
    chain, and the number of files with that of links.
    """
    with scratch_tables(links.sparkSession, "components") as scratch:
        links = scratch(_tidy(links))
        state = _fingerprint(links)
        while True:
            tasks = state[0] // LINKS_PER_TASK + 1
            store = lambda df: scratch(df.coalesce(tasks))
            links = store(_tidy(_link_smaller(store(_link_larger(links, store)), store)))
            before, state = state, _fingerprint(links)
            if state == before:
                return kept(links.coalesce(tasks).select(F.col("a").alias("node"), F.col("b").alias("component")))


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _link_larger(links: DataFrame, store: Store) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour, or to the node if that is smaller."""
    near = links.select("a", "b").union(links.select("b", "a")).toDF("a", "b")
    smallest = store(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
    return near.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _link_smaller(links: DataFrame, store: Store) -> DataFrame:
    """Link the smaller neighbours of each node, and the node itself, to its smallest neighbour."""
    smallest = store(links.groupBy("a").agg(F.min("b").alias("low")))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", "low")).toDF("a", "b")


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links, and a value that stays the same only when the set of links does."""
    return tuple(links.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
