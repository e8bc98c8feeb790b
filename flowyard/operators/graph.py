"""Connected components over a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from flowyard.sources.tables import store

HUBS = 5000  # a node with more than this share of all links is a hub


def _with_lowest(edges: DataFrame, total: int) -> DataFrame:
    """``edges`` with ``low``, the smallest ``b`` of each ``a``.

    A hub's edges stay where they are and its smallest neighbour comes to them.
    With more than ``total / HUBS`` edges each, there are at most 2 * HUBS hubs
    to broadcast.
    """
    low = edges.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
    is_hub = F.col("n") > max(50, total // HUBS)
    hubs = F.broadcast(low.filter(is_hub).select("a", "low"))
    others = edges.join(hubs.select("a"), "a", "left_anti").join(low.filter(~is_hub).select("a", "low"), "a")
    return edges.join(hubs, "a").unionByName(others)


def connected_components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = store) -> DataFrame:
    """node, component: the smallest node that links (a, b) lead to.

    Every turn hands each node's larger neighbours, then its smaller ones, to
    the smallest neighbour.  The links end up as stars around the components'
    smallest nodes.  Nodes without a link don't appear.  ``keep`` stores the
    links between turns.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    edges, before = keep(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = _with_lowest(edges.union(edges.select("b", "a")), state[0])
        edges = both.filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        edges = _with_lowest(edges, state[0]).select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = keep(edges.distinct(), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select("b", "b").distinct())
