"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shuffled(node: str, turn: int) -> Column:
    """A sort key that puts nodes in another random order each turn."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("rank"), F.col(node).alias("node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one node of its component) for every node of ``edges`` (``a``, ``b``: long).

    In each round a node joins the neighbour, or itself, that a fresh random order puts first,
    and the graph is contracted accordingly. Components stay as they are while a constant
    share of their nodes goes, so the rounds grow with the logarithm of the component size,
    also for long chains. All state is in checkpoints; nothing is gathered on the driver.
    """
    edges = edges.where("a <> b").distinct().checkpoint()
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("e")).select("e.*")
        move = (both.groupBy(F.col("a").alias("node")).agg(F.min(_shuffled("b", len(moves))).alias("near"))
                .select("node", F.least("near", _shuffled("node", len(moves)))["node"].alias("component")).checkpoint())
        moves.append(move)
        edges = (edges.join(move.select(F.col("node").alias("a"), F.col("component").alias("to_a")), "a")
                 .join(move.select(F.col("node").alias("b"), F.col("component").alias("to_b")), "b")
                 .where("to_a <> to_b")
                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                 .distinct().checkpoint())
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0]
    for move in moves[1:]:
        step = move.select(F.col("node").alias("component"), F.col("component").alias("next"))
        found = found.join(step, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return found
