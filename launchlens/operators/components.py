"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from launchlens.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for each node with a link to another.

    `links` has columns a and b of one sortable type, in any direction, with
    repeats or not; links with a null end count for nothing.  In each round every
    node moves to the least node within two steps, by an order drawn anew, and
    links are redrawn between the nodes that remain.  Stars vanish in one round
    and chains shrink by a fraction, so rounds grow with the logarithm of the
    longest chain.  Minima are taken before the shuffle, and joins have one row
    per node on one side, so a node with very many links is no bottleneck.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.where("a is not null and b is not null").select("a", "b")
    moves, edges = [], _redrawn(both).checkpoint()
    while not edges.isEmpty():
        near = edges.groupBy(F.col("a").alias("node")).agg(_first(len(moves), F.col("b")).alias("b"))
        near = near.select("node", _first_of(len(moves), "node", "b").alias("to"))
        far = (edges.join(near, edges["b"] == near["node"]).groupBy("a").agg(_first(len(moves), F.col("to")).alias("b")))
        move = near.join(far, near["node"] == far["a"]).select(
            "node", _first_of(len(moves), "to", "b").alias("to")).checkpoint()
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = move.select(F.col("node").alias("b"), F.col("to").alias("y"))
        edges = _redrawn(edges.join(left, "a").join(right, "b")
                         .select(F.col("x").alias("a"), F.col("y").alias("b"))).checkpoint()
    if not moves:
        return both.where("false").select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back, the places where the nodes of each round end up.
    ends = moves[-1]
    for move in reversed(moves[:-1]):
        later = ends.select(F.col("node").alias("to"), F.col("to").alias("end"))
        ends = move.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    least = ends.groupBy("to").agg(F.min("node").alias("component"))
    return ends.join(least, "to").select("node", "component")


def _redrawn(links: DataFrame) -> DataFrame:
    """Each link once in both directions, without links from a node to itself."""
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.where("a != b").select(F.explode(ends).alias("e")).select("e.a", "e.b").distinct()


def _order(draw: int, node: Column) -> Column:
    return F.struct(F.xxhash64(F.lit(draw), node).alias("place"), node.alias("node"))


def _first(draw: int, node: Column) -> Column:
    return F.min(_order(draw, node))["node"]


def _first_of(draw: int, a: str, b: str) -> Column:
    return F.least(_order(draw, F.col(a)), _order(draw, F.col(b)))["node"]
