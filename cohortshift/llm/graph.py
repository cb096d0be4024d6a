"""Connected components of a large graph by repeated local contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortshift.llm.scratch import Scratch


def _ranked(node: str, turn: int) -> Column:
    """A pseudo-random order of the nodes, another one each turn; ties go by id."""
    return F.struct(F.xxhash64(F.col(node), F.lit(turn)).alias("h"), F.col(node).alias("id"))


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The component of every node that has an edge.

    edges: two columns of ids, in any direction, repeats and loops allowed; edges
    with a null end count for nothing.  Returns (node, component), the component
    being the smallest id in it.

    Each turn merges every node into the neighbour that is first in a random
    order, which leaves a fixed share of the nodes at most, so a graph of n nodes
    takes about log n turns.  The merges are minima, which fold before the
    shuffle: a node with very many neighbours is no burden to one task.
    """
    a, b = edges.columns
    edges = scratch.save(edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    roots = stored = None
    turn = 0
    while roots is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = scratch.save(
            both.groupBy("a").agg(F.min(_ranked("b", turn)).alias("first"))
            .select(F.col("a").alias("node"), F.least(_ranked("a", turn), "first")["id"].alias("into")))
        if roots is None:
            new_stored = merged
            roots = merged.withColumnRenamed("into", "root")
        else:
            step = merged.select(F.col("node").alias("root"), "into")
            new_stored = roots = scratch.save(roots.join(step, "root", "left")
                                              .select("node", F.coalesce("into", "root").alias("root")))
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("to_a"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("to_b"))
        new_edges = scratch.save(edges.join(left, "a").join(right, "b").where("to_a <> to_b")
                                 .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
                                 .distinct())
        scratch.drop(edges, stored, merged if new_stored is not merged else None)
        edges, stored, turn = new_edges, new_stored, turn + 1
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return scratch.save(roots.join(smallest, "root").select("node", "component"))
