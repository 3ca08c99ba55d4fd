"""Connected components of a distributed graph by alternating star contractions.

Each step rewires every node's neighbours to the smallest node it can see, so a chain
of n links takes a number of steps that grows with log n, not with n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.config import cut_lineage
from settlekit.operators.lookup import HOT_ROWS, look_up


def _large_star(edges: DataFrame, hot_rows: int) -> DataFrame:
    """Connect every node to the smallest neighbour of its smaller neighbours (here a > b).

    Most nodes end up next to the smallest one of their component, which has no smaller
    neighbour itself and keeps them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "b")
    return look_up(edges, least, "b", hot_rows).select("a", F.coalesce("m", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them (here a > b)."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Smallest reachable node for every node that has a link to another node.

    ``edges`` has two columns of one orderable type; direction, repeats, self links and
    rows with a null do not matter. Returns ``node`` and ``component``, without the
    nodes that are their own smallest (their component is the node itself). The links of a
    node with ``hot_rows`` links or more are not gathered in one task.
    """
    a, b = edges.columns[:2]
    start = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNull().alias("x"), F.col(b).isNull().alias("y"))
    now = cut_lineage(start.filter("not x and not y and a <> b").select("a", "b").distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(found)
        now = cut_lineage(_small_star(_large_star(now, hot_rows)), "links")
