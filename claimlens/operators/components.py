"""Connected components of a graph given as a table of links.

Every node points to its smallest known neighbour, pointers are shortened by
following them once more, and links that do not lie on a pointer are passed on
to its end. The links of a component thus shrink to a star around its smallest
node. Each round writes two tables to the shared checkpoint folder and joins
them as plain scans, so adaptive execution can split a hub that holds a large
share of all links. Rounds go on until nothing changes; their number grows with
the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import stored


def _links(a: str | F.Column, b: str | F.Column) -> list[F.Column]:
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return [F.greatest(a, b).alias("node"), F.least(a, b).alias("component")]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that has a link to another node.

    ``component`` is the smallest node reachable, by the order of the column
    type. Links may repeat and go either way; links with a null end or from a
    node to itself are ignored. An empty table gives no rows.
    """
    edges = stored(links.select(*_links(a, b)).filter("node > component").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component")),
                          F.count_distinct("node")).first()
        if state == before:
            break
        before = state
        parents = stored(edges.groupBy("node").agg(F.min("component").alias("parent")), "parents")
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(parents.join(above, "parent", "left")
                        .select("node", "parent", F.coalesce("above", "parent").alias("component")), "parents")
        passed = (edges.join(jumped.withColumnRenamed("component", "end"), "node")
                  .filter(F.col("component") != F.col("parent")).select(*_links("component", "end")).filter("node > component"))
        edges = stored(jumped.select("node", "component").unionByName(passed).distinct(), "links")
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)
