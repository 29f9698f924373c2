"""Provider networks: connected components of the billing/servicing graph.

Nodes are billing NPIs and non-empty servicing NPIs; every line links its
billing and servicing NPIs. ``components.connected_components`` finds the
networks, however large or long they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.operators.components import connected_components
from claimlens.session import stored


def _valid_servicing() -> F.Column:
    return F.col("servicing_npi").isNotNull() & (F.col("servicing_npi") != "")


def provider_graph(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, directed edges in both directions), each distinct."""
    linked = lines.filter(_valid_servicing())
    nodes = (lines.select(F.col("npi").alias("node"))
             .unionByName(linked.select(F.col("servicing_npi").alias("node")))
             .distinct())
    pairs = (linked.filter(F.col("npi") != F.col("servicing_npi"))
             .select(F.col("npi").alias("src"), F.col("servicing_npi").alias("dst")).distinct())
    # A pair linked both ways appears twice; a repeated edge does not change a minimum.
    edges = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return nodes, edges


def network_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node reachable from it.

    Nodes are first numbered with longs in text order (a global sort, then
    ``monotonically_increasing_id``, which grows with the partition index and
    the row position), and the numbering is stored so it never changes on
    recomputation. Components are then found over longs, whose minima Spark
    aggregates by hashing instead of sorting every link.
    """
    ids = stored(nodes.orderBy("node").select("node", F.monotonically_increasing_id().alias("id")), "network-nodes")
    links = (edges.join(ids.select(F.col("node").alias("src"), F.col("id").alias("a")), "src")
             .join(ids.select(F.col("node").alias("dst"), F.col("id").alias("b")), "dst").select("a", "b"))
    found = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("label"))
    labels = ids.join(found, "id", "left").select("node", F.coalesce("label", "id").alias("label"))
    return labels.join(ids.select(F.col("id").alias("label"), F.col("node").alias("component")), "label").select("node", "component")


def provider_network_components(lines: DataFrame) -> DataFrame:
    """Per NPI: its network (named by the smallest NPI in it) and the network's size."""
    nodes, edges = provider_graph(lines)
    comps = network_labels(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("npi"), "component", "component_size")
