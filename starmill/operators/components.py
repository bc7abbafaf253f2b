"""Connected components of a graph of any size and diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup, lookup_each
from starmill.runtime import materialize


def build_star_edges(members: DataFrame) -> DataFrame:
    """Turn (group, member) rows into edges (a, b) from each group's smallest member to the rest, avoiding all pairs."""
    hubs = (
        members.groupBy("group")
        .agg(F.min("member").alias("a"), F.max("member").alias("last"))
        .filter("a < last")
    )
    return (
        lookup(members, hubs, "group", "inner")
        .filter("a < member")
        .selectExpr("a", "member AS b")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup_each(
        edges, labels.toDF("a", "label_a"), labels.toDF("b", "label_b")
    )
    return labelled.selectExpr("label_a AS a", "label_b AS b")


def _resolve_labels(labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Replace each label with the one assigned to it in later iterations, if any."""
    relabelled = lookup(labels, later_labels.toDF("label", "later"), "label")
    return materialize(relabelled.selectExpr("node", "coalesce(later, label) AS label"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_by_min_neighbour(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours: by id in iteration 0, then by a reseeded hash."""
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, label)")
    rank = F.xxhash64("label", F.lit(iteration)) if iteration else F.col("label")
    return candidates.groupBy("node").agg(F.min_by("label", rank).alias("label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each node of the edges (a, b), a != b. A component's id is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): nodes with the same minimum neighbour are
    merged and the edges between them dropped. The first iteration collapses all stars from ``build_star_edges``.
    Each later one shrinks every component by a constant fraction, so even long chains converge quickly, and no
    step collects a node's neighbours. Each iteration is materialized to shared storage to truncate the lineage.
    """
    edges, label_stack = _normalize_edges(edges), []
    while not edges.isEmpty():
        label_stack.append(
            materialize(_label_by_min_neighbour(edges, len(label_stack)))
        )
        edges = _normalize_edges(_contract_edges(edges, label_stack[-1]))

    labels = label_stack.pop() if label_stack else edges.toDF("node", "label")
    while label_stack:
        labels = _resolve_labels(label_stack.pop(), labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup(labels, components, "label").drop("label")
