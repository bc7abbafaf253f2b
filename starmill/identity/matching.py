"""Rule-based matching: same birthdate, same first name, and last names within edit distance 1."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.columns import union_by_name
from starmill.operators.components import build_star_edges
from starmill.operators.edits import find_one_edit_pairs
from starmill.operators.joins import lookup
from starmill.operators.pairs import generate_linked_pairs
from starmill.runtime import materialize


def _build_name_groups(customers: DataFrame) -> DataFrame:
    """Return (group, member) rows that group customer ids by birthdate and full name.

    Only (birthdate, first name) blocks with more than one distinct id are kept.
    """
    name_keys = customers.filter(
        "birthdate IS NOT NULL AND first_name <> '' AND last_name <> ''"
    ).selectExpr(
        "struct(birthdate, upper(first_name) AS first_name) AS block",
        "upper(last_name) AS text",
        "customer_id",
    )
    shared_blocks = (
        name_keys.groupBy("block")
        .agg(F.expr("min(customer_id) < max(customer_id) AS shared"))
        .filter("shared")
    )
    candidates = lookup(name_keys, shared_blocks, "block", "left_semi")
    return materialize(
        candidates.selectExpr(
            "struct(block, text) AS group", "customer_id AS member"
        ).distinct()
    )


def _find_similar_names(name_groups: DataFrame) -> DataFrame:
    return find_one_edit_pairs(
        name_groups.select("group").distinct().select("group", "group.*")
    ).select("group_a", "group_b")


def find_match_candidates(customers: DataFrame) -> DataFrame:
    """Return every pair of matching customer ids with the edit distance between their last names.

    Names are compared once per distinct spelling, not once per customer, and only matching pairs are generated.
    """
    name_groups = _build_name_groups(customers)
    exact_links = name_groups.selectExpr(
        "group AS group_a", "group AS group_b", "0 AS name_distance"
    ).distinct()
    links = union_by_name(
        [
            exact_links,
            _find_similar_names(name_groups).withColumn("name_distance", F.lit(1)),
        ]
    )
    pairs = generate_linked_pairs(name_groups, links).toDF(
        "customer_id_a", "customer_id_b", "name_distance"
    )
    return pairs.groupBy("customer_id_a", "customer_id_b").agg(
        F.min("name_distance").alias("name_distance")
    )


def build_match_edges(customers: DataFrame) -> DataFrame:
    """Build edges (a, b) that connect the same ids as ``find_match_candidates`` but stay sparse for common names."""
    name_groups = _build_name_groups(customers)
    representatives = name_groups.groupBy("group").agg(F.min("member"))
    cross_group_edges = _find_similar_names(name_groups)
    for side in "ab":
        cross_group_edges = cross_group_edges.join(
            representatives.toDF(f"group_{side}", side), f"group_{side}"
        )
    return union_by_name(
        [build_star_edges(name_groups), cross_group_edges.select("a", "b")]
    )
