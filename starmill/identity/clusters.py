"""Cluster accounts by person and build a golden record for each cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import NOT_AVAILABLE, fold
from starmill.identity.matching import build_match_edges
from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.components import connected_components, build_star_edges
from starmill.operators.joins import lookup
from starmill.plans.gold import CUSTOMER_KEY_ORDER

GOLDEN_ATTRIBUTES = (
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
)


def build_identity_clusters(raw_records: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer id with the smallest id in its cluster (``master_id``) and the cluster size.

    Ids are linked by a customer number shared in any raw record, even a superseded one, or by a name match
    in the ``customers`` dimension. Clusters are the connected components of these links.
    """
    records = drop_null_keys(raw_records, "cst_id")
    customer_numbers = records.select(
        fold("cst_key").alias("group"), F.col("cst_id").alias("member")
    ).filter("group <> ''")
    components = connected_components(
        union_by_name(
            [build_star_edges(customer_numbers), build_match_edges(customers)]
        )
    )
    nodes = records.selectExpr("cst_id AS node").distinct()
    return nodes.join(components, "node", "left").selectExpr(
        "node AS customer_id",
        "coalesce(component, node) AS master_id",
        "coalesce(size, 1) AS cluster_size",
    )


def build_golden_records(customers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one row per cluster with the latest non-missing value of each attribute."""

    def get_latest_known_value(name: str) -> Column:
        is_known = ~F.col(name).cast("string").isin("", NOT_AVAILABLE)
        candidate = F.struct(
            "create_date", *CUSTOMER_KEY_ORDER, F.col(name).alias("value")
        )
        return F.max(F.when(is_known, candidate))["value"].alias(name)

    return (
        lookup(customers, clusters, "customer_id", "inner")
        .groupBy("master_id")
        .agg(
            F.max("cluster_size").alias("account_count"),
            *map(get_latest_known_value, GOLDEN_ATTRIBUTES)
        )
    )
