"""Tiled pair generation for when every member pair is needed as output, without confining a group to one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup
from starmill.runtime import materialize
from starmill.sizing import repartition_for_fanout

TILE_SIZE = 512


def build_tiles(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Collect (group, member) rows into (group, tile, tile_count, members), with about ``tile_size`` members each."""
    tile_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / tile_size).alias("tile_count")
    )
    return materialize(
        lookup(members, tile_counts, "group", "inner")
        .groupBy(
            "group",
            F.pmod(F.xxhash64("member"), "tile_count").alias("tile"),
            "tile_count",
        )
        .agg(F.collect_list("member").alias("members"))
    )


def generate_linked_pairs(
    members: DataFrame, links: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Generate the pairs (a, b), a < b, with one member from each linked group, keeping any extra link columns.

    ``members`` has distinct (group, member) rows and ``links`` has (group_a, group_b); a group may be linked
    to itself. Groups are split into tiles of about ``tile_size`` members. Tile IDs are exploded first and
    members are then joined on group and tile ID, so a group's tiles are not collected in a single task.
    """
    tiles = build_tiles(members, tile_size)
    tile_pairs = links
    tile_counts = tiles.select("group", "tile_count").distinct()
    for side in ("a", "b"):
        tile_pairs = tile_pairs.join(
            tile_counts.toDF(f"group_{side}", f"tile_count_{side}"), f"group_{side}"
        )
    for side, first_tile in (("a", "0L"), ("b", "if(group_a = group_b, tile_a, 0L)")):
        join_keys = [f"group_{side}", f"tile_{side}"]
        tile_pairs = tile_pairs.selectExpr(
            "*",
            f"explode(sequence({first_tile}, tile_count_{side} - 1)) AS tile_{side}",
        )
        tile_pairs = repartition_for_fanout(tile_pairs, *join_keys).join(
            tiles.drop("tile_count").toDF(*join_keys, f"members_{side}"), join_keys
        )
    return (
        tile_pairs.selectExpr("*", "group_a = group_b AND tile_a = tile_b AS same_tile")
        .withColumn("x", F.explode("members_a"))
        .withColumn("y", F.explode("members_b"))
        .filter("x < y OR (x > y AND NOT same_tile)")
        .selectExpr(
            "least(x, y) AS a",
            "greatest(x, y) AS b",
            *links.drop("group_a", "group_b").columns,
        )
    )
