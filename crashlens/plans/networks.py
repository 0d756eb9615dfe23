"""Graph reports: clusters of dense grid cells and the street network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.text import fold_street
from crashlens.operators.components import connected_components
from crashlens.plans.common import over_final
from crashlens.plans.reports import density_grid

CELL_KEY_BASE = 1000003


@over_final
def hotspot_cell_clusters(final: DataFrame, cell_size: float = 0.005, min_collisions: int = 20) -> DataFrame:
    """Dense grid cells grouped into 8-connected clusters.

    Neighbours are found by an equi-join on the eight shifted cell keys, so
    work is linear in the number of dense cells.
    """
    cells = density_grid.report(final, cell_size=cell_size)
    dense = cells.where(F.col("collisions") >= min_collisions).select(
        "cell_x", "cell_y", "collisions", (F.col("cell_x") * CELL_KEY_BASE + F.col("cell_y")).alias("node")
    )
    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)]
    shifted = dense.select(
        "node",
        F.explode(
            F.array(
                *[
                    F.struct((F.col("cell_x") + dx).alias("nx"), (F.col("cell_y") + dy).alias("ny"))
                    for dx, dy in offsets
                ]
            )
        ).alias("n"),
    ).select(F.col("node").alias("src"), F.col("n.nx").alias("cell_x"), F.col("n.ny").alias("cell_y"))
    edges = shifted.join(dense.select("cell_x", "cell_y", F.col("node").alias("dst")), ["cell_x", "cell_y"])
    comp = connected_components(dense.select("node"), edges.select("src", "dst"))
    labelled = dense.join(comp, "node")
    sizes = labelled.groupBy("component").agg(
        F.count("*").alias("cluster_cells"), F.sum("collisions").alias("cluster_collisions")
    )
    return labelled.join(sizes, "component").select(
        "cell_x",
        "cell_y",
        F.col("component").alias("cluster_id"),
        "cluster_cells",
        F.col("cluster_collisions").cast("bigint").alias("cluster_collisions"),
    )


@over_final
def street_network_components(final: DataFrame) -> DataFrame:
    """Streets linked by reported intersections, grouped into components."""
    inter = final.where(F.col("location_type") == "intersection").select(
        fold_street("on_street_name").alias("a"), fold_street("cross_street_name").alias("b")
    )
    nodes = (
        inter.select(F.col("a").alias("node"))
        .unionByName(inter.select(F.col("b").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    links = (
        inter.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .distinct()
    )
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    touching = (
        links.select(F.col("src").alias("node"))
        .unionAll(links.select(F.col("dst").alias("node")))
        .groupBy("node")
        .agg(F.count("*").alias("links"))
    )
    out = comp.join(sizes, "component").join(touching, "node", "left")
    return out.select(
        F.col("node").alias("street"),
        "component",
        "size",
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
    )
