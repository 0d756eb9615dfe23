"""Connected components of an undirected graph held as DataFrames.

Two steps take turns until the links no longer change. The large-star step
links every node's larger neighbours to the least node it knows; the small-star
step does so for its smaller neighbours. Links only ever move towards smaller
nodes of the same component, long chains fold up in few rounds, and what is
left in the end is a star around the least node of each component.

Each step is a combined aggregation and a join on links, so a node with very
many neighbours is one that adaptive execution can split. Every round is
checkpointed to ``spark.checkpoint.dir``: lineage stays one round long, and a
lost executor costs one round at most. The driver sees two numbers a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, around: DataFrame) -> DataFrame:
    """Link both ends of every ``(node, other)`` to the least node seen at ``node``."""
    least = around.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return (
        links.join(least, "node")
        .select(F.col("other").alias("node"), F.col("least").alias("other"))
        .where("node <> other")
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``(node, component)``.

    ``component`` is the least node of the component; isolated nodes are
    their own component. Node values may be of any orderable type. There is no
    limit on rounds: they end when no link changes.
    """
    spark = nodes.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not conf_dir:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative jobs")
        spark.sparkContext.setCheckpointDir(conf_dir)
    # every link from its larger node to its smaller one
    links = (
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        turned = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
        both = links.unionByName(turned)
        large = _star(turned, both)
        # a node's smaller neighbours and the node itself all go to the least of them
        own = large.select("node", F.col("node").alias("other")).distinct()
        links = _star(large.unionByName(own), large).checkpoint()
    roots = links.select(F.col("node").alias("linked"), F.col("other").alias("component"))
    found = nodes.select("node").distinct()
    return found.join(roots, found["node"] == roots["linked"], "left").select("node", F.coalesce("component", "node").alias("component"))
