"""Connected components of an undirected graph given as an edge list.

Min-label propagation with pointer jumping: every node starts labelled with
itself; each round a node takes the smallest label among itself and its
neighbours, then jumps to its label's label. At the fixed point every node
holds the smallest node id of its component. Each round is a join and a
grouped min (partial aggregation keeps hub nodes cheap) and is checkpointed,
so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecraft.session import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, component`` with ``component`` = smallest node of the
    component. ``nodes`` has column ``node``; ``edges`` has ``src, dst``
    (direction ignored). Nodes must be comparable and non-NULL."""
    ensure_checkpoint_dir(nodes.sparkSession)
    und = (edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint(eager=True)
    while True:
        from_neighbours = (und.join(labels.withColumnRenamed("node", "src"), "src")
                           .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("_nl")))
        step = (labels.join(from_neighbours, "node", "left")
                .select("node", F.least("label", F.coalesce("_nl", "label")).alias("label")))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("_jump"))
        jumped = (step.join(parent, "label", "left")
                  .select("node", F.least("label", F.coalesce("_jump", "label")).alias("label"))
                  .checkpoint(eager=True))
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
