"""Connected components over group memberships, by min-label propagation.

Input: rows (vertex, group). Two vertices are connected when they share a group
(actors sharing a show, shows sharing a near-duplicate link). Keeping the graph
as memberships avoids expanding each group into all vertex pairs, so a group
holding a large share of vertices costs rows, not rows squared.

Each round:

1. every group takes the smallest label of its members (aggregation, combined
   map-side, so a huge group is reduced inside each task);
2. every vertex takes the smallest label of its groups;
3. pointer jumping: a vertex takes the label of its label when smaller, which
   cuts the number of rounds on long chains.

The labels are checkpointed every round (lineage stays short and a lost
executor recomputes one round, not all of them). The loop stops when a round
changes no label; the component id is the smallest vertex of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relform.session import materialize


def connected_components(memberships: DataFrame, vertex_col: str, group_col: str) -> DataFrame:
    """Return (vertex_col, component_id, size) for every vertex with a membership."""
    edges = materialize(
        memberships.where(F.col(vertex_col).isNotNull() & F.col(group_col).isNotNull())
        .select(F.col(vertex_col).alias("v"), F.col(group_col).alias("g"))
        .distinct()
    )
    labels = materialize(edges.select("v").distinct().withColumn("label", F.col("v")))
    changed = True
    while changed:  # labels only fall, so this ends
        group_min = edges.join(labels, "v").groupBy("g").agg(F.min("label").alias("gl"))
        vertex_min = edges.join(group_min, "g").groupBy("v").agg(F.min("gl").alias("nl"))
        hop = vertex_min.select(F.col("v").alias("nl"), F.col("nl").alias("nl2"))
        jumped = vertex_min.join(hop, "nl", "left").select(
            "v", F.least("nl", F.coalesce("nl2", "nl")).alias("label")
        )
        new_labels = materialize(jumped)
        changed = (
            new_labels.join(labels.withColumnRenamed("label", "old"), "v")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new_labels
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias(vertex_col), F.col("label").alias("component_id"), "size"
    )
