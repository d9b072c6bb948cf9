"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Every step is a partial aggregation or a join of materialized tables, so the edges of a high-degree
node are never collected in one place.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from offblock.operators.frames import aggregate, derive
from offblock.sources.scratch import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``node`` with the smallest node in its connected component as ``label``.

    ``edges`` has columns ``left`` and ``right``. The graph shrinks by a constant factor per
    iteration, so even long chains converge quickly.
    """
    labels = step_labels = label_neighbourhoods(edges, workspace)
    for seed in count(1):
        edges = relabel_nodes(
            relabel_nodes(edges, "left", step_labels), "right", step_labels
        )
        edges = workspace.keep(edges.filter("left != right").distinct())
        if edges.isEmpty():
            break
        step_labels = label_neighbourhoods(edges, workspace, seed)
        labels = relabel_nodes(labels, "label", step_labels)
    labels = workspace.keep(labels)
    min_nodes = aggregate(labels, ["label"], smallest="min(node)").toDF("node", "label")
    return relabel_nodes(labels, "label", workspace.keep(min_nodes))


def label_neighbourhoods(
    edges: DataFrame, workspace: Workspace, seed: int = 0
) -> DataFrame:
    """Label each ``node`` with the node within two hops that has the lowest seeded hash.

    Nodes that share a ``label`` are connected, and a star graph gets a single label.
    """
    directed_edges = edges.selectExpr(
        "stack(2, left, right, right, left) AS (node, other)"
    )
    node_rank, neighbour_rank = (
        f"(xxhash64({seed}, {col}) AS rank, {col} AS label)"
        for col in directed_edges.columns
    )
    one_hop_min = workspace.keep(
        aggregate(
            directed_edges, ["node"], best=f"min(least({node_rank}, {neighbour_rank}))"
        )
    )
    two_hop_candidates = directed_edges.join(one_hop_min.toDF("other", "best"), "other")
    return workspace.keep(
        aggregate(two_hop_candidates, ["node"], label="min(best).label")
    )


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "label AS _label"), column, "left"
    )
    return derive(joined, **{column: f"coalesce(_label, {column})"}).select(*df.columns)
