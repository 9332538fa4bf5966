"""Connected components of a graph given as a table of edges."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.llm.exchange import prepare_lookup_table, materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` of the edges `a`-`b` with its `component`, the smallest reachable node.

    Random-mate contraction shrinks the graph by a constant factor per iteration: every node flips
    a coin, and those with tails merge into a neighbour with heads. This needs only partial
    aggregates and many-to-one joins, so high-degree nodes do not cause skew. Once at most
    `edges_per_task` edges remain, a single task finishes the job. `edges` is read several times,
    so it should be materialized.
    """
    edges, merge_maps = edges.select("a", "b"), []
    for iteration in count():
        if edges.count() <= edges_per_task:
            break
        symmetric_edges = edges.union(edges.select("b", "a"))
        a_is_tails, b_is_tails = (
            F.xxhash64(endpoint, F.lit(iteration)) < 0 for endpoint in "ab"
        )
        merge_map = (
            symmetric_edges.filter(a_is_tails & ~b_is_tails)
            .groupBy("a")
            .agg(F.min("b"))
        )
        merge_maps.append(
            prepare_lookup_table(merge_map.toDF("node", "component"), "merges")
        )
        for endpoint in "ab":
            edges = relabel(edges, endpoint, merge_maps[-1], endpoint)
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter("a != b").distinct(), "edges")

    labels = edges.coalesce(1).mapInArrow(
        _compute_local_components, "node long, component long"
    )
    if not merge_maps:
        return labels
    for merge_map in reversed(merge_maps):
        representatives = merge_map.select("component", "component").distinct()
        members = merge_map.union(representatives).toDF("member", "head")
        member_labels = relabel(members, "head", labels, "head")
        labels = materialize(labels.union(member_labels).distinct(), "labels")
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    final_labels = relabel(
        labels.toDF("member", "root"),
        "root",
        prepare_lookup_table(min_nodes, "roots"),
        "root",
    )
    return final_labels.toDF("node", "component")


def relabel(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Set `output_col` to the component of the node in `node_col`, or to the node if unlabelled."""
    labels = labels.toDF("_node", "_component")
    joined = df.join(labels, F.col(node_col) == F.col("_node"), "left")
    return joined.withColumn(output_col, F.coalesce("_component", node_col)).drop(
        "_node", "_component"
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find with path compression, linking each edge's larger root to the smaller."""
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edges:
        return
    nodes, edges = np.unique(np.concatenate(edges), return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
