"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.hashing import seeded_hash
from featureloom.llm.frames import materialize_compacted, materialize_frame
from featureloom.llm.shipping import prepare_executors
from featureloom.operators.lookup import look_up

EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID connected to it.

    ``edges_df`` has endpoint columns ``a`` and ``b``. Each iteration contracts the graph by merging
    every node into the minimum of its neighbourhood under a new random ordering. This takes a
    logarithmic number of iterations, even for a path graph. Once at most ``edges_per_task`` edges
    remain, a single task resolves them. Every iteration is materialized, so losing an executor only
    recomputes the current one.
    """
    prepare_executors()
    edges_df = materialize_compacted(
        edges_df.select("a", "b").filter(F.col("a") != F.col("b"))
    )
    labels_df = None
    for iteration in count():
        if edges_df.count() <= edges_per_task:
            break
        mapping_df = materialize_frame(_min_neighbours(edges_df, iteration))
        labels_df = (
            mapping_df
            if labels_df is None
            else materialize_frame(_relabel(labels_df, "component", mapping_df))
        )
        edges_df = _relabel(
            _relabel(edges_df, "a", mapping_df), "b", mapping_df
        ).filter(F.col("a") != F.col("b"))
        endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        edges_df = materialize_frame(edges_df.select(*endpoints).distinct())

    resolved_df = materialize_frame(
        edges_df.repartition(1).mapInArrow(
            _resolve_remaining_components, "node long, component long"
        )
    )
    if labels_df is None:
        return resolved_df
    labels_df = materialize_frame(_relabel(labels_df, "component", resolved_df))
    min_nodes_df = (
        labels_df.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return materialize_frame(
        _relabel(labels_df, "component", materialize_frame(min_nodes_df))
    )


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node index in its component, given edges ``a``-``b``."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(F.struct(seeded_hash(name, seed), F.col(name).alias("id")) for name in "ab")
    )
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` using ``mapping_df``, leaving unmapped IDs unchanged."""
    joined_df = look_up(df, mapping_df.toDF(column, "merged"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("merged", column)).select(
        *df.columns
    )


def _resolve_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if edges:
        nodes, indices = np.unique(np.concatenate(edges), return_inverse=True)
        labels = local_connected_components(indices[:, 0], indices[:, 1], len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
