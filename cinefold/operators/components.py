"""Compute the connected components of a graph from its edge list."""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinefold.sources.scratch import ScratchTable, materialize

# Once contracted to this many edges, the graph is processed in a single task using tens of megabytes of memory.
EDGES_PER_TASK = 250_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its label. Nodes without a label are unchanged."""
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, ordering each so that ``node`` is less than ``neighbour``."""
    src, dst = edges.columns
    endpoints = F.least(src, dst).alias("node"), F.greatest(src, dst).alias("neighbour")
    return edges.filter(F.col(src) != F.col(dst)).select(*endpoints).distinct()


def _merge_neighbours(edges: DataFrame, seed: int) -> ScratchTable:
    """Return ``(node, label)`` for one contraction step, merging many neighbours but never disconnected nodes.

    Each node points to its lowest-ranked neighbour in a random ordering. Its label is the lower-ranked of that
    neighbour and the one it points to, which collapses a star in one step and shortens a path by a constant factor.
    """

    def rank_node(column: str) -> Column:
        return F.struct(
            F.xxhash64(column, F.lit(seed)).alias("rank"), F.col(column).alias("node")
        )

    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    pointers = ScratchTable(
        symmetric_edges.groupBy("node").agg(
            F.min(rank_node("neighbour"))["node"].alias("first")
        )
    )
    label = F.least(rank_node("first"), rank_node("second"))["node"].alias("label")
    labels = ScratchTable(
        pointers.rows.join(pointers.rows.toDF("first", "second"), "first").select(
            "node", label
        )
    )
    pointers.discard()
    return labels


def _label_remaining_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find in memory: hook trees onto lower roots and compress paths until no edge connects two trees."""
    if not (batches := list(batches)):
        return
    nodes = pa.concat_arrays(
        [batch[side] for side in (0, 1) for batch in batches]
    ).dictionary_encode()
    endpoints = nodes.indices.to_numpy().reshape(2, -1)
    parents = np.arange(len(nodes.dictionary))
    while np.any(endpoints[0] != endpoints[1]):
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while np.any(parents != (grandparents := parents[parents])):
            parents = grandparents
        endpoints = parents[endpoints]
    yield pa.record_batch(
        {"node": nodes.dictionary, "neighbour": nodes.dictionary.take(parents)}
    )


def label_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, label)`` for each node connected to another. The label is its component's representative node.

    The graph is contracted by joins and aggregations until at most ``edges_per_task`` edges remain. The number of
    steps is logarithmic in the graph's size, regardless of its diameter. Only the result is kept in scratch storage.
    """
    graph = ScratchTable(to_undirected_edges(edges))
    steps = []
    while graph.rows.count() > edges_per_task:
        steps.append(_merge_neighbours(graph.rows, seed=len(steps)))
        contracted = relabel_nodes(
            relabel_nodes(graph.rows, "node", steps[-1].rows),
            "neighbour",
            steps[-1].rows,
        )
        previous_graph = graph
        graph = ScratchTable(to_undirected_edges(contracted))
        previous_graph.discard()
    roots = (
        graph.rows.coalesce(1)
        .mapInArrow(_label_remaining_components, graph.rows.schema)
        .toDF("node", "label")
    )
    labels = materialize(
        reduce(
            lambda acc, step: relabel_nodes(step.rows, "label", acc),
            reversed(steps),
            roots,
        )
    )
    for table in (graph, *steps):
        table.discard()
    return labels
