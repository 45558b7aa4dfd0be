"""Connected components of ids, each labelled with its minimum id."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymart.llm.corpus import broadcast_if_small
from tidymart.operators.components import connected_components
from tidymart.operators.joins import lookup
from tidymart.sources.parquet import materialize, materialize_step

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 1_000_000


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0, 1, ... with the minimum node of their component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Reduce each component to a star, with an edge to its minimum id ``b`` from every other id ``a``."""
    ids, nodes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    min_ids = ids[label_components(len(ids), nodes[: len(src)], nodes[len(src) :])]
    return pa.table({"a": ids[ids != min_ids], "b": min_ids[ids != min_ids]})


def _partition_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield from to_star_edges(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        ).to_batches()


def _components_by_contraction(edges: DataFrame) -> DataFrame:
    labels = materialize(connected_components(edges))
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return (
        lookup(labels, min_ids, "component")
        .where("node != smallest")
        .select("node", "smallest")
    )


def smallest_linked(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each id ``a`` in the materialized ``edges`` to its component's minimum id ``b``, omitting the minimum itself.

    Up to ``links_per_task`` edges are processed in a single task, with memory bounded at roughly 100 MB. Larger graphs
    use distributed contraction, which gives the same result.
    """
    if edges.count() <= links_per_task:
        return materialize(
            edges.repartition(1).mapInArrow(_partition_star_edges, EDGE_SCHEMA)
        )
    return materialize_step(
        edges.sparkSession, lambda: _components_by_contraction(edges).toDF("a", "b")
    )


def with_component_id(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` from the result of :func:`smallest_linked`, defaulting to the row's own id if unmatched."""
    joined = df.join(
        broadcast_if_small(components.toDF(id_col, "component_id")), id_col, "left"
    )
    return joined.withColumn("component_id", F.coalesce("component_id", id_col))
