"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Adjacency lists are never collected: each node's minimum neighbor is pre-aggregated and attached
with a salted join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import salted_join, store


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the nodes of a two-column edge list.

    ``component_id`` is the smallest id in the component. That root node has no output row.
    """
    edges = store(
        pairs.mapInArrow(_contract_batches, "high bigint, low bigint").distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges.toDF("doc_id", "component_id")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into stars locally, which avoids most global iterations."""
    for batch in batches:
        ids, endpoints = np.unique(
            [col.to_numpy() for col in batch.columns], return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        roots = np.arange(len(ids))
        while (roots[src] != roots[dst]).any():
            src_roots, dst_roots = roots[src], roots[dst]
            np.minimum.at(
                roots,
                np.maximum(src_roots, dst_roots),
                np.minimum(src_roots, dst_roots),
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        star_edges = pa.record_batch({"high": ids, "low": ids[roots]})
        yield star_edges.filter(ids != ids[roots])


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    parents = _find_parents(edges).withColumnRenamed("high", "low")
    with_parents = salted_join(edges, parents, ["low"], "left")
    return with_parents.select("high", F.coalesce("parent", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    parents = _find_parents(edges)
    siblings = salted_join(edges, parents, ["high"]).filter(
        F.col("low") != F.col("parent")
    )
    return (
        parents.union(siblings.select("low", "parent")).toDF("high", "low").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.select("high", F.lit(True)).union(
        edges.select("low", F.lit(False))
    )
    return (
        endpoints.toDF("node", "hangs")
        .groupBy("node")
        .agg((F.bool_or("hangs") & (F.count("*") > 1)).alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
