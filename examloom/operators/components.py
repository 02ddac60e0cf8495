"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows, and
the number of iterations scales with the logarithm of a component's size rather than with its diameter. This
implementation extends the small-star step to all edges in a partition, which eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examloom.sources.scratch import materialize

# Number of Arrow batches a task contracts at a time: two million edges at Spark's default batch size.
MAX_IN_MEMORY_BATCHES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of the same type. Roots, including isolated nodes, are omitted from the result.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node != root")
    while True:
        links = materialize(_small_star(links))
        if _is_star_forest(links):
            return links
        links = _large_star(links)


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each link to its target's smallest parent, if the target has one."""
    min_parents = materialize(
        links.groupBy(F.col("node").alias("target")).agg(F.min("root").alias("onward"))
    )
    joined = links.join(min_parents, F.col("root") == F.col("target"), "left")
    return joined.select("node", F.coalesce("onward", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Repartition by node, then link each node to the smallest node in its local component."""

    # Nested so that it is serialized by value and executors don't need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, MAX_IN_MEMORY_BATCHES):
            table = pa.Table.from_batches(batch_group)
            node_ids = pc.unique(
                pa.chunked_array(table["node"].chunks + table["root"].chunks)
            ).sort()
            left, right = (
                pc.index_in(table[endpoint], node_ids).to_numpy()
                for endpoint in ("node", "root")
            )
            parent = np.arange(len(node_ids))
            while (unmerged := left != right).any():
                left, right = left[unmerged], right[unmerged]
                np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparent := parent[parent], parent):
                    parent = grandparent
                left, right = parent[left], parent[right]
            non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
            yield pa.record_batch(
                {
                    "node": node_ids.take(non_roots),
                    "root": node_ids.take(parent[non_roots]),
                }
            )

    return links.repartition("node").mapInArrow(
        contract_partition, links.schema.toNullable()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node has at most one outgoing link, and no node has both outgoing and incoming links."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (name, starts_link)"
    )
    degrees = endpoints.groupBy("name").agg(
        F.bool_or("starts_link").alias("linked"), F.count("*").alias("uses")
    )
    return degrees.filter("linked AND uses > 1").isEmpty()
