"""Connected components, by alternating large-star and small-star steps (Kiveris et al. 2014).

The edge count never grows, long chains converge in a logarithmic number of iterations, and no task
holds a node's adjacency list in memory.
"""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least, posexplode, when

from holdfast.operators.skew import with_group_summary
from holdfast.sources.scratch import resolve_output_folder


def connected_components(pairs: DataFrame) -> DataFrame:
    """Compute connected components from an edge list with two long columns.

    Returns each non-root `node` with the minimum id in its component as `parent`.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("parent")
    ).where("node != parent")
    scratch_folder = resolve_output_folder(pairs.sparkSession, None)
    for iteration in count():
        # Write to storage to truncate the lineage. A checkpoint would retain the joins' size
        # estimate, whose digit count multiplies with each iteration.
        edges = (scratch_folder / str(iteration)).write_table(edges.distinct())
        if iteration:
            fs, previous_path = (scratch_folder / str(iteration - 1)).locate()
            fs.delete(previous_path, True)
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = edges.select(posexplode(array("node", "parent")).alias("is_parent", "end"))
    degrees = nodes.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("is_parent").alias("root")
    )
    return degrees.where("root = 0 AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    endpoints = edges.withColumn("centre", explode(array("node", "parent")))
    endpoints = with_group_summary(
        endpoints, ["centre"], ["node", "parent"], F.min("parent").alias("least")
    )
    return endpoints.where("centre != node").select(
        "node", col("least").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    edges = with_group_summary(
        edges, ["node"], ["parent"], F.min("parent").alias("least")
    )
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return edges.select(child.alias("node"), col("least").alias("parent"))


def local_connected_components(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's component, computed in memory within a task.

    `src` and `dst` hold the edge endpoints as indices into `ids`.
    """
    roots = np.arange(len(ids))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return min_ids[roots]
