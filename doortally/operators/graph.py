"""Root finding and connected components for graphs of any size, in a logarithmic number of joins.

Nodes are identified by ``keys`` (e.g. a camera session) together with a ``node`` column. Every iteration
is checkpointed, so query plans stay short and losing an executor costs at most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from doortally.operators.sets import union_all
from doortally.workspace import checkpoint


def find_roots(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``root`` and ``depth`` of each non-root node, given a forest of ``node`` to ``parent`` edges.

    Uses pointer doubling: each iteration replaces a node's ancestor with that ancestor's ancestor.
    """
    paths = checkpoint(
        edges.select(
            *keys,
            "node",
            col("parent").alias("root"),
            lit(1).alias("depth"),
            lit(False).alias("done"),
        )
    )
    while not (unresolved := paths.filter(~col("done"))).isEmpty():
        ancestors = paths.select(
            *keys,
            col("node").alias("root"),
            struct("root", "depth", "done").alias("above"),
        )
        updated_paths = unresolved.join(ancestors, [*keys, "root"], "left").select(
            *keys,
            "node",
            coalesce("above.root", "root").alias("root"),
            (col("depth") + coalesce("above.depth", lit(0))).alias("depth"),
            coalesce("above.done", lit(True)).alias("done"),
        )
        paths = checkpoint(updated_paths.unionByName(paths.filter("done")))
    return paths.drop("done")


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each node with the smallest node of its ``component``, given undirected ``node``-``other`` edges.

    The smallest node of each component is omitted from the output. Each iteration links every node to its
    smallest neighbour, if that is smaller than itself, and contracts the resulting trees to their roots.
    This at least halves the number of nodes with remaining edges every two iterations.
    """
    edges = checkpoint(_canonicalize_edges(edges, keys))
    parent_edge_dfs = [
        edges.select(*keys, "node", col("other").alias("parent")).limit(0)
    ]
    while not edges.isEmpty():
        trees = find_roots(
            edges.groupBy(*keys, "node").agg(F.min("other").alias("parent")), keys
        )
        parent_edge_dfs.append(trees.select(*keys, "node", col("root").alias("parent")))
        for endpoint in ("node", "other"):
            roots = trees.select(*keys, col("node").alias(endpoint), "root")
            edges = (
                edges.join(roots, [*keys, endpoint], "left")
                .withColumn(endpoint, coalesce("root", endpoint))
                .drop("root")
            )
        edges = checkpoint(_canonicalize_edges(edges, keys))
    return find_roots(union_all(*parent_edge_dfs), keys).select(
        *keys, "node", col("root").alias("component")
    )


def _canonicalize_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop self-loops, orient each edge from the larger node to the smaller, and deduplicate."""
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return (
        edges.filter(col("node") != col("other")).select(*keys, *endpoints).distinct()
    )
