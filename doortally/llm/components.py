"""Connected components of an edge list, computed in a single task or distributed depending on its size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from doortally.llm.runtime import Batches, map_batches
from doortally.operators.graph import connected_components

# This many edges use about 100 MB of memory in a task.
LINKS_PER_TASK = 1_000_000


def components_of(edges: DataFrame) -> DataFrame:
    """Return each node's ``component`` for a materialised edge list with ``node`` and ``other`` columns.

    A component is identified by its smallest node, which is itself omitted from the output.

    The edges are counted first. If they fit in one task, an in-memory union-find (hooking to smaller neighbours, then
    path compression) replaces dozens of distributed joins. Both approaches give the same result.
    """
    if edges.count() > LINKS_PER_TASK:
        return connected_components(edges, [])
    return map_batches(
        edges.coalesce(1), _hook_and_shorten, "node long, component long"
    )


def _hook_and_shorten(batches: Batches) -> Batches:
    edge_batches = [np.stack([batch["node"], batch["other"]]) for batch in batches]
    nodes, endpoints = np.unique(
        np.hstack([np.zeros((2, 0), np.int64), *edge_batches]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
    yield pa.record_batch({"node": nodes, "component": nodes[parents]}).filter(
        nodes != nodes[parents]
    )
