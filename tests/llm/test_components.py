"""Test single-task and distributed connected components on synthetic chain and star graphs."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from doortally.llm import components
from tests.rows import values


@pytest.mark.parametrize(
    "links_per_task", [0, 10_000], ids=["distributed", "in one task"]
)
def test_labels_nodes_with_min_id_in_component(fragmented, monkeypatch, links_per_task):
    nodes = random.Random(1).sample(range(-1000, 1000), 300)
    chain = nodes[:60]
    sorted_chain = sorted(nodes[60:120])
    star = nodes[120:]
    edges = [
        *pairwise(chain),
        *pairwise(sorted_chain),
        *((star[0], node) for node in star),
    ] * 2
    edges_df = fragmented.createDataFrame(
        pa.table(list(map(list, zip(*edges, strict=True))), names=["node", "other"])
    )

    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    expected = [
        (node, min(group))
        for group in (chain, sorted_chain, star)
        for node in group
        if node != min(group)
    ]
    assert values(components.components_of(edges_df), "node", "component") == sorted(
        expected
    )
