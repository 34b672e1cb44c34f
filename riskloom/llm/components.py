"""Connected components over graphs of fingerprints or lines."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.rows import stored
from riskloom.operators.graph import connected_components


def find_connected_components(
    links: DataFrame, block_links: int = 250_000
) -> DataFrame:
    """Label each `node` in the (`one`, `other`) edge list with its `component`, the smallest reachable node.

    Nodes are integers or structs of integers. Blocks of about `block_links` edges are first contracted to star graphs,
    each in its own task. This shortens paths, so the global contraction needs fewer iterations.
    """
    links = stored(links.select("one", "other"))
    num_blocks = max(1, math.ceil(links.count() / block_links))
    bucketed_edges = links.withColumn(
        "block", F.pmod(F.xxhash64("one", "other"), F.lit(num_blocks))
    )
    return connected_components(
        bucketed_edges.groupBy("block").applyInArrow(_contract_block, links.schema),
        "one",
        "other",
    )


def contract_to_stars(links: np.ndarray) -> np.ndarray:
    """Contract a (2, n) edge array to star graphs, linking each node only to the smallest node in its component."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    (leaf_indices,) = np.nonzero(parents != np.arange(len(nodes)))
    return np.stack([nodes[leaf_indices], nodes[parents[leaf_indices]]])


def _contract_block(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays([*links["one"].chunks, *links["other"].chunks])
    fields = pa.table({"end": endpoints}).flatten()
    sort_indices = pc.sort_indices(
        fields, [(name, "ascending") for name in fields.column_names]
    ).to_numpy()
    sorted_values = np.column_stack(
        [column.to_numpy()[sort_indices] for column in fields.columns]
    )
    is_first_occurrence = np.append(
        True, (sorted_values[1:] != sorted_values[:-1]).any(axis=1)
    )
    dense_ranks = np.empty(len(endpoints), np.int64)
    dense_ranks[sort_indices] = np.cumsum(is_first_occurrence) - 1
    leaf_indices, root_indices = sort_indices[is_first_occurrence][
        contract_to_stars(dense_ranks.reshape(2, -1))
    ]
    return pa.table(
        {"one": endpoints.take(leaf_indices), "other": endpoints.take(root_indices)}
    )
