"""Connected components of similarity graphs, which are mostly small, dense clusters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.rows import join_lookup
from tillworks.llm.tasks import Columns, map_groups
from tillworks.operators.graph import connected_components
from tillworks.workspace import spill, temporary_spills


def label_components(links: DataFrame, edges_per_block: int = 500_000) -> DataFrame:
    """Return (``node``, ``component``) for each node in the materialized edge list ``links``.

    Each component is labelled with one of its nodes. Blocks of edges are first contracted in
    memory, in parallel. Only the remaining connections between blocks go through the general
    algorithm, which costs several shuffles per iteration.
    """
    num_blocks = links.count() // edges_per_block + 1
    bucketed_df = links.withColumn(
        "block", F.pmod(F.xxhash64("src", "dst"), F.lit(num_blocks))
    )
    with temporary_spills(links.sparkSession) as materialize:
        leaders_df = materialize(
            map_groups(
                bucketed_df, ["block"], _contract_edges, "node long, leader long"
            )
            .groupBy("node")
            .agg(F.min("leader").alias("leader"))
        )
        for endpoint in ("src", "dst"):
            joined_df = join_lookup(
                links, leaders_df.withColumnRenamed("node", endpoint), endpoint, "inner"
            )
            links = joined_df.withColumn(endpoint, F.col("leader")).select("src", "dst")
        components_df = connected_components(links).withColumnRenamed("node", "leader")
        component = F.coalesce("component", "leader").alias("component")
        return spill(
            join_lookup(leaders_df, components_df, "leader", "left").select(
                "node", component
            )
        )


def _contract_edges(links: pa.Table) -> Columns:
    """Map each node to the smallest node reachable in its block, by hooking and shortcutting."""
    endpoints = np.concatenate([links["src"].to_numpy(), links["dst"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return {"node": nodes, "leader": nodes[parent]}
