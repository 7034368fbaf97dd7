"""Graph algorithms on a DataFrame of edges between bigint nodes (``src``, ``dst``)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.session import get_shuffle_partitions
from tillworks.workspace import cached, materialize, spill, temporary_spills

_ITERATIONS_PER_CHECKPOINT = 5
_MIN_LINKS_PER_TASK = 25_000
_SENDER_KEYS = ["src", "src_is_pool", "lane"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``component``) for each non-isolated node; the label is a member node's id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    neighbourhood's representative, which shrinks the graph by a constant factor. A chain of n nodes
    therefore takes about log n steps, and each step is cheaper than the last.
    """
    with temporary_spills(edges.sparkSession) as spill_temp:
        contractions = []
        while not (edges := spill_temp(_canonicalize_edges(edges))).isEmpty():
            representatives = spill_temp(
                _select_representatives(edges, step=len(contractions))
            )
            contractions.append(representatives)
            for endpoint in ("src", "dst"):
                joined = edges.join(
                    representatives.withColumnRenamed("node", endpoint), endpoint
                )
                edges = joined.withColumn(endpoint, F.col("leader")).drop("leader")

        components = edges.toDF("node", "component")
        for representatives in reversed(contractions):
            parent_components = components.withColumnRenamed("node", "leader")
            components = representatives.join(
                parent_components, "leader", "left"
            ).select("node", F.coalesce("component", "leader").alias("component"))
        return spill(components)


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    lane_size: int = 100_000,
) -> DataFrame:
    """Return (``node``, ``score``) after a fixed number of weighted PageRank iterations.

    ``edges`` must also have a ``weight``. Scores start uniform and sum to 1. A node distributes its
    score over its outgoing edges in proportion to weight, or uniformly to all nodes if it has none.

    The links are partitioned once and cached; only scores are shuffled. A hub's links are salted
    into buckets of about ``lane_size``, and its score is replicated to each bucket.
    """
    matrix = materialize(
        _build_transition_matrix(materialize(edges), damping, lane_size)
    )
    num_links, has_hubs = matrix.agg(
        F.count("*"), F.bool_or(F.col("dst_lanes") > 1)
    ).first()
    num_partitions = min(
        num_links // _MIN_LINKS_PER_TASK + 1, get_shuffle_partitions(edges.sparkSession)
    )
    join_keys = _SENDER_KEYS if has_hubs else _SENDER_KEYS[:-1]
    with cached(matrix.repartition(num_partitions, *join_keys)) as links:
        # Distributing a score of 1 from the teleport node gives the uniform initial scores.
        scores = _aggregate_contributions(
            links.filter("src_is_pool").withColumn("score", F.lit(1.0))
        )
        for iteration in range(1, iterations + 1):
            if has_hubs:
                scores = scores.withColumn(
                    "lane", F.explode(F.sequence(F.lit(1), "lanes"))
                )
            src_scores = scores.select(*join_keys, "score").hint("shuffle_hash")
            scores = _aggregate_contributions(links.join(src_scores, join_keys))
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                scores = materialize(scores)
        node_scores = scores.filter(~F.col("src_is_pool"))
        return materialize(node_scores.select(F.col("src").alias("node"), "score"))


def _build_transition_matrix(
    edges: DataFrame, damping: float, lane_size: int
) -> DataFrame:
    """Build the sparse transition matrix: the ``share`` of the ``src`` score that goes to ``dst``.

    Uniformly distributed score (the teleport fraction, and the whole score of dangling nodes) goes
    through a virtual teleport node, flagged by the ``*_is_pool`` columns. Each source also sends it
    what its destinations will teleport in the next iteration, so no iteration needs a global sum.
    """
    endpoints = edges.select(F.col("src").alias("node"), "weight").unionByName(
        edges.select(F.col("dst").alias("node")), allowMissingColumns=True
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("out_weight"),
            (F.floor(F.count("weight") / lane_size) + 1).alias("lanes"),
            F.when(F.count("weight") == 0, 1.0).otherwise(1 - damping).alias("spreads"),
        )
    )
    num_nodes = max(nodes.count(), 1)

    def make_teleport_columns(endpoint: str) -> dict[str, Column]:
        num_buckets = F.lit(num_nodes // lane_size + 1)
        return {
            endpoint: F.lit(0),
            f"{endpoint}_is_pool": F.lit(True),
            f"{endpoint}_lanes": num_buckets,
        }

    src_nodes = nodes.select("node", "lanes", "out_weight").toDF(
        "src", "src_lanes", "out_weight"
    )
    dst_nodes = nodes.select("node", "lanes", "spreads").toDF(
        "dst", "dst_lanes", "spreads"
    )
    transition_prob = damping * F.col("weight") / F.col("out_weight")
    edge_transitions = (
        edges.join(src_nodes, "src")
        .join(dst_nodes, "dst")
        .withColumns({"src_is_pool": F.lit(False), "share": transition_prob})
        .drop("weight", "out_weight")
    )
    from_teleport = dst_nodes.withColumns(
        make_teleport_columns("src") | {"share": F.lit(1 / num_nodes)}
    )
    to_nodes = edge_transitions.unionByName(from_teleport).withColumns(
        {
            "dst_is_pool": F.lit(False),
            "lane": F.pmod(F.xxhash64("dst"), "src_lanes") + 1,
        }
    )
    to_teleport = (
        to_nodes.groupBy(*_SENDER_KEYS)
        .agg(F.sum(F.col("share") * F.col("spreads")).alias("share"))
        .withColumns(make_teleport_columns("dst"))
    )
    return to_teleport.unionByName(to_nodes.select(*to_teleport.columns))


def _aggregate_contributions(contributions: DataFrame) -> DataFrame:
    """Sum the contributions to each ``dst`` and rename it to ``src`` for the next iteration."""
    return contributions.groupBy(
        F.col("dst").alias("src"), F.col("dst_is_pool").alias("src_is_pool")
    ).agg(
        F.max("dst_lanes").alias("lanes"),
        F.sum(F.col("score") * F.col("share")).alias("score"),
    )


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the smallest sort key among itself and its neighbours.

    The first step orders by id, which immediately contracts a star centred on its smallest id.
    Later steps order by a hash, so that chains with increasing ids shrink as fast as any others.
    """

    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(step), node_col) if step else F.col(node_col)

    min_endpoint = F.when(sort_key("src") < sort_key("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    return (
        edges.select(
            F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", sort_key("leader")).alias("leader"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        .distinct()
    )
