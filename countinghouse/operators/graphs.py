"""Iterative graph algorithms over (`source`, `target`) edge lists, using joins and aggregations.

Each iteration is materialized to shared storage and deleted once it is no longer needed. This
truncates lineage, so losing an executor costs at most part of one iteration. Adjacency lists are
never collected, so high-degree nodes do not become a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    get_shuffle_partitions,
    union_by_name,
)
from countinghouse.sources.scratch import (
    cached,
    discard,
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

# Compact breadth-first search levels into one table at this count to keep the query plan small.
MAX_SEPARATE_LEVELS = 6
# The outgoing edges of a high-degree node are split into slices of roughly this size.
EDGES_PER_SLICE = 1000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, identified by an arbitrary member.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration rehashes the nodes
    and merges each into the lowest-hashed of itself and its neighbours. The graph shrinks by a
    constant factor each time, so even a long path needs only O(log n) iterations.
    """
    mappings = []
    edges, edge_count = _materialize_undirected_edges(edges)
    while edge_count or not mappings:
        mappings.append(
            materialize_and_count(_choose_merges(edges, seed=len(mappings)), "merges")
        )
        previous_edges = edges
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", *mappings[-1]), "target", *mappings[-1]
        )
        edges, edge_count = _materialize_undirected_edges(contracted)
        discard(previous_edges)
    components, node_count = mappings[-1]
    for mapping, mapping_size in reversed(mappings[:-1]):
        components = _relabel_nodes(mapping, "component", components, node_count)
        node_count = mapping_size
    components = materialize(components, "components")
    discard(edges, *(merge_mapping for merge_mapping, _ in mappings))
    return components


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search from `origins`.

    Returns each reachable `node` with its minimum `hops` and nearest `origin` (lowest on ties).
    """
    edges = materialize(edges, "edges")
    start_nodes = origins.select(
        "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
    )
    frontier, frontier_size = materialize_and_count(start_nodes, "frontier")
    levels = [frontier]
    while frontier_size:
        candidates = (
            lookup_join(edges, frontier.withColumnRenamed("node", "source"), ["source"])
            .groupBy(F.col("target").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("origin").alias("origin"))
        )
        unvisited = candidates.join(union_by_name(levels), "node", "left_anti")
        frontier, frontier_size = materialize_and_count(unvisited, "frontier")
        if len(levels) == MAX_SEPARATE_LEVELS:
            visited = materialize(union_by_name(levels), "reached")
            discard(*levels)
            levels = [visited]
        levels.append(frontier)
    discard(edges)
    return union_by_name(levels)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank `score` and the `in_degree` of each `node`.

    Edges must be distinct and have a positive `weight`. Dangling nodes distribute their score
    across all nodes. Each score has two parts: the inflow from incoming edges and a uniform base
    score. Since scores sum to 1, the base score is derived from the total inflow, which is measured
    during the write. Each iteration is therefore a single job with one join and one aggregation.
    """
    edges = materialize(edges, "edges")
    nodes, node_count = materialize_and_count(_compute_node_stats(edges), "nodes")
    inflows = nodes.select("node", "slices", F.lit(0.0).alias("inflow"))
    base_score = 1 / max(node_count, 1)
    with cached(_partition_edge_shares(edges, nodes)) as edge_shares:
        for iteration in range(iterations if node_count else 0):
            source_inflows = inflows.select(
                F.col("node").alias("source"),
                F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
                "inflow",
            )
            contribution = (
                damping * (base_score + F.zeroifnull("inflow")) * F.col("share")
            )
            next_inflows = (
                edge_shares.join(source_inflows, ["source", "slice"], "left")
                .groupBy(
                    F.col("target").alias("node"),
                    F.col("target_slices").alias("slices"),
                )
                .agg(F.sum(contribution).alias("inflow"))
            )
            previous_inflows = inflows
            inflows, total_inflow = materialize_and_measure(
                next_inflows, "inflows", F.sum("inflow")
            )
            if iteration:
                discard(previous_inflows)
            base_score = (1 - total_inflow) / node_count
    return nodes.join(inflows, "node", "left").select(
        "node", (base_score + F.zeroifnull("inflow")).alias("score"), "in_degree"
    )


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's `in_degree`, plus `out_weight` and `slices` if it has outgoing edges."""
    outgoing = edges.select(F.col("source").alias("node"), "weight")
    incoming = edges.select(F.col("target").alias("node"))
    return (
        union_by_name([outgoing, incoming])
        .groupBy("node")
        .agg(
            F.count_if(F.col("weight").isNull()).alias("in_degree"),
            F.sum("weight").alias("out_weight"),
            F.nullifzero(F.ceil(F.count("weight") / EDGES_PER_SLICE)).alias("slices"),
        )
    )


def _partition_edge_shares(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's `share` of its source's score, partitioned so only scores shuffle."""
    sources = nodes.select(F.col("node").alias("source"), "out_weight", "slices")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("slices").alias("target_slices")
    )
    edge_shares = lookup_join(
        lookup_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "source",
        F.pmod(F.xxhash64("target"), F.col("slices")).alias("slice"),
        "target",
        "target_slices",
        (F.col("weight") / F.col("out_weight")).alias("share"),
    )
    return materialize(edge_shares, "shares").repartition(
        get_shuffle_partitions(edges), "source", "slice"
    )


def _materialize_undirected_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct undirected edges, excluding self-loops."""
    canonical_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )
    return materialize_and_count(canonical_edges.distinct(), "edges")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    source_has_lower_hash = F.xxhash64(F.lit(seed), "source") < F.xxhash64(
        F.lit(seed), "target"
    )
    candidates = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        F.when(source_has_lower_hash, F.col("source"))
        .otherwise(F.col("target"))
        .alias("choice"),
    )
    representative = F.min_by("choice", F.xxhash64(F.lit(seed), "choice"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _relabel_nodes(
    rows: DataFrame, column: str, mapping: DataFrame, mapping_size: int
) -> DataFrame:
    """Replace each node in `column` with its representative from `mapping`, if it has one."""
    new_labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_new_name")
    )
    joined = lookup_join(
        rows, broadcast_if_small(new_labels, mapping_size), [column], "left"
    )
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")
