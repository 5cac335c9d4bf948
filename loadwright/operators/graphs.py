"""Connected components and PageRank over a DataFrame of edges (`source`, `target`).

Each iteration is written to shared scratch space, so a lost executor costs one iteration at most.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.operators.joins import HOT_KEY_ROWS, skew_safe_lookup
from loadwright.storage.scratch import materialize, materialize_counted

# Graphs are often much smaller than the tables that the session's shuffle partitions are tuned for.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with its component's minimum node ID (`component`) and `size`.

    Each iteration contracts the graph by merging every node into the lowest-ranked node in its
    neighbourhood. Ranking alternates between ID order, which collapses a star in one iteration, and
    hash order, which halves a chain regardless of how its IDs are ordered. The iteration count is
    therefore logarithmic in the length of the longest chain (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges, edge_count = materialize_counted(edges.select("source", "target"))
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edge_count // EDGES_PER_TASK)
    root_mappings = []
    while True:
        iteration = len(root_mappings)
        rank = (
            F.xxhash64("neighbour", F.lit(iteration))
            if iteration % 2
            else F.col("neighbour")
        )
        root_mapping = materialize(
            edges.selectExpr("*", "explode(array(source, target)) AS node")
            .selectExpr("node", "explode(array(source, target)) AS neighbour")
            .groupBy("node")
            .agg(F.min_by("neighbour", rank).alias("root"))
            .coalesce(num_partitions)
        )
        root_mappings.append(root_mapping)
        edges, remaining_count = materialize_counted(
            edges.join(root_mapping.toDF("source", "a"), "source")
            .join(root_mapping.toDF("target", "b"), "target")
            .filter("a != b")
            .selectExpr("least(a, b) AS source", "greatest(a, b) AS target")
            .distinct()
            .coalesce(num_partitions)
        )
        if not remaining_count:
            break

    roots = root_mappings.pop()
    for root_mapping in reversed(root_mappings):
        roots = root_mapping.join(roots.toDF("root", "later"), "root", "left")
        roots = roots.selectExpr("node", "coalesce(later, root) AS root")
    roots = materialize(roots.coalesce(num_partitions))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_safe_lookup(roots, components, "root").drop("root")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` in `edges` with its `in_degree`, `out_degree` and PageRank `score`.

    Scores sum to 1. Edges are deduplicated, and dangling nodes' scores are redistributed evenly.
    Edges are partitioned once and cached, so only scores are shuffled. The edges of a node with a
    very high out-degree are sharded, and the node's score is replicated to each shard.
    """
    edges = materialize(edges.select("source", "target").distinct())
    nodes, node_count = materialize_counted(
        edges.selectExpr(
            "stack(2, source, 0, 1, target, 1, 0) AS (node, incoming, outgoing)"
        )
        .groupBy("node")
        .agg(
            F.sum("incoming").alias("in_degree"), F.sum("outgoing").alias("out_degree")
        )
    )
    scores = nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    if not node_count:
        return scores
    shard_count_expr = f"ceil(out_degree / {HOT_KEY_ROWS})"
    sharded_edges = (
        edges.join(nodes.withColumnRenamed("node", "source"), "source")
        .selectExpr(
            "source", f"pmod(xxhash64(target), {shard_count_expr}) AS shard", "target"
        )
        .repartition("source", "shard")
        .sortWithinPartitions("source", "shard")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        for _ in range(iterations):
            source_shares = scores.filter("out_degree > 0").selectExpr(
                "node AS source",
                f"explode(sequence(0, {shard_count_expr} - 1)) AS shard",
                "score / out_degree AS share",
            )
            contributions = sharded_edges.join(
                source_shares, ["source", "shard"]
            ).selectExpr("target AS node", "share")
            observation = Observation()
            incoming_scores = materialize(
                nodes.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.expr("max(in_degree) AS in_degree"),
                    F.expr("max(out_degree) AS out_degree"),
                    F.expr("coalesce(sum(share), 0) AS score"),
                )
                .observe(observation, F.expr("sum(score) AS received"))
            )
            # Any score missing from the total belongs to dangling nodes (no outgoing edges).
            base_score = (1 - damping * observation.get["received"]) / node_count
            scores = incoming_scores.withColumn(
                "score", base_score + damping * F.col("score")
            )
    finally:
        sharded_edges.unpersist()
    return scores
