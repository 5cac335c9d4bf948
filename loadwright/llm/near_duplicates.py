"""Near-duplicate document detection using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets collapse into one *node*. Nodes in a bucket are compared only
with the bucket's centre, which takes n - 1 comparisons instead of n^2 / 2 for all pairs. This
resolves most buckets, but two nodes that do not match the centre may still match each other, so a
bucket stays *open* while its remaining nodes span multiple components. Nodes in open buckets are
reassigned to finer buckets without losing any edges, and new centres are selected until every
bucket is closed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.arrays import slice_batches_by_size, to_list_array
from loadwright.llm.columns import document_key, unpack_row, pack_row
from loadwright.llm.minhash import MinHash
from loadwright.operators.graphs import connected_components
from loadwright.operators.joins import (
    hide_partitioning,
    skew_safe_lookup,
    materialize_join_side,
)
from loadwright.storage.scratch import materialize, materialize_counted

# Centres selected per lane (sub-bucket) of an open bucket. The lane count grows on each iteration.
CENTRES_PER_LANE = 256
_SUB_BUCKET_GROWTH_FACTOR = 8

_MEMBERS_PER_TASK = 200_000

_SHINGLE_SCHEMA = "node BIGINT, size BIGINT, component BIGINT, shingles ARRAY<BIGINT>"


def find_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents are connected if the Jaccard similarity of their full shingle sets is at least
    `threshold`. `component_id` is the smallest id in the connected component, and `kept` is true
    when it equals the row's `doc_id`. Null texts and texts with no words match nothing. Rows that
    share an id are each compared by their own text. `component_id` is null only if the component
    has no non-null id.
    """
    assignments = _assign_components(documents, threshold, minhash)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return assignments.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one unmodified row with the smallest id from each `find_near_duplicates` component.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    assignments = _assign_components(documents, threshold, minhash)
    key_counts = assignments.groupBy(
        "key", (F.col("key") == F.col("first_key")).alias("stays")
    ).count()
    duplicate_keys = materialize_join_side(
        key_counts.filter("NOT stays OR count > 1").select("key", "stays")
    )
    rows = documents.select(pack_row(), document_key().alias("key"))
    deduplicated = rows.join(
        duplicate_keys.filter("stays"), "key", "semi"
    ).dropDuplicates(["key"])
    return unpack_row(
        rows.join(duplicate_keys, "key", "anti").unionByName(deduplicated)
    )


def _assign_components(
    documents: DataFrame, threshold: float, minhash: MinHash
) -> DataFrame:
    """Return each row's `doc_id`, `key` and `n_shingles`, and its component's `first_key` and id."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = documents.select(
        F.col("doc_id").cast("long"), document_key().alias("key"), "text"
    )
    schema = f"{texts.drop('text').schema.toDDL()}, n_shingles BIGINT, digest BINARY"
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, minhash), f"{schema}, buckets ARRAY<BIGINT>"
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(
            F.min(F.struct("key", "doc_id")).alias("first"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = _merge_similar(nodes, texts, Fraction(str(threshold)), minhash)

    labelled_nodes = nodes.join(components, "node").select(
        "digest", "component", "first"
    )
    component_leaders = labelled_nodes.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    node_leaders = skew_safe_lookup(
        labelled_nodes, component_leaders, "component"
    ).select("digest", "leader")
    leader_by_digest = nodes.join(node_leaders, "digest", "left")
    leader_by_digest = leader_by_digest.select(
        "digest", F.coalesce("leader", "first").alias("leader")
    )
    # Rows without shingles have a null digest and form singleton components.
    leader = F.coalesce("leader", F.struct("key", "doc_id"))
    return skew_safe_lookup(sketches, leader_by_digest, "digest").select(
        "doc_id",
        "key",
        "n_shingles",
        leader["key"].alias("first_key"),
        leader["doc_id"].alias("component_id"),
    )


def _merge_similar(
    nodes: DataFrame, texts: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Return the `component` of each `node` that shares a bucket with another node."""
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    candidate_buckets = members.groupBy("bucket").count().filter("count > 1")
    members, member_count = materialize_counted(
        members.join(materialize_join_side(candidate_buckets), "bucket")
    )
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, member_count // _MEMBERS_PER_TASK)
    candidates = nodes.join(
        members.groupBy("node").agg(F.sum("count").alias("company")), "node"
    )
    candidates = candidates.select("first.key", "node", "size", "company")
    candidates = materialize_join_side(candidates.coalesce(num_partitions), weight=2)
    texts = (
        texts.join(candidates, "key").select("node", "text").dropDuplicates(["node"])
    )
    texts = materialize(texts.coalesce(num_partitions))

    def merge_with_centres(
        centres: DataFrame, members: DataFrame, states: DataFrame
    ) -> tuple:
        """Merge members with matching centres and return the active members and updated states."""
        centres = materialize_join_side(centres.coalesce(num_partitions), weight=3)
        edges = _star_edges(members.join(states, "node"), centres, threshold)
        states = _merge_components(
            states,
            _verify_edges(edges, texts, threshold, minhash).coalesce(num_partitions),
        )
        non_centres = members.join(centres, ["bucket", "node"], "anti")
        return _filter_active_members(non_centres, states, threshold), states

    # `weight` approximates the size of a node's component. `shared` is an upper bound on a member's
    # overlap with any node it must be compared with in that bucket.
    states = candidates.selectExpr(
        "node", "size", "node AS component", "1L AS weight", "company"
    )
    members = members.join(states, "node").selectExpr(
        "bucket", "node", "size AS shared"
    )

    # The node with the most bucket collisions is likely the original that the others derive from.
    centres = _select_centres(
        members.join(states, "node"), -F.col("company"), per_lane=1, lanes=1
    )
    members, states = merge_with_centres(centres, members, states)

    active_texts = materialize(
        texts.join(members, "node", "semi").coalesce(num_partitions)
    )
    members = materialize(
        _prefix_buckets(active_texts, states, threshold, minhash).coalesce(
            num_partitions
        )
    )
    members, lanes = _filter_active_members(members, states, threshold), 1
    while True:
        members, member_count = materialize_counted(members.coalesce(num_partitions))
        if not member_count:
            return states.select("node", "component")
        # A bucket closes once a single component remains, so leave the largest component for last.
        centres = _select_centres(
            members.join(states, "node"), F.col("weight"), CENTRES_PER_LANE, lanes
        )
        members, states = merge_with_centres(centres, members, states)
        lanes *= _SUB_BUCKET_GROWTH_FACTOR


def _select_centres(
    members: DataFrame, order_by: Column, per_lane: int, lanes: int
) -> DataFrame:
    """Hash each bucket into `lanes` sub-buckets and take the first `per_lane` by `order_by` in each."""
    window = Window.partitionBy("bucket", F.pmod(F.hash("node"), lanes)).orderBy(
        order_by, "node"
    )
    centres = members.withColumn("turn", F.row_number().over(window)).filter(
        F.col("turn") <= per_lane
    )
    return centres.select("bucket", "node", "component", "size", "shared")


def _star_edges(
    members: DataFrame, centres: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return distinct candidate edges from each `node` to the centres (`other`) it could match."""
    centre = F.struct("node", "component", "size", "shared").alias("centre")
    max_overlap = F.least("shared", "centre.shared")
    return (
        members.join(centres.select("bucket", centre), "bucket")
        .filter("component != centre.component")
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("size") + F.col("centre.size"), threshold
            )
        )
        .selectExpr("node", "centre.node AS other")
        .distinct()
    )


def _verify_edges(
    edges: DataFrame, texts: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Return the edges whose full shingle sets meet the Jaccard similarity threshold."""
    pairs = edges.join(texts, "node").join(texts.toDF("other", "other_text"), "other")
    overlaps = pairs.select("node", "other", "text", "other_text").mapInArrow(
        partial(_compute_overlaps, minhash),
        "node BIGINT, other BIGINT, overlap BIGINT, sizes BIGINT",
    )
    return overlaps.filter(
        _meets_jaccard_threshold(F.col("overlap"), F.col("sizes"), threshold)
    )


def _merge_components(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and return the updated node states."""
    node_components = states.select("node", "component")
    edges = edges.join(node_components.toDF("node", "source"), "node")
    edges, edge_count = materialize_counted(
        edges.join(node_components.toDF("other", "target"), "other")
    )
    if not edge_count:
        return states
    merged = connected_components(edges).toDF("component", "merged", "parts")
    return materialize_join_side(
        states.join(materialize_join_side(merged), "component", "left").selectExpr(
            "node",
            "size",
            "coalesce(merged, component) AS component",
            "greatest(weight, parts) AS weight",
        ),
        weight=2,
    )


def _filter_active_members(
    members: DataFrame, states: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the members that could still match a node of another component in their bucket.

    A member's `shared` value bounds the size of any node it can match, so it is pruned if every
    node in the bucket exceeds that size. A member of the highest-weight component is also pruned
    if it is too large to match any member of the other components.
    """
    max_match_size = F.expr(
        f"shared * {threshold.numerator + threshold.denominator} div {threshold.numerator} - size"
    )
    members = members.join(states, "node")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("size").alias("least_size"),
        F.max(F.struct("weight", "component")).alias("heaviest"),
    )
    candidates = skew_safe_lookup(members, bucket_stats, "bucket").filter(
        max_match_size >= F.col("least_size")
    )
    candidate_stats = hide_partitioning(candidates, ["bucket"]).groupBy("bucket")
    candidate_stats = candidate_stats.agg(
        F.expr("min(component) != max(component) AS is_open"),
        F.max(F.when(F.expr("component != heaviest.component"), max_match_size)).alias(
            "reach"
        ),
    )
    return (
        skew_safe_lookup(
            candidates, candidate_stats.filter("is_open"), "bucket", "inner"
        )
        .filter("component != heaviest.component OR size <= reach")
        .select("bucket", "node", "shared")
    )


def _prefix_buckets(
    texts: DataFrame, states: DataFrame, threshold: Fraction, minhash: MinHash
) -> DataFrame:
    """Bucket nodes by shingle using prefix filtering, so any two similar nodes share a bucket.

    Two nodes only need to be compared at their rarest common shingle, where their overlap is
    limited to that shingle and the more frequent ones. Each node is therefore indexed only by its
    rarest shingles (Xiao, Wang, Lin and Yu, 2008). Documents that only quote the same passage, or
    are heavy edits of the same text, create large MinHash buckets but rarely collide here.
    """
    shingles = (
        texts.join(states.drop("weight"), "node")
        .select("node", "size", "component", "text")
        .mapInArrow(partial(_compute_shingles, minhash), _SHINGLE_SCHEMA)
        .select("node", "size", "component", F.explode("shingles").alias("bucket"))
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        F.count("*").alias("nodes"),
        F.expr("min(component) != max(component) AS is_shared"),
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("nodes"), "bucket")
    )
    return (
        skew_safe_lookup(shingles, shingle_stats.filter("is_shared"), "bucket", "inner")
        .withColumn("shared", max_overlap.cast("long"))
        .filter(
            _meets_jaccard_threshold(
                F.col("shared"), F.col("size") + F.col("shared"), threshold
            )
        )
        .select("bucket", "node", "shared")
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _compute_sketches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        shingle_sets = minhash.shingle_sets(batch["text"])
        digests = [xxhash.xxh3_128_digest(s) if s.size else None for s in shingle_sets]
        buckets = to_list_array(
            minhash.buckets(shingle_sets).ravel(),
            np.full(len(shingle_sets), minhash.bands),
        )
        yield (
            batch.drop_columns("text")
            .append_column("n_shingles", pa.array(map(len, shingle_sets), pa.int64()))
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("buckets", buckets)
        )


def _compute_shingles(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        shingle_sets = minhash.shingle_sets(batch["text"])
        shingles = to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            np.array([len(s) for s in shingle_sets]),
        )
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _compute_overlaps(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    text_columns = ["text", "other_text"]
    for batch in slice_batches_by_size(batches, *text_columns):
        pairs = list(
            zip(*(minhash.shingle_sets(batch[column]) for column in text_columns))
        )
        overlaps = [np.intersect1d(a, b, assume_unique=True).size for a, b in pairs]
        batch = batch.drop_columns(text_columns).append_column(
            "overlap", pa.array(overlaps)
        )
        yield batch.append_column(
            "sizes", pa.array([a.size + b.size for a, b in pairs])
        )
