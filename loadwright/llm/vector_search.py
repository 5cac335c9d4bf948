"""Exact top-k maximum inner product search using cover trees over both the queries and the data.

Each input is partitioned into blocks of nearby vectors, with one cover tree per block. Spark runs
the top level of the dual-tree search on the roots, and tasks then traverse each pair of trees that
was not pruned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loadwright.llm.arrays import concat_ranges
from loadwright.llm.columns import index_array
from loadwright.llm.cover_tree import TOLERANCE, CoverTree, DualTreeSearch
from loadwright.storage.scratch import materialize, materialize_counted

BLOCK_ROWS = 4096

# Maximum number of pivots collected and sent to every task to group vectors by nearest pivot.
MAX_PIVOTS = 1024

_TREE_SCHEMA = (
    "block INT, centre ARRAY<DOUBLE>, norm DOUBLE, radius DOUBLE, tree BINARY"
)


def is_finite(vector: Column) -> Column:
    """Check whether a vector is non-null and all of its components are finite numbers."""
    return F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < np.inf, F.lit(False))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (`query_id`, `rank`, `vec_id`, `score`) for up to `k` top-scoring vectors per query.

    Both inputs need `vec_id` and `embedding` columns. Ranks start at 1, with ties broken by the
    smaller id. If both embeddings have integer elements, scores are exact BIGINTs clamped to that
    type's range; otherwise they are DOUBLEs.

    Rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter
    vectors are zero-padded. Duplicate vectors take one rank per row, and queries that share an id
    are ranked together.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    numeric_type = (
        "BIGINT"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "DOUBLE"
    )
    query_trees, _ = _build_index(queries, numeric_type, block_rows)
    data_trees, block_count = _build_index(vectors, numeric_type, block_rows)
    query_trees = query_trees.toDF(*(f"query_{name}" for name in query_trees.columns))
    pair_bounds = _compute_block_pair_bounds(query_trees, data_trees, block_count)
    query_trees = query_trees.select("query_block", "query_tree")
    data_trees = data_trees.select("block", "tree")

    # Search each query block's most promising data block first to get lower bounds for pruning.
    seed_pairs = pair_bounds.groupBy("query_block").agg(
        F.max_by("block", "product").alias("block")
    )
    seeded_queries = materialize(
        seed_pairs.join(query_trees, "query_block")
        .join(data_trees, "block")
        .mapInArrow(
            partial(_compute_lower_bounds, k, skip_own_id),
            "query_block INT, query_tree BINARY, floors ARRAY<DOUBLE>",
        )
    )
    min_lower_bounds = seeded_queries.select(
        "query_block", F.array_min("floors").alias("worst")
    )
    candidate_pairs = pair_bounds.join(min_lower_bounds, "query_block").filter(
        "ceiling >= worst"
    )
    matches = (
        candidate_pairs.select("query_block", "block")
        .join(seeded_queries, "query_block")
        .join(data_trees, "block")
        .mapInArrow(
            partial(_find_top_k, k, skip_own_id),
            f"query_id BIGINT, vec_id BIGINT, score {numeric_type}",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _build_index(
    vectors: DataFrame, numeric_type: str, block_rows: int
) -> tuple[DataFrame, int]:
    """Return one row per block of valid vectors, with its tree and root, and the block count."""
    valid_vectors, row_count = materialize_counted(
        vectors.filter(
            F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
        ).select(
            F.col("vec_id").cast("long"),
            F.col("embedding").cast(f"ARRAY<{numeric_type}>"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    block_count = max(-(-row_count // block_rows), 1)
    sample = (
        valid_vectors.orderBy(F.xxhash64("row"))
        .limit(min(block_count, MAX_PIVOTS))
        .toArrow()
    )
    pivots = _to_padded_matrix(sample["embedding"].combine_chunks()).astype(np.float64)

    @F.arrow_udf("BIGINT")
    def nearest_pivot(embeddings: pa.Array) -> pa.Array:
        points = _pad_or_truncate(_to_padded_matrix(embeddings), pivots.shape[1])
        return pa.array(
            ((pivots**2).sum(axis=1) - 2 * (points @ pivots.T)).argmin(axis=1)
        )

    blocks = (
        valid_vectors.withColumn("pivot", nearest_pivot("embedding"))
        .repartitionByRange(block_count, "pivot", "row")
        .select(F.spark_partition_id().alias("block"), "vec_id", "embedding")
    )
    trees = materialize(blocks.mapInArrow(_build_tree, _TREE_SCHEMA))
    return trees, trees.agg(F.max("block") + 1).first()[0] or 0


def _compute_block_pair_bounds(
    query_trees: DataFrame, data_trees: DataFrame, block_count: int
) -> DataFrame:
    """Return each block pair's inner `product` of centres and score upper bound (`ceiling`)."""
    pairs = query_trees.withColumn("block", F.explode(index_array(F.lit(block_count))))
    terms = F.zip_with(
        "query_centre", "centre", lambda a, b: F.coalesce(a * b, F.lit(0.0))
    )
    inner_product = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    max_norm_product = F.expr("(query_norm + query_radius) * (norm + radius)") * (
        1 + TOLERANCE
    )
    return (
        pairs.join(data_trees, "block")
        .withColumn("product", inner_product)
        .withColumn(
            "ceiling", F.col("product") + max_norm_product - F.expr("query_norm * norm")
        )
        .select("query_block", "block", "product", "ceiling")
    )


def _build_tree(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        block = pa.concat_batches(batches)
        tree = CoverTree.build(
            block["vec_id"].to_numpy(), _to_padded_matrix(block["embedding"])
        )
        yield pa.record_batch(
            {
                "block": block["block"][:1],
                "centre": [tree.points[0].astype(np.float64)],
                "norm": tree.norms[:1],
                "radius": tree.radius[:1],
                "tree": [tree.to_bytes()],
            }
        )


def _compute_lower_bounds(
    k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair, search in _iter_searches(k, skip_own_id, batches):
        list(search.run())
        yield pair.select(["query_block", "query_tree"]).append_column(
            "floors", [search.floors]
        )


def _find_top_k(
    k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, search in _iter_searches(k, skip_own_id, batches):
        if columns := [np.concatenate(parts) for parts in zip(*search.run())]:
            yield pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _iter_searches(
    k: int, skip_own_id: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, DualTreeSearch]]:
    """Yield each tree-pair row and its search, seeded with the row's lower bounds if present."""
    for pair in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        (row,) = pair.to_pylist()
        trees = [CoverTree.from_bytes(row[column]) for column in ("query_tree", "tree")]
        width = max(tree.points.shape[1] for tree in trees)
        query_tree, data_tree = (
            replace(tree, points=_pad_or_truncate(tree.points, width)) for tree in trees
        )
        lower_bounds = np.array(row.get("floors", [-np.inf] * len(query_tree.ids)))
        yield pair, DualTreeSearch(query_tree, data_tree, k, skip_own_id, lower_bounds)


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector's length."""
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), components.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = components
    return matrix


def _pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])
