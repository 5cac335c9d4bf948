"""Multiset difference for tables that may contain duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.operators.joins import split_by_keys
from loadwright.storage.scratch import materialize_counted

# Maximum number of copies of one row that a single task generates.
COPIES_PER_TASK = 1_000_000


def without_rows(df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Remove one matching row from `df` per row in `deletes_df`.

    The first column of both must be a non-null ID. The result matches `exceptAll`, which would
    shuffle the whole table and regenerate all copies of a row in one task. This function compares
    only the rows whose ID appears in `deletes_df`.
    """
    key = df.columns[0]
    ids, id_count = materialize_counted(deletes_df.select(key).distinct())
    matched_df, unmatched_df = split_by_keys(df, ids, id_count)
    net_counts = (
        matched_df.withColumn("_copies", F.lit(1))
        .unionByName(deletes_df.withColumn("_copies", F.lit(-1)))
        .groupBy(*df.columns)
        .agg(F.sum("_copies").alias("_copies"))
    )
    return unmatched_df.unionByName(_copied_out(net_counts.filter("_copies > 0")))


def _copied_out(counts_df: DataFrame) -> DataFrame:
    """Replicate each row `_copies` times, in chunks distributed across partitions."""
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    return (
        counts_df.withColumn(
            "_left", F.expr(f"explode(sequence(_copies, 1, -{COPIES_PER_TASK}))")
        )
        .repartition(num_partitions)
        .withColumn(
            "_copy", F.expr(f"explode(sequence(1, least(_left, {COPIES_PER_TASK})))")
        )
        .drop("_copies", "_left", "_copy")
    )
