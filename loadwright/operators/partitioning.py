"""Repartition whole-file workloads across the cluster when the benefit justifies a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# Maximum size of a single column value, and therefore of a landed file or archive.
MAX_CELL_BYTES = 2**31
TASK_BYTES = 2**27

_UNKNOWN_SIZE_BYTES = 2**63 - 1


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`, without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def max_source_bytes(df: DataFrame) -> int:
    """Return the size of the largest source of `df`, ignoring sources of unknown size.

    Does not run a job. Unlike `estimated_bytes`, the result does not multiply with each join.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE_BYTES), default=0)


def repartition_if_skewed(
    chunks: DataFrame, files: DataFrame, *keys: Column | str
) -> DataFrame:
    """Repartition the `chunks` split from `files` by `keys`, unless the scan is already balanced.

    A scan cannot split a row, so one large file can cause a straggler task. Once the input per core
    reaches the maximum possible file size, that no longer matters and the shuffle is skipped.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimated_bytes(files)
    if input_bytes >= parallelism * MAX_CELL_BYTES:
        return chunks
    return chunks.repartition(max(parallelism, input_bytes // TASK_BYTES), *keys)
