"""Materialize intermediate results in the cluster's shared checkpoint directory.

Materialized results survive executor loss and truncate the lineage.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadwright.session import settings
from loadwright.storage.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch data is read only once or twice, by its writer, so dictionary encoding and success markers
# are not worth the cost. Small row groups let the next stage use more tasks than the writer did.
_SCRATCH_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, valid until the application or active `scratch_scope` exits."""
    return (_scope.get() or _application_folder(spark)).new_child(prefix).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders allocated in the block on exit. Required for long-running jobs."""
    with _application_folder(spark).temporary_child("scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `rows` to Parquet once and read them back, using `read_session` if given."""
    path = scratch_folder(rows.sparkSession, "rows")
    rows.write.options(**_SCRATCH_WRITE_OPTIONS).parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its row count, computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


def materialize_partitioned(
    rows: DataFrame, partition_col: str, value_count: int
) -> DataFrame:
    """Materialize `rows`, partitioned by a low-cardinality integer column.

    The partition column comes last, and filters on it benefit from partition pruning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    # Tasks that stay below the concurrent writer limit skip the sort before writing.
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(value_count + 1)}
    ):
        rows.write.options(**_SCRATCH_WRITE_OPTIONS).partitionBy(partition_col).parquet(
            path
        )
    return spark.read.schema(rows.schema).parquet(path)


def _application_folder(spark: SparkSession) -> Folder:
    root = _shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = (
            Folder(spark, root).child_until_exit("loadwright").path
        )
    return Folder(spark, _application_folders[key])


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loadwright-"))
    return sc.getCheckpointDir()
