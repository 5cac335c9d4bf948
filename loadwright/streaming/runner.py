"""Reading tables as streams, and running streaming queries over all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import ensure_min_parallelism, settings
from loadwright.sources.lines import filter_files
from loadwright.sources.tables import table_path
from loadwright.specs import TableSpec
from loadwright.storage.folders import Folder, escape_glob
from loadwright.storage.scratch import materialize, scratch_scope
from loadwright.storage.warehouse import Warehouse

BATCH_BYTES_PER_CORE = 2**30

# Each state partition's task holds its share of a batch in memory, using about 25 times this size.
BATCH_BYTES_PER_STATE_PARTITION = 2**23

# A stream's state partition count is fixed at first start, possibly before executors register.
MIN_CLUSTER_PARTITIONS = 200

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_table_stream(
    spark: SparkSession, data_dir: str, table: TableSpec, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table's Parquet files in `data_dir` as a stream of size-limited micro-batches."""
    path = table_path(data_dir, table)
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # Pick up every unprocessed file, regardless of its modification time.
    reader = reader.option("maxFileAge", "36500d")
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


@contextmanager
def stream_for_state(
    spark: SparkSession, data_dir: str, table: TableSpec
) -> Iterator[DataFrame]:
    """Yield a `read_table_stream` stream for a stateful query, which must run inside the block.

    A backlog is split into batches sized to fit the state partitions. Batches contain whole
    files, so a new stream starts with enough partitions for the largest file.
    """
    with settings(spark, _get_state_store_defaults(spark)):
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_partitions = (
            _get_max_file_size(spark, table_path(data_dir, table))
            / BATCH_BYTES_PER_STATE_PARTITION
        )
        with ensure_min_parallelism(spark, max(partitions, math.ceil(min_partitions))):
            yield read_table_stream(
                spark, data_dir, table, partitions * BATCH_BYTES_PER_STATE_PARTITION
            )


def process_available_batches(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Pass each unprocessed batch and its id to `on_batch`. A restart may replay a batch."""
    spark = stream.sparkSession

    def run_in_scratch_scope(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            on_batch(batch, batch_id)

    writer = stream.writeStream.foreachBatch(run_in_scratch_scope).outputMode(
        output_mode
    )
    with settings(spark, _get_state_store_defaults(spark)):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_file_batches(
    warehouse: Warehouse,
    name: str,
    files: DataFrame,
    job: Callable[[DataFrame], object],
) -> None:
    """Run `job`, which must be idempotent, on each batch of a `read_table_stream` stream.

    The stream may be filtered, and its first column must be a unique id. Only ids and source paths
    are streamed. The job reads rows directly from the source files, so contents are neither cached
    nor copied.
    """
    key = files.columns[0]

    def on_batch(batch: DataFrame, _: int) -> None:
        new_files = materialize(batch, warehouse.spark)
        # This collect is bounded by the Parquet files the stream already listed for the batch.
        paths = [
            escape_glob(unquote(uri))
            for (uri,) in new_files.select("uri").distinct().collect()
        ]
        if paths:
            df = warehouse.spark.read.schema(files.schema).parquet(*paths)
            df = filter_files(df.withColumnRenamed(key, "file_id"), new_files)
            job(df.withColumnRenamed("file_id", key))

    ids = files.select(
        F.col(key).alias("file_id"), F.col("_metadata.file_path").alias("uri")
    )
    process_available_batches(ids, get_checkpoint_path(warehouse, name), on_batch)


def commit_batches_once(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    commit: Callable[[DataFrame, str], object],
    output_mode: str = "append",
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write each batch exactly once using `commit`, which must record the label passed to it.

    If given, `transform` is applied to the batch first and runs in the stream's own tasks.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated to update the state store.
        df = materialize(transform(batch) if transform else batch, warehouse.spark)
        if not warehouse.has_committed(f"{name}_{batch_id}"):
            commit(df, f"{name}_{batch_id}")

    process_available_batches(
        stream, get_checkpoint_path(warehouse, name), on_batch, output_mode
    )


def get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    """Return a stream's checkpoint path, inside the warehouse so it stays with its sink tables."""
    return f"{warehouse.root.path}/_streams/{name}"


def _get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the largest file size in bytes at or under `path`, or 0. Reads only metadata."""
    if not Folder(spark, path).exists():
        return 0
    files = spark.read.format("binaryFile").load(
        escape_glob(path), recursiveFileLookup=True
    )
    return files.agg(F.max("length")).first()[0] or 0


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset session configs: RocksDB state and at least a partition per core.

    State is kept on disk because it grows without bound when there is no watermark. A query
    copies the settings when it starts.
    """
    sc = spark.sparkContext
    min_partitions = 1 if sc.master.startswith("local") else MIN_CLUSTER_PARTITIONS
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(max(sc.defaultParallelism, min_partitions)),
    }
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
