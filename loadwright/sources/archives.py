"""List, verify and stage ZIP archives stored in DataFrames of (`archive_id`, `content`).

ZIP files are not splittable, so work is parallelized across archives. Every job streams each
member in chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadwright.functions import fields
from loadwright.operators.partitioning import TASK_BYTES, repartition_if_skewed
from loadwright.sources import archive_tasks
from loadwright.sources.text_files import file_version, filter_listed_files
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import materialize

cloudpickle.register_pickle_by_value(archive_tasks)

_ENTRY_SCHEMA = "archive_id BIGINT, position INT, member STRING, size BIGINT"
_INSPECTION_SCHEMA = (
    f"{_ENTRY_SCHEMA}, sha256 STRING, unsafe BOOLEAN, refusal STRING, status STRING"
)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ZIP files under `path`, one row per archive. An overwritten file gets a new id."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select(
        F.shiftrightunsigned(file_version(), 1).alias("archive_id"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        "content",
    )


def filter_archives(archives_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep archives whose `archive_id` is in `selected_df`, without shuffling their contents."""
    renamed_dfs = (
        df.withColumnRenamed("archive_id", "file_id")
        for df in (archives_df, selected_df)
    )
    return filter_listed_files(*renamed_dfs).withColumnRenamed("file_id", "archive_id")


def list_members(archives_df: DataFrame) -> DataFrame:
    """List the central directory entries of every readable archive without decompressing them."""
    contents_df = archives_df.select("archive_id", "content")
    schema = f"{_ENTRY_SCHEMA}, compressed_size BIGINT"
    is_directory = F.col("member").endswith("/").alias("is_directory")
    return _flat_map_rows(contents_df, archive_tasks.directory_entries, schema).select(
        "archive_id", "position", "member", is_directory, "size", "compressed_size"
    )


def extract_members(archives_df: DataFrame) -> DataFrame:
    """Extract each member's bytes as 1 MiB `content` chunks, numbered from 1 in `chunk`.

    A member that fails to decompress produces a single null chunk.
    """
    schema = (
        "archive_id BIGINT, position INT, member STRING, chunk BIGINT, content BINARY"
    )
    return _flat_map_rows(
        _repartition_contents(archives_df),
        archive_tasks.member_chunks,
        schema,
        batch_rows=16,
    )


def inspect_members(archives_df: DataFrame) -> DataFrame:
    """Verify every member by decompressing it, without writing any files.

    Returns one row per member: `position`, `member`, `size` and `sha256` (null if decompression
    fails), whether its name is `unsafe`, any reason to reject it from staging (`refusal`), and the
    archive's `status`: sound, corrupt or unreadable. An archive with no members produces one row
    with a null `member`.
    """
    return _flat_map_rows(
        _repartition_contents(archives_df),
        archive_tasks.tested_members,
        _INSPECTION_SCHEMA,
    )


def stage_members(archives_df: DataFrame, stage_dir: str) -> DataFrame:
    """Write members to `<stage_dir>/<archive_id>/<member>` and return `inspect_members` rows.

    All files are fully written when this function returns. Staging is idempotent.
    """
    stage_folder = Folder(archives_df.sparkSession, stage_dir)
    with stage_folder.temporary_child("_drafts") as temp_folder:
        write_members = partial(
            archive_tasks.stage_members, stage_folder.path, temp_folder.create().path
        )
        return materialize(
            _flat_map_rows(
                _repartition_contents(archives_df), write_members, _INSPECTION_SCHEMA
            )
        )


def write_temp_members(archives_df: DataFrame, drafts: Folder) -> DataFrame:
    """Write members to temp files and return `inspect_members` rows with each path in `draft`."""
    write_members = partial(archive_tasks.tested_members, drafts=drafts.create().path)
    return materialize(
        _flat_map_rows(
            _repartition_contents(archives_df),
            write_members,
            f"{_INSPECTION_SCHEMA}, draft STRING",
        )
    )


def move_files(files_df: DataFrame, stage_folder: Folder) -> DataFrame:
    """Move files from `draft` to `path`, or from `path` to `side_path` if `draft` is not a column.

    A temp file falls back to `side_path` if the file system rejects `path`. Paths are relative to
    `stage_folder`. Returns the rows with each file's final `path`. The operation is idempotent.
    """
    move_file = (
        archive_tasks.place_draft
        if "draft" in files_df.columns
        else archive_tasks.set_aside
    )
    schema = files_df.drop("draft", "side_path").schema.toDDL()
    files_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(
        _flat_map_rows(files_df, partial(move_file, stage_folder.path), schema)
    )


def filter_accepted_members(members_df: DataFrame) -> DataFrame:
    """Filter `inspect_members` or `stage_members` output to the members accepted for staging."""
    return members_df.where("member IS NOT NULL AND refusal IS NULL")


def staging_problems(members_df: DataFrame) -> DataFrame:
    """Report corruption and rejected names for senders as (`archive_id`, `member`, `problem`)."""
    problem = F.expr("""
        CASE WHEN status = 'unreadable' THEN 'unreadable archive'
             WHEN member IS NOT NULL AND sha256 IS NULL THEN 'damaged member'
             WHEN unsafe THEN 'unsafe name'
             WHEN refusal IN ('name clash', 'unusable name') THEN refusal
        END AS problem
    """)
    return members_df.select("archive_id", "member", problem).where(
        "problem IS NOT NULL"
    )


def read_staged_lines(files_df: DataFrame, stage_dir: str) -> DataFrame:
    """Read numbered lines from staged files (`file_id`, `table_name`, `size`, relative `path`).

    Tasks open files by path, which avoids listing a potentially large staging directory. If a file
    exceeds the average bytes per task, blocks are repartitioned before being split into lines.
    """
    spark = files_df.sparkSession
    total_bytes, max_file_bytes = (
        files_df.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    blocks_df = _flat_map_rows(
        files_df.select("file_id", "table_name", "path").repartition(
            num_partitions, "file_id"
        ),
        partial(archive_tasks.text_blocks, Folder(spark, stage_dir).path),
        "file_id BIGINT, table_name STRING, lines_before BIGINT, text STRING",
        batch_rows=64,
    )
    if max_file_bytes > max(total_bytes // num_partitions, archive_tasks.CHUNK_BYTES):
        blocks_df = blocks_df.repartition(num_partitions, "file_id", "lines_before")
    return blocks_df.selectExpr("*", f"posexplode({fields.lines('text')})").selectExpr(
        "file_id", "table_name", "lines_before + pos + 1 AS line_number", "col AS line"
    )


def _repartition_contents(archives_df: DataFrame) -> DataFrame:
    return repartition_if_skewed(
        archives_df.select("archive_id", "content"), archives_df, "archive_id"
    )


def _flat_map_rows(
    df: DataFrame,
    row_func: Callable[..., Iterable[dict]],
    schema: str,
    batch_rows: int = 10_000,
) -> DataFrame:
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        archive_tasks.make_row_mapper(
            row_func, to_arrow_schema(output_schema), batch_rows
        ),
        output_schema,
    )
