"""Export tables as delimited text that round-trips losslessly, including via `export_layout`.

Nulls are written as empty fields. Strings are quoted only if they are empty or contain the
delimiter, a quote or a newline. Timestamps keep microsecond precision and their stored wall-clock
time. Spark's CSV writer trims whitespace and normalizes newlines inside quotes, so records are
serialized here and written as text.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from loadwright.functions import fields
from loadwright.functions.sqltext import literal
from loadwright.operators.validation import cast_records
from loadwright.specs import ISO_TIME, ColumnSpec, FileLayout, TableSpec
from loadwright.storage.folders import Folder

logger = logging.getLogger(__name__)

EXPORT_TIME_FORMAT = f"{ISO_TIME}.SSSSSS"

# Quoted strings may contain newlines, so such files are read whole. This limit keeps them small.
RECORDS_PER_QUOTED_FILE = 250_000

# Marker file indicating that an export with strings or headers is safe to read line by line.
_LINE_PER_RECORD = "_LINE_PER_RECORD"

# Marker file written last. It records the count and total size in bytes of the other files.
COMPLETION_MARKER = "_COMPLETE"

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a task.
_ROWS_PER_TASK = 2**33


class ExportMismatchError(RuntimeError):
    """Raised when the data read back from an export does not match the source rows."""


class IncompleteExportError(RuntimeError):
    """Raised when a folder does not contain a complete export."""


def serialize_record(schema: StructType, delimiter: str = "|") -> Column:
    """Serialize the columns of `schema` as one delimited record, without a line terminator."""
    field_exprs = (
        f"coalesce({_serialize_field(field, delimiter)}, '')" for field in schema
    )
    return F.expr(f"concat_ws({literal(delimiter)}, {', '.join(field_exprs)})")


def export_rows(
    df: DataFrame,
    folder: str,
    delimiter: str = "|",
    header: bool = False,
    verify: bool = False,
) -> None:
    """Write `df` as text files under `folder`, without a shuffle.

    The folder is published only once it is complete and, if `verify` is set, has been read back and
    checked against `df`. On stores without atomic directory renames, readers rely on the completion
    marker. If `header` is set, every file starts with the column names, even for an empty table.

    Raises:
        FileExistsError: The folder already exists. Existing exports are never overwritten.
        ExportMismatchError: `verify` is set and verification failed.
    """
    spark, schema = df.sparkSession, df.schema
    header_line = delimiter.join(schema.names)
    records_df = df.select(serialize_record(schema, delimiter).alias("line"))
    with Folder(spark, folder).published() as staging_dir:
        if _build_layout(schema, delimiter, header).multiline:
            _write_small_files(records_df, staging_dir, header_line if header else None)
        else:
            records_df.write.text(staging_dir.path)
        mark_complete(staging_dir)
        if verify:
            exported_df = read_export(
                spark, staging_dir.path, schema, delimiter, header
            )
            if _fingerprint(exported_df) != _fingerprint(df):
                raise ExportMismatchError(
                    f"the files for {folder} differ from the exported rows"
                )
    logger.info("Exported to %s", folder)


def mark_complete(folder: Folder) -> None:
    """Write the completion marker. Call this after all other writes to the folder."""
    folder.write_text(COMPLETION_MARKER, _format_marker(*folder.totals()))


def require_complete(folder: Folder) -> None:
    """Validate a folder, or each of its name=value partitions, against its completion marker.

    Raises:
        IncompleteExportError: A marker is missing, or the file count or total size does not match.
    """
    if (folder / COMPLETION_MARKER).exists():
        marker, (file_count, total_bytes) = (
            folder.read_text(COMPLETION_MARKER),
            folder.totals(),
        )
        if marker != _format_marker(file_count - 1, total_bytes - len(marker)):
            raise IncompleteExportError(
                f"{folder.path} does not hold its {marker.strip()}"
            )
        return
    partitions = [name for name in folder.names() if not name.startswith("_")]
    if not partitions or not all("=" in name for name in partitions):
        raise IncompleteExportError(f"{folder.path} has no {COMPLETION_MARKER}")
    for name in partitions:
        require_complete(folder / name)


def export_layout(
    table: TableSpec, delimiter: str = "|", header: bool = False
) -> FileLayout:
    """Return the file layout for loading a table's exported files."""
    return FileLayout(
        f"{table.name}.txt",
        table,
        delimiter,
        header_lines=int(header),
        time_formats=(EXPORT_TIME_FORMAT,),
        multiline=header or any(column.is_text for column in table.columns),
    )


def read_records(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    delimiter: str = "|",
    header: bool = False,
) -> DataFrame:
    """Read the raw exported records into a `line` column, along with any partition columns.

    Raises:
        IncompleteExportError: The folder is not a complete export.
    """
    require_complete(Folder(spark, folder))
    layout = _build_layout(schema, delimiter, header)
    if layout.multiline and not (Folder(spark, folder) / _LINE_PER_RECORD).exists():
        files_df = spark.read.text(folder, wholetext=True)
        records_expr = fields.split_multiline_records("value", layout)
        return files_df.selectExpr(f"explode({records_expr}) AS line", "*").drop(
            "value"
        )
    lines_df = spark.read.text(folder).withColumnRenamed("value", "line")
    return (
        lines_df.filter(F.col("line") != delimiter.join(schema.names))
        if header
        else lines_df
    )


def parse_records(
    records_df: DataFrame,
    schema: StructType,
    *passthrough_cols: str,
    delimiter: str = "|",
) -> DataFrame:
    """Parse the output of `read_records` into typed columns, keeping `passthrough_cols`."""
    return cast_records(
        records_df, _build_layout(schema, delimiter, False), *passthrough_cols
    )


def read_export(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    delimiter: str = "|",
    header: bool = False,
) -> DataFrame:
    """Read an export as typed rows, with any partition columns first."""
    records_df = read_records(spark, folder, schema, delimiter, header)
    return parse_records(
        records_df, schema, *records_df.columns[1:], delimiter=delimiter
    )


def _write_small_files(df: DataFrame, target: Folder, header_line: str | None) -> None:
    """Write files small enough to read whole, and add a marker if line-based reads are safe.

    A line-based reader would split a record at an embedded newline, drop a leading byte order mark,
    and mistake a record equal to `header_line` for the header.
    """
    line = F.col("line")
    is_unsafe = line.contains("\n") | line.contains("\r") | line.startswith("\ufeff")
    observation = Observation()
    df = df.observe(
        observation, F.count_if(is_unsafe | (line == header_line)).alias("awkward")
    )
    if header_line is not None:
        row_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK
        starts_file = row_in_task % RECORDS_PER_QUOTED_FILE == 0
        df = df.select(
            F.concat(F.when(starts_file, f"{header_line}\n").otherwise(""), line)
        )
    df.write.option("maxRecordsPerFile", RECORDS_PER_QUOTED_FILE).text(target.path)
    # Spark's first task writes a file even if it has no record to prepend the header to.
    for name, size in target.sizes("part-00000-*").items():
        if header_line is not None and not size:
            target.write_text(name, f"{header_line}\n")
    if not observation.get["awkward"]:
        target.touch(_LINE_PER_RECORD)


def _build_layout(schema: StructType, delimiter: str, header: bool) -> FileLayout:
    columns = tuple(
        ColumnSpec(field.name, field.dataType.simpleString()) for field in schema
    )
    return export_layout(TableSpec("export", columns), delimiter, header)


def _format_marker(files: int, size: int) -> str:
    return f"{files} files, {size} bytes\n"


def _serialize_field(field: StructField, delimiter: str) -> str:
    name = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        needs_quotes = " OR ".join(
            f"contains({name}, {literal(c)})" for c in f'{delimiter}"\r\n'
        )
        return f"IF({name} = '' OR {needs_quotes}, {fields.quoted(name)}, {name})"
    if isinstance(field.dataType, TimestampNTZType):
        # The cast drops trailing zeros, but unlike date_format it is time zone independent.
        text = f"string({name})"
        return f"rpad({text}, {len(EXPORT_TIME_FORMAT)}, IF(contains({text}, '.'), '0', '.000000'))"
    return f"string({name})"


def _fingerprint(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    null_flags = (F.isnull(name) for name in df.columns)
    row_hash = F.xxhash64(*df.columns, *null_flags).cast("decimal(38,0)")
    return tuple(df.agg(F.count("*"), F.sum(row_hash)).first())
