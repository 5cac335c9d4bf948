"""Replay of rejected records under more lenient validation rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.loader import (
    ERROR_LOG,
    file_status,
    load_landed,
    validate_lines,
)
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.sources.text_files import (
    FileSource,
    read_source_lines,
    filter_existing_files,
)
from loadwright.specs import ISO_TIME, FileLayout
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import SALES_FILE


def replay(warehouse: Warehouse, source: FileSource, layout: FileLayout) -> DataFrame:
    """Reprocess a table's rejected records and failed files using `layout`.

    For a loaded file, only its quarantined lines are retried. A failed file is reread in full and
    checked against the reject limit again. Records that are still rejected stay in quarantine, and
    replays are idempotent. Returns the recovered rows with their file ids and line numbers.
    """
    table = layout.table
    files = materialize(
        file_status(warehouse)
        .filter(F.col("table_name") == table.name)
        .filter("rejects > 0 AND status IN ('loaded', 'failed')")
        .withColumnsRenamed({"status": "earlier_status", "rejects": "earlier_rejects"})
        .drop("loaded_rows")
    )
    quarantined_lines = (
        warehouse.read(ERROR_LOG)
        .selectExpr("query AS file_id", "attempt", "line_number", "raw_line AS line")
        .join(files.filter("earlier_status = 'loaded'"), ["file_id", "attempt"])
        .select("file_id", "table_name", "line_number", "line")
        .distinct()
    )
    failed_files = filter_existing_files(
        source, files.filter("earlier_status = 'failed'"), layout
    )
    files_to_retry = files.filter("earlier_status = 'loaded'").unionByName(failed_files)
    load = validate_lines(
        files_to_retry.withColumn("attempt", F.col("attempt") + 1),
        quarantined_lines.unionByName(read_source_lines(source, failed_files, layout)),
        [layout],
        overrule=_preserve_loaded_status,
    )
    history_filter = "status != earlier_status OR rejects != earlier_rejects"
    load.commit(warehouse, append=load.tables(), record=history_filter)
    lineage_columns = ("file_id", "line_number")
    return load.rows(layout, *lineage_columns).select(*lineage_columns, *table.names)


def replay_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files, then replay rejects with ISO (year-first) timestamps also accepted.

    Returns only the rows added by the replay, with their file ids and line numbers.
    """
    warehouse = Warehouse.temporary(spark)
    landed = read_table(spark, data_dir, LANDED_FILES)
    load_landed(warehouse, landed, [SALES_FILE])
    lenient_layout = replace(
        SALES_FILE, time_formats=(*SALES_FILE.time_formats, ISO_TIME)
    )
    return replay(warehouse, landed, lenient_layout)


def _preserve_loaded_status(outcomes: DataFrame) -> DataFrame:
    """Keep loaded files marked 'loaded', since the next replay would reload a failed file in full."""
    return outcomes.withColumn(
        "status", F.expr("IF(earlier_status = 'loaded', 'loaded', status)")
    )
