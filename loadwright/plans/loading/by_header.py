"""Header-based loads that handle schema drift: reordered, added or dropped columns, or a new delimiter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.operators.headers import align_records_to_layout, resolve_headers
from loadwright.operators.loader import (
    Load,
    build_load,
    filter_new_landed_files,
    stage_records,
)
from loadwright.operators.validation import Layouts
from loadwright.sources.lines import get_file_metadata
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import LAYOUTS


def load_by_column_names(
    warehouse: Warehouse, landed: DataFrame, layouts: Layouts = LAYOUTS
) -> Load:
    """Load unattempted files, mapping columns by the names in each file's header.

    The outcomes record how each file was parsed. Rejects are quarantined in the declared layout,
    so they can be replayed like any other rejects.
    """
    files = resolve_headers(
        filter_new_landed_files(warehouse, landed, layouts), layouts
    )
    records = stage_records(align_records_to_layout(files, layouts), layouts)
    load = build_load(
        get_file_metadata(files, layouts).drop("binding"), records, layouts
    )
    load.append_to(warehouse)
    return load


def load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files by their header names, so files with schema drift can still load.

    Returns one row per data file: its `reading`, `status`, reject count and loaded row count.
    """
    load = load_by_column_names(
        Warehouse.temporary(spark), read_table(spark, data_dir, LANDED_FILES)
    )
    return load.outcomes.select(
        "file_id", "table_name", "reading", "status", "rejects", "loaded_rows"
    )
