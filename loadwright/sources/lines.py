"""Read numbered lines from a table that stores each file's full text in `content`.

Output rows have `file_id`, `table_name`, `line_number` and `line`. Line numbers start at 1 in each
file and include header and empty lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.functions import fields
from loadwright.functions.sqltext import map_lookup
from loadwright.operators.joins import broadcast_if_small, is_broadcastable
from loadwright.operators.partitioning import repartition_if_skewed
from loadwright.operators.validation import Layouts, case_by_layout
from loadwright.specs import FileLayout
from loadwright.storage.scratch import materialize_counted

LINES_PER_BLOCK = 4096


def filter_data_files(files_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Keep files whose `file_name` exactly matches a layout, and add that layout's `table_name`."""
    table_by_file_name = {layout.file_name: layout.table.name for layout in layouts}
    if len(set(table_by_file_name.values())) < len(layouts):
        raise ValueError(
            "the layouts of one load need different file names and different tables"
        )
    matched_df = files_df.filter(F.col("file_name").isin(list(table_by_file_name)))
    return matched_df.withColumn(
        "table_name", map_lookup("file_name", table_by_file_name)
    )


def get_file_metadata(landed_df: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the landed data files without `content`, adding each file's path as `filename`."""
    files_df = filter_data_files(landed_df, layouts).drop("content")
    return files_df.withColumn("filename", F.concat_ws("/", "folder", "file_name"))


def filter_files(landed_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Keep the rows of `landed_df` whose `file_id` is in `selected_df`.

    The selected id range is pushed down to the scan, so loading the latest files skips older ones.
    Contents are shuffled only if both the selected and the excluded ids in that range are too
    numerous to broadcast.
    """
    id_range = Observation()
    ids_df = selected_df.select("file_id").observe(
        id_range, F.min("file_id").alias("first"), F.max("file_id").alias("last")
    )
    ids_df, id_count = materialize_counted(ids_df)
    if not id_count:
        return landed_df.limit(0)
    landed_df = landed_df.filter(
        F.col("file_id").between(id_range.get["first"], id_range.get["last"])
    )
    if not is_broadcastable(id_count):
        excluded_ids_df = (
            landed_df.select("file_id").distinct().join(ids_df, "file_id", "anti")
        )
        excluded_ids_df, excluded_count = materialize_counted(excluded_ids_df)
        if is_broadcastable(excluded_count):
            return landed_df.join(F.broadcast(excluded_ids_df), "file_id", "anti")
    return landed_df.join(broadcast_if_small(ids_df, id_count), "file_id", "semi")


def read_landed_lines(
    landed_df: DataFrame, layouts: Layouts, *extra_cols: str
) -> DataFrame:
    """Split landed data files into numbered lines, passing through each file's `extra_cols`.

    For a multi-line layout, each "line" is a complete record, numbered as if every preceding
    record occupied a single line.
    """

    def build_split_expr(layout: FileLayout) -> str:
        if layout.multiline:
            return (
                f"array_remove({fields.split_multiline_records('content', layout)}, '')"
            )
        return fields.lines("content")

    start_line_expr = case_by_layout(
        layouts, lambda layout: layout.header_lines + 1 if layout.multiline else 1
    )
    files_df = filter_data_files(landed_df, layouts).select(
        "file_id", "table_name", *extra_cols, "content"
    )
    return _explode_numbered_lines(
        files_df, case_by_layout(layouts, build_split_expr), start_line_expr
    )


def split_content_lines(files_df: DataFrame) -> DataFrame:
    """Split `content` into (`file_id`, `line_number`, `line`) rows, regardless of file name."""
    return _explode_numbered_lines(
        files_df.select("file_id", "content"), fields.lines("content"), "1"
    )


def _explode_numbered_lines(
    files_df: DataFrame, split_expr: str, start_line_expr: str
) -> DataFrame:
    metadata_cols = [name for name in files_df.columns if name != "content"]
    lines_df = files_df.selectExpr(
        *metadata_cols, f"posexplode({split_expr}) AS (position, line)"
    ).selectExpr(
        *metadata_cols, f"bigint(position) + {start_line_expr} AS line_number", "line"
    )
    return repartition_if_skewed(
        lines_df, files_df, "file_id", F.expr(f"line_number DIV {LINES_PER_BLOCK}")
    )
