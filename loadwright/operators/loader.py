"""Validating loader. Each file loads atomically: all of its valid records or none of them.

A load has three steps:

1. `stage_records` reads the files once and stages each record with its validation result.
2. `build_load` checks each file's reject count against its error budget and returns a `Load`.
3. `Load.commit` writes the rows, rejects and history entries in a single commit.

A file in the load history has therefore been applied exactly once, and any other file not at all.
"""

from __future__ import annotations

import dataclasses
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.functions.sqltext import case_when
from loadwright.operators.joins import broadcast_if_small, skew_safe_lookup
from loadwright.operators.validation import (
    Layouts,
    diagnose_rejects,
    is_record,
    tokenize_line,
    flag_valid_records,
    is_over_error_budget,
    case_by_layout,
    get_error_reason,
    cast_records,
)
from loadwright.sources.lines import get_file_metadata, read_landed_lines, filter_files
from loadwright.sources.tables import LOAD_ERRORS
from loadwright.sources.text_files import TextFiles, with_line_numbers
from loadwright.specs import FileLayout, TableSpec, required
from loadwright.storage.registry import commit_and_register
from loadwright.storage.scratch import materialize, materialize_partitioned
from loadwright.storage.warehouse import Changes, Warehouse

logger = logging.getLogger(__name__)

# One row per file load attempt. Replaying rejects or rolling back a file counts as a new attempt.
LOAD_HISTORY = TableSpec(
    "load_history",
    required(
        file_id="BIGINT",
        attempt="INT",
        table_name="STRING",
        filename="STRING",
        landed_at="TIMESTAMP_NTZ",
        status="STRING",
        rejects="BIGINT",
        loaded_rows="BIGINT",
    ),
)

# The error log also serves as the quarantine: it stores each raw rejected line for later repair.
ERROR_LOG = LOAD_ERRORS.extended(
    LOAD_ERRORS.name, *required(raw_line="STRING", attempt="INT")
)

# The order in which incoming records are applied.
ARRIVAL_ORDER = ("landed_at", "file_id", "line_number")

# A cross-file rule that takes the per-file outcomes and may override their `status`.
StatusOverride = Callable[[DataFrame], DataFrame]

_REJECT_BIN = -1


@dataclasses.dataclass(frozen=True)
class Load:
    """Validated files that have not been written to any table yet.

    Attributes:
        records: All records, as staged by `stage_records`.
        outcomes: One row per file, with its `status`, `rejects` and `loaded_rows`.
        withheld_count: Number of files, out of `file_count`, whose status is not 'loaded'.
        reject_count: Number of rejected records across all files.
        row_counts: Number of rows to load, keyed by table name.
    """

    layouts: Layouts
    records: DataFrame
    outcomes: DataFrame
    file_count: int
    withheld_count: int
    reject_count: int
    row_counts: Mapping[str, int]

    def rows(self, layout: FileLayout, *lineage_cols: str) -> DataFrame:
        """Return a table's typed rows from loaded files, plus `lineage_cols` from ARRIVAL_ORDER."""
        table = layout.table
        defaults = {
            column.name: F.expr(
                f"IF(max_fields > {position}, `{column.name}`, {column.default})"
            )
            for position, column in enumerate(table.columns)
            if column.default is not None
        }
        files = self.outcomes.filter(F.col("table_name") == table.name)
        records = self._bin(self.layouts.index(layout))
        if defaults or "landed_at" in lineage_cols:
            loaded_files = files.filter("status = 'loaded'").select(
                "file_id", "landed_at", "max_fields"
            )
            records = records.join(
                broadcast_if_small(loaded_files, self.file_count), "file_id"
            )
        elif self.withheld_count:
            excluded_files = files.filter("status != 'loaded'").select("file_id")
            excluded_files = broadcast_if_small(excluded_files, self.withheld_count)
            records = records.join(excluded_files, "file_id", "anti")
        typed_df = cast_records(records, layout, *records.drop("line").columns)
        return typed_df.withColumns(defaults).select(*table.names, *lineage_cols)

    def rejects(self) -> DataFrame:
        """Return error log rows for all rejected records, including those from failed files."""
        files = self.outcomes.select(
            "file_id", "table_name", "attempt", "filename", "landed_at"
        )
        rejected_df = self._bin(_REJECT_BIN).withColumn("sound", F.lit(False))
        return diagnose_rejects(
            rejected_df.join(files, "file_id"), self.layouts
        ).select(
            F.expr(
                case_by_layout(self.layouts, lambda layout: layout.table.table_id)
            ).alias("tbl"),
            F.col("file_id").alias("query"),
            F.col("landed_at").alias("starttime"),
            "filename",
            "line_number",
            "colname",
            "err_code",
            get_error_reason("err_code").alias("err_reason"),
            F.col("line").alias("raw_line"),
            "attempt",
        )

    def tables(self) -> dict[TableSpec, DataFrame]:
        """Map each target table to its `rows`, omitting tables with nothing to load."""
        layouts_with_rows = (
            layout for layout in self.layouts if self.row_counts[layout.table.name]
        )
        return {layout.table: self.rows(layout) for layout in layouts_with_rows}

    def commit(
        self,
        warehouse: Warehouse,
        append: Changes | None = None,
        replace: Changes | None = None,
        record: str = "true",
        buckets: int | None = None,
    ) -> None:
        """Commit changes derived from these files, together with their load history and rejects.

        `record` is a SQL predicate selecting the outcomes whose history and rejects are written.
        `buckets`, if given, sets the bucket count of the replaced tables.
        """
        audited_load = dataclasses.replace(self, outcomes=self.outcomes.filter(record))
        audit_changes = {LOAD_HISTORY: audited_load.outcomes}
        if self.reject_count:
            audit_changes[ERROR_LOG] = audited_load.rejects()
        tables = [layout.table for layout in self.layouts]
        warehouse.create(*tables, ERROR_LOG)
        commit_and_register(
            warehouse, tables, {**(append or {}), **audit_changes}, replace, buckets
        )

    def append_to(self, warehouse: Warehouse) -> None:
        """Append the loaded rows to their tables. Skip the commit if there are no files."""
        if self.file_count:
            self.commit(warehouse, append=self.tables())

    def _bin(self, bin_id: int) -> DataFrame:
        return self.records.filter(F.col("bin") == bin_id).select(
            "file_id", "line_number", "line"
        )


def stage_records(lines: DataFrame, layouts: Layouts) -> DataFrame:
    """Validate lines and stage them in scratch space, adding `sound`, `bin` and `field_count`.

    `sound` flags valid records. Their bin is their layout's index, and rejects share a separate bin.
    Records are clustered by bin so that scans can skip the bins they do not need.
    """

    def build_field_count_expr(layout: FileLayout) -> str:
        # A column's default applies only if no record in the file has enough fields to include it.
        has_defaults = any(
            column.default is not None for column in layout.table.columns
        )
        return f"array_size({tokenize_line([layout])})" if has_defaults else "int(NULL)"

    bin_cases = [
        ("sound", case_by_layout(layouts, layouts.index)),
        ("NOT sound", _REJECT_BIN),
    ]
    records = flag_valid_records(lines, layouts).selectExpr(
        "* EXCEPT (table_name)",
        f"{case_when(bin_cases)} AS bin",
        f"{case_by_layout(layouts, build_field_count_expr)} AS field_count",
    )
    if len(layouts) > 1:
        return materialize(records.sortWithinPartitions("bin"))
    # With only three bins (valid records, rejects and empty lines), partitioning needs no sort.
    return materialize_partitioned(records, "bin", value_count=3)


def summarize_files(
    files: DataFrame, records: DataFrame, layouts: Layouts, *extra_aggs: str
) -> DataFrame:
    """Add per-file valid and rejected counts (`sound_records`, `rejects`) and the resulting `status`.

    `extra_aggs` are additional SQL aggregates over each file's flagged records.
    """
    counts = records.groupBy("file_id").agg(
        F.expr("count_if(sound) AS sound_records"),
        F.expr("count_if(NOT sound) AS rejects"),
        *map(F.expr, extra_aggs),
    )
    error_budget = F.expr(case_by_layout(layouts, lambda layout: layout.max_errors))
    status = F.when(
        is_over_error_budget(F.col("rejects"), error_budget), "failed"
    ).otherwise("loaded")
    summary_df = files.join(counts, "file_id", "left").fillna(
        0, ["sound_records", "rejects"]
    )
    return summary_df.withColumn("status", status)


def build_load(
    files: DataFrame,
    records: DataFrame,
    layouts: Layouts,
    overrule: StatusOverride | None = None,
) -> Load:
    """Build a `Load`, determining each file's status from the output of `stage_records`.

    `files` must have `file_id`, `table_name`, `filename` and `landed_at`. Other columns pass through
    to the outcomes, including an optional `attempt` that identifies previously attempted files.
    """
    if "attempt" not in files.columns:
        files = files.withColumn("attempt", F.lit(1))
    outcomes = summarize_files(
        files, records, layouts, "max(field_count) AS max_fields"
    )
    if overrule is not None:
        outcomes = overrule(outcomes)
    outcomes = outcomes.selectExpr(
        "*", "IF(status = 'loaded', sound_records, 0) AS loaded_rows"
    )

    table_names = [layout.table.name for layout in layouts]
    metrics = (
        "count(*) AS files",
        "count_if(status != 'loaded') AS withheld",
        "sum(rejects) AS rejects",
        *(
            f"sum(IF(table_name = '{name}', loaded_rows, 0)) AS rows_{name}"
            for name in table_names
        ),
    )
    observation = Observation()
    outcomes = materialize(outcomes.observe(observation, *map(F.expr, metrics)))
    totals = {metric: value or 0 for metric, value in observation.get.items()}
    logger.info(
        "Validated %(files)d files: %(withheld)d withheld, %(rejects)d rejects", totals
    )
    return Load(
        layouts,
        records,
        outcomes,
        file_count=totals["files"],
        withheld_count=totals["withheld"],
        reject_count=totals["rejects"],
        row_counts={name: totals[f"rows_{name}"] for name in table_names},
    )


def validate_lines(
    files: DataFrame,
    lines: DataFrame,
    layouts: Layouts,
    overrule: StatusOverride | None = None,
) -> Load:
    """Validate and stage the data records in the numbered `lines`, and build a `Load` for `files`."""
    return build_load(
        files,
        stage_records(lines.filter(is_record(layouts)), layouts),
        layouts,
        overrule,
    )


def validate_landed(landed_files: DataFrame, layouts: Layouts) -> Load:
    """Validate the data files in a table of landed files."""
    return validate_lines(
        get_file_metadata(landed_files, layouts),
        read_landed_lines(landed_files, layouts),
        layouts,
    )


def validate_text(source: TextFiles, files: DataFrame, layouts: Layouts) -> Load:
    """Validate `files` from a file system. Lines are staged once and numbered after staging."""
    if any(layout.multiline for layout in layouts):
        return validate_lines(files, source.lines(files, layouts), layouts)
    header_lines = F.expr(case_by_layout(layouts, lambda layout: layout.header_lines))
    lines = source.unnumbered_lines(files, layouts).withColumn(
        "header_lines", header_lines
    )
    records = with_line_numbers(stage_records(lines, layouts)).filter(
        "line_number > header_lines"
    )
    return build_load(files, records, layouts)


def filter_new_landed_files(
    warehouse: Warehouse, landed_files: DataFrame, layouts: Layouts
) -> DataFrame:
    """Exclude landed data files that are already in the warehouse's load history."""
    if not warehouse.has_rows(LOAD_HISTORY):
        return landed_files
    return filter_files(
        landed_files,
        filter_unattempted_files(warehouse, get_file_metadata(landed_files, layouts)),
    )


def filter_unattempted_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the files not in the load history. `files` should hold metadata only, not contents."""
    if not warehouse.has_rows(LOAD_HISTORY):
        return files
    return files.join(warehouse.read(LOAD_HISTORY).select("file_id"), "file_id", "anti")


def validate_new(
    warehouse: Warehouse, landed_files: DataFrame, layouts: Layouts
) -> Load:
    """Validate the landed data files that have no previous load attempt."""
    return validate_landed(
        filter_new_landed_files(warehouse, landed_files, layouts), layouts
    )


def load_landed(
    warehouse: Warehouse, landed_files: DataFrame, layouts: Layouts
) -> Load:
    """Load the landed data files that have no previous load attempt, and return the `Load`."""
    load = validate_new(warehouse, landed_files, layouts)
    load.append_to(warehouse)
    return load


def load_paths(
    warehouse: Warehouse,
    paths: Sequence[str],
    layout: FileLayout,
    run_name: str = "load",
) -> Load:
    """Load text files of any name and size from a file system, and return the `Load`.

    Rerunning with the same `run_name` loads only new or replaced files. A different `run_name`
    reloads all files.
    """
    source = TextFiles(warehouse.spark, paths, run_name, known_as=layout.file_name)
    load = validate_text(
        source, filter_unattempted_files(warehouse, source.details([layout])), [layout]
    )
    load.append_to(warehouse)
    return load


def file_status(warehouse: Warehouse) -> DataFrame:
    """Return each file's latest history entry, with `loaded_rows` summed over all its attempts."""
    attempt_cols = [
        name for name in LOAD_HISTORY.names if name not in ("file_id", "loaded_rows")
    ]
    return (
        warehouse.read(LOAD_HISTORY)
        .groupBy("file_id")
        .agg(
            F.max(F.struct(*attempt_cols)).alias("last"),
            F.sum("loaded_rows").alias("loaded_rows"),
        )
        .select("file_id", "last.*", "loaded_rows")
    )


def quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the unresolved error log entries: those from each file's latest attempt."""
    latest_attempts = file_status(warehouse).selectExpr("file_id AS query", "attempt")
    return skew_safe_lookup(
        warehouse.read(ERROR_LOG), latest_attempts, ["query", "attempt"], "semi"
    )


def traceable_label(commit: int) -> str:
    """Return the label for a table replacement that adds no rows and keeps all loaded files' rows."""
    return f"traceable_{commit}"
