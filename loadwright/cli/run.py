"""CLI argument definitions and the context that resolves them to sessions, tables and folders."""

from __future__ import annotations

import argparse
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadwright.config import WarehouseConfig, read_declarations
from loadwright.operators.loader import LOAD_HISTORY
from loadwright.plans.tables.catalog import open_warehouse
from loadwright.session import get_session
from loadwright.sources.archives import read_archives
from loadwright.sources.tables import LANDED_FILES, ZIP_ARCHIVES, read_table
from loadwright.sources.text_files import FileSource, TextFiles
from loadwright.specs import FileLayout, TableSpec
from loadwright.storage.results import ResultStore
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.runner import stream_for_state, read_table_stream
from loadwright.tickets import EVENTS_FILE, FOREIGN_KEYS, LAYOUTS


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form key=value")
    return key, value


# Global arguments, passed before the command name.
COMMON_ARGUMENTS = {
    "--tables": {
        "help": "a TOML file of declarations, in place of the seven ticket tables"
    },
    "--database": {"default": "tickets", "help": "the database of the stored tables"},
    "--conf": {
        "action": "append",
        "type": _parse_setting,
        "default": [],
        "help": "a Spark key=value",
    },
    "--show": {
        "type": int,
        "default": 20,
        "help": "how many rows of a result to print",
    },
    "--output": {
        "help": "write the whole result here as Parquet instead of printing it"
    },
}

# Arguments available to individual commands.
ARGUMENTS = {
    "name": {"help": "a name that `list` shows"},
    "statement": {"help": "a Spark SQL query; tables need no database in front"},
    "statement_id": {"help": "the id that `sql` or `profile` printed"},
    "table": {"help": "a declared table"},
    "paths": {"nargs": "+", "help": "text files, folders or patterns"},
    "file_ids": {"nargs": "+", "type": int, "help": "ids that `status` shows"},
    "folder": {"help": "where the files go"},
    "column": {"help": "a column of the table"},
    "--data": {"required": True, "help": "the folder that holds <table>.parquet"},
    "--files": {
        "required": True,
        "help": "the folder of text files, or landed_files.parquet",
    },
    "--archives": {
        "required": True,
        "help": "a folder of ZIP files, or zip_archives.parquet",
    },
    "--warehouse": {"required": True, "help": "the root folder of the stored tables"},
    "--signal": {
        "help": "load a folder only once a file of this name has landed in it"
    },
    "--month": {"help": "replace only this month (yyyy-MM) of an earlier export"},
    "--buckets": {"type": int, "help": "this many, whatever the table's size"},
    "--page": {"type": int, "help": "fetch one page of 1,000 rows"},
    "--run": {"default": "load", "help": "under the same name no file loads twice"},
    "--time-format": {
        "action": "append",
        "default": [],
        "help": "another accepted form of times",
    },
    "--max-errors": {
        "type": int,
        "help": "an error budget in place of the table's own",
    },
    "--multiline": {
        "action": "store_true",
        "help": "let quoted fields run over line ends",
    },
    "--header": {
        "action": "store_true",
        "help": "start each file with the column names",
    },
    "--verify": {
        "action": "store_true",
        "help": "read the files back before publishing them",
    },
}

# Arguments that override a table's file layout for a single run.
LAYOUT_OPTIONS = ("--time-format", "--max-errors", "--multiline")


class Run:
    """Context for a single CLI invocation. The Spark session is created lazily."""

    def __init__(self, options: argparse.Namespace) -> None:
        self.options = options
        self.declared = WarehouseConfig(LAYOUTS, FOREIGN_KEYS)
        if options.tables:
            self.declared = read_declarations(options.tables)
        if "table" in options:
            self.table = self.declared.layout_of(options.table).table
        self._reported: list[str] = []
        self._commit_at_start: int | None = None

    @cached_property
    def spark(self) -> SparkSession:
        return get_session(settings=dict(self.options.conf))

    @cached_property
    def warehouse(self) -> Warehouse:
        database = self.options.database
        root = self.options.warehouse
        warehouse = open_warehouse(self.spark, database, root, self.declared.tables)
        self._commit_at_start = warehouse.last_commit
        return warehouse

    @property
    def results(self) -> ResultStore:
        return ResultStore(self.spark, f"{self.options.warehouse}/_results")

    @property
    def layout(self) -> FileLayout:
        """The selected table's file layout, with the `LAYOUT_OPTIONS` overrides applied."""
        layout = self.declared.layout_of(self.options.table)
        max_errors = self.options.max_errors
        return replace(
            layout,
            time_formats=(*layout.time_formats, *self.options.time_format),
            max_errors=layout.max_errors if max_errors is None else max_errors,
            multiline=layout.multiline or self.options.multiline,
        )

    @property
    def signal(self) -> str | None:
        """The trigger file for loading a folder. Defaults to the events file for ticket tables."""
        return self.options.signal or (
            None if self.options.tables else EVENTS_FILE.file_name
        )

    def text_files(self) -> TextFiles:
        """Return the text files under the given paths, searched recursively."""
        return TextFiles(
            self.spark, self.options.paths, self.options.run, recursive=True
        )

    def delivered(self) -> FileSource:
        """Return the source files of the table's earlier loads, from folders or a Parquet table."""
        path = self.options.files
        file_name = self.layout.file_name
        if _is_parquet_path(path):
            return self.spark.read.schema(LANDED_FILES.schema).parquet(path)
        return TextFiles(
            self.spark, [path], self.options.run, known_as=file_name, recursive=True
        )

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table from the data folder."""
        return read_table(self.spark, self.options.data, table)

    def stream(self, table: TableSpec) -> DataFrame:
        """Read a table from the data folder as a file stream."""
        return read_table_stream(self.spark, self.options.data, table)

    def stream_for_state(self, table: TableSpec) -> AbstractContextManager[DataFrame]:
        """Open a table stream with micro-batches suited to stateful per-key processing."""
        return stream_for_state(self.spark, self.options.data, table)

    def archives(self) -> DataFrame:
        """Read the archives from ZIP files or a Parquet table."""
        if _is_parquet_path(self.options.archives):
            return self.spark.read.schema(ZIP_ARCHIVES.schema).parquet(
                self.options.archives
            )
        return read_archives(self.spark, self.options.archives)

    def present(self, result: DataFrame | str | None) -> None:
        """Print a command's result, or write a DataFrame as Parquet if `--output` is set."""
        if isinstance(result, str):
            print(result)
        elif result is not None and self.options.output:
            result.write.parquet(self.options.output)
        elif result is not None:
            result.show(self.options.show, truncate=False)

    def report(self, problem: str) -> None:
        """Record a non-fatal problem that should cause a non-zero exit status."""
        self._reported.append(problem)

    def problems(self) -> list[str]:
        """Return the reported problems, plus a summary if any files failed during this run."""
        if (
            self._commit_at_start is None
            or self._commit_at_start == self.warehouse.last_commit
        ):
            return self._reported
        commit_range = (self._commit_at_start, self.warehouse.last_commit)
        failed_count = (
            self.warehouse.appended(LOAD_HISTORY, *commit_range)
            .filter("status = 'failed'")
            .count()
        )
        return self._reported + (
            [f"Files over their error budget: {failed_count}"] if failed_count else []
        )


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
