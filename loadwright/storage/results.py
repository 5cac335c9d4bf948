"""Persist SQL query results by statement id for later retrieval."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.running import RunningSum, with_running_aggregates
from loadwright.session import run_statement
from loadwright.storage.folders import Folder

PAGE_ROWS = 1000

_STATEMENT_ID = re.compile("[0-9a-f]{32}")

# Captures the task and sequence numbers from names such as part-00012-<uuid>-c003.snappy.parquet.
_PART_FILE_PATTERN = r"^part-(\d+)-.*[-.]c(\d+)\."
_INDEX_SCHEMA = "_file STRING, _rows_before BIGINT, _rows_through BIGINT"


class UnknownStatementError(LookupError):
    """Raised when no completed result exists for a statement id."""


class ResultStore:
    """A Parquet-backed store of statement results, written and read directly by the executors."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def execute(self, statement: str, database: str | None = None) -> str:
        """Run a query, store its full result in query order, and return a new statement id.

        Unqualified table names resolve against `database`, or the session's current one by default.
        """
        result_df = run_statement(self.spark, statement, database)
        statement_id = uuid.uuid4().hex
        with (self.root / statement_id).published() as staging_dir:
            result_df.write.parquet(f"{staging_dir.path}/rows")
        return statement_id

    def fetch(self, statement_id: str) -> DataFrame:
        """Return the stored result, which is unaffected by later changes to the source tables."""
        return self.spark.read.parquet(f"{self._folder(statement_id).path}/rows")

    def fetch_pages(
        self, statement_id: str, page: int | None = None, page_rows: int = PAGE_ROWS
    ) -> DataFrame:
        """Return the stored result, or a single `page`, with 1-based `position` and `page` columns.

        A sorted result is written as sorted files in task order, so a row's position is its index
        within its file plus the row count of all preceding files. Fetching a single page reads only
        the files that contain it.
        """
        if page_rows < 1 or (page is not None and page < 1):
            raise ValueError("pages are numbered from 1 and hold at least one row")
        result_df, index_df = self.fetch(statement_id), self._file_index(statement_id)
        if page is not None:
            index_df = index_df.filter(F.col("_rows_before") < page * page_rows)
            index_df = index_df.filter(F.col("_rows_through") > (page - 1) * page_rows)
            file_names = [name for (name,) in index_df.select("_file").take(page_rows)]
            result_df = result_df.filter(F.col("_metadata.file_name").isin(file_names))
        with_metadata_df = result_df.selectExpr(
            "*", "_metadata.file_name AS _file", "_metadata.row_index AS _row"
        )
        paged_df = with_metadata_df.join(index_df, "_file").select(
            *result_df.columns,
            F.expr("_rows_before + _row + 1 AS position"),
            F.expr(f"(_rows_before + _row) DIV {page_rows:d} + 1 AS page"),
        )
        return paged_df if page is None else paged_df.filter(F.col("page") == page)

    def _folder(self, statement_id: str) -> Folder:
        if (
            not _STATEMENT_ID.fullmatch(statement_id)
            or not (self.root / statement_id).exists()
        ):
            raise UnknownStatementError(statement_id)
        return self.root / statement_id

    def _file_index(self, statement_id: str) -> DataFrame:
        """Return each file's row range. The index is built and saved on the first paged fetch."""
        index_dir = self._folder(statement_id) / "index"
        if not index_dir.exists():
            by_file = self.fetch(statement_id).groupBy(
                F.col("_metadata.file_name").alias("_file")
            )
            by_file = by_file.count().select(
                "*",
                F.regexp_extract("_file", _PART_FILE_PATTERN, 1)
                .cast("long")
                .alias("task"),
                F.regexp_extract("_file", _PART_FILE_PATTERN, 2)
                .cast("long")
                .alias("sequence"),
            )
            ranges_df = with_running_aggregates(
                by_file,
                [],
                ["task", "sequence"],
                _rows_through=RunningSum(F.col("count")),
            )
            ranges_df = ranges_df.withColumn(
                "_rows_before", F.expr("_rows_through - count")
            )
            try:
                with index_dir.published() as staging_dir:
                    ranges_df.write.parquet(staging_dir.path)
            except FileExistsError:
                pass  # A concurrent reader already published the same index.
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(index_dir.path)
