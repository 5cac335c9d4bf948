"""Read plain or compressed text files. Large uncompressed files are split across tasks.

A task that starts mid-file cannot know its line numbers. Lines are therefore scanned with a split
offset and row id, materialized by the loader, and then numbered using each split's line count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import (
    filter_by_values,
    collect_distinct_if_small,
    materialize_join_side,
)
from loadwright.operators.validation import Layouts
from loadwright.sources.lines import filter_data_files, read_landed_lines, filter_files
from loadwright.specs import FileLayout
from loadwright.storage.folders import escape_glob
from loadwright.storage.scratch import materialize


@dataclass(frozen=True)
class TextFiles:
    """A source that reads the non-empty files under `paths`.

    A file's id is a hash of `run_name` and its path, size and modification time. Ids are therefore
    stable across runs, but a redelivery to the same path is treated as a new file.

    Attributes:
        known_as: File name used to match every file to a layout, overriding its actual name.
        recursive: Whether to include files in subdirectories.
    """

    spark: SparkSession
    paths: Sequence[str]
    run_name: str = "load"
    known_as: str | None = None
    recursive: bool = False

    def details(self, layouts: Layouts) -> DataFrame:
        """List the data files with the columns of `get_file_metadata`, without reading contents."""
        files_df = self._reader().load(list(self.paths), format="binaryFile")
        return self._identified(
            files_df,
            layouts,
            F.col("path").alias("filename"),
            _parent_uri(F.col("_metadata.file_path")),
            F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
        )

    def folders_with(self, file_name: str) -> DataFrame:
        """Return each `folder` that contains a file named `file_name`, including empty files."""
        reader = self._reader().option("pathGlobFilter", escape_glob(file_name))
        file_uris = reader.load(list(self.paths), format="binaryFile").inputFiles()
        uris_df = self.spark.createDataFrame(list(zip(file_uris)), "uri STRING")
        return uris_df.select(_parent_uri(F.col("uri")))

    def lines(self, selected_df: DataFrame, layouts: Layouts) -> DataFrame:
        """Read numbered lines from the selected files. Multi-line files are read whole."""
        if not any(layout.multiline for layout in layouts):
            return with_line_numbers(
                materialize(self.unnumbered_lines(selected_df, layouts))
            )
        files_df = self._reader().text(list(self.paths), wholetext=True)
        files_df = self._identified(files_df, layouts, F.col("value").alias("content"))
        return read_landed_lines(filter_listed_files(files_df, selected_df), layouts)

    def unnumbered_lines(self, selected_df: DataFrame, layouts: Layouts) -> DataFrame:
        """Read lines from the selected files, with `split` and `row_id` for `with_line_numbers`."""
        lines_df = self._identified(
            self._reader().text(list(self.paths)),
            layouts,
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
        )
        file_ids = collect_distinct_if_small(selected_df.select("file_id"))
        if file_ids is not None:
            return _with_row_ids(filter_by_values(lines_df, "file_id", file_ids)).drop(
                "file_name"
            )
        return filter_files(_with_row_ids(lines_df), selected_df).drop("file_name")

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", self.recursive)

    def _identified(
        self, scan_df: DataFrame, layouts: Layouts, *columns: Column
    ) -> DataFrame:
        file_name = (
            F.col("_metadata.file_name")
            if self.known_as is None
            else F.lit(self.known_as)
        )
        file_id = file_version(F.lit(self.run_name)).alias("file_id")
        return filter_data_files(
            scan_df.select(file_id, file_name.alias("file_name"), *columns), layouts
        )


# A source for re-reading delivered files: a table of landed files, or a file system.
FileSource = DataFrame | TextFiles


def filter_existing_files(
    source: FileSource, files_df: DataFrame, layout: FileLayout
) -> DataFrame:
    """Keep the rows of `files_df` whose `file_id` exists in the source."""
    existing_df = source.details([layout]) if isinstance(source, TextFiles) else source
    return files_df.join(existing_df, "file_id", "semi")


def read_source_lines(
    source: FileSource, selected_df: DataFrame, layout: FileLayout
) -> DataFrame:
    """Read numbered lines from the selected files in a source."""
    if isinstance(source, TextFiles):
        return source.lines(selected_df, [layout])
    return read_landed_lines(filter_files(source, selected_df), [layout])


def file_version(*extra_cols: Column) -> Column:
    """Hash `extra_cols` with the path, size and modification time of each row's source file."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    return F.xxhash64(*extra_cols, *(f"_metadata.{field}" for field in metadata_fields))


def filter_listed_files(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Filter like `filter_files`, but inline small id sets in the plan to prune other files."""
    file_ids = collect_distinct_if_small(selected_df.select("file_id"))
    return (
        filter_files(files_df, selected_df)
        if file_ids is None
        else filter_by_values(files_df, "file_id", file_ids)
    )


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Replace `split` and `row_id` with `line_number`.

    `lines_df` must have one row for every line and be materialized so that its row ids are stable.
    """
    splits_df = lines_df.groupBy("file_id", "split").agg(
        F.count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    # The window operates on one row per file split rather than on individual lines.
    last_line_number = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    )
    offsets_df = splits_df.select(
        "file_id", "split", (last_line_number - F.col("last_row_id")).alias("offset")
    )
    return (
        lines_df.join(materialize_join_side(offsets_df), ["file_id", "split"])
        .withColumn("line_number", F.col("row_id") + F.col("offset"))
        .drop("split", "row_id", "offset")
    )


def _with_row_ids(lines_df: DataFrame) -> DataFrame:
    """Add a `row_id` that is consecutive within each split, provided no shuffle has occurred."""
    return lines_df.withColumn("row_id", F.monotonically_increasing_id())


def _parent_uri(uri: Column) -> Column:
    """Return the normalized parent URI. Spark writes hostless URIs with one or three slashes."""
    return F.regexp_replace(uri, "(?<=:)//(?=/)|/[^/]*$", "").alias("folder")
