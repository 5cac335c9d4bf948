"""Helpers for building inputs and comparing results."""

import io
import math
import os
import warnings
import zipfile
from collections import Counter, defaultdict, namedtuple
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import cache, cached_property
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loadwright.sources import tables as inputs
from loadwright.storage.folders import Folder
from loadwright.tickets import LAYOUTS, TABLES
from tests import by_hand

ALL_TABLES = (
    *TABLES,
    inputs.ZIP_ARCHIVES,
    inputs.LANDED_FILES,
    inputs.EXPECTED_FILES,
    inputs.LOAD_ERRORS,
    inputs.TABLE_REGISTRY,
)
NEW_YEAR = datetime(2008, 1, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "SMALLINT": pa.int16(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(8,2)": pa.decimal128(8, 2),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
}


class Dataset:
    """A test data directory, readable as Python rows or through DuckDB."""

    def __init__(self, folder):
        self.dir = str(folder)
        self.duckdb = duckdb.connect()
        for table in ALL_TABLES:
            self.duckdb.read_parquet(inputs.table_path(self.dir, table)).create_view(
                table.name
            )

    @cache
    def rows(self, table):
        row_type = namedtuple(table.name, table.names)
        return [
            row_type(*values) for values in self.duckdb.table(table.name).fetchall()
        ]

    @cached_property
    def files(self):
        """Landed data files in arrival order, each read with its layout by the reference parser."""
        layouts = {layout.file_name: layout for layout in LAYOUTS}
        landed_files = sorted(
            self.rows(inputs.LANDED_FILES), key=lambda f: (f.landed_at, f.file_id)
        )
        return [
            by_hand.File(f, layouts[f.file_name])
            for f in landed_files
            if f.file_name in layouts
        ]

    def files_of(self, table):
        return [file for file in self.files if file.table == table]

    def loaded(self, table):
        """Return (file, record) for each row expected to load into the table, in arrival order."""
        return [
            (file, record) for file in self.files_of(table) for record in file.loaded
        ]

    def greatest(self, table):
        """Map each id to its maximum row, comparing columns in order with nulls first."""
        return {row[0]: row for row in sorted(self.rows(table), key=nulls_first)}


def get_data_dir(scale_factor):
    """Return the data directory for a scale factor, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def make_arrow_table(table, rows):
    schema = pa.schema(
        (column.name, _ARROW_TYPES[column.frame_type]) for column in table.columns
    )
    return pa.Table.from_pylist([dict(zip(table.names, row)) for row in rows], schema)


def make_df(spark, table, rows):
    """Create a DataFrame with the table's schema, padding short rows with nulls."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_table(path, table, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path, row_group_size=64)


def make_landed_file_row(file_id, layout, *records, folder="inbox/a", sender="a"):
    """Build a row for a file with a header and `records`, landed `file_id` hours after NEW_YEAR."""
    content = "\n".join([layout.delimiter.join(layout.table.names), *records]) + "\n"
    return (
        file_id,
        sender,
        folder,
        layout.file_name,
        NEW_YEAR + timedelta(hours=file_id),
        content,
    )


def zip_bytes(*members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stop_at_rename(allowed):
    """Allow `allowed` renames, then crash on the next. Renames are the only commit points."""
    original_move_to = Folder.move_to
    remaining = iter(range(allowed))

    def rename_or_crash(folder, target):
        if next(remaining, None) is None:
            raise SimulatedCrash
        original_move_to(folder, target)

    with mock.patch.object(Folder, "move_to", rename_or_crash):
        yield


def get_final_plan(df):
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Run a simple filter query and return the number of rows read by its single scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def assert_rows_equal(actual, expected):
    """Assert that rows and duplicate counts match in any order, with a small float tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    if len(actual) != len(expected) or not all(
        map(_rows_approx_equal, actual, expected)
    ):
        unexpected = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        raise AssertionError(
            f"{len(actual)} rows for {len(expected)} expected\n"
            f"surplus: {unexpected.most_common(4)}\nlacking: {missing.most_common(4)}"
        )


def _sorted_rows(rows):
    rows = rows.collect() if hasattr(rows, "collect") else rows
    normalized = [
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def _sort_key(value):
    return (
        value is not None,
        [_sort_key(v) for v in value] if isinstance(value, tuple) else value,
    )


def _rows_approx_equal(left, right):
    return len(left) == len(right) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right)
    )
