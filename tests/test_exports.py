"""Test that exports round-trip unchanged, are atomic, and do not overwrite existing data."""

import shutil
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadwright.operators.loader import load_paths
from loadwright.plans.exporting.incremental import export_appended
from loadwright.plans.exporting.monthly import overwrite_month, export_months
from loadwright.plans.loading.merges import upsert
from loadwright.plans.tables.layout import repack
from loadwright.session import settings
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import FileLayout, TableSpec, columns
from loadwright.storage import exports
from loadwright.tickets import LISTINGS, SALES, USERS
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    make_landed_file_row,
    stop_at_rename,
)


def read_part_files(folder):
    return {path: path.read_bytes() for path in folder.rglob("part-*")}


def make_sale_row(salesid, month):
    return salesid, 1, 1, 1, 1, 1, 2, None, None, month and datetime(2008, month, 1)


@pytest.mark.parametrize("header", [False, True])
@pytest.mark.parametrize("names", [["text"], ["text", "again"]])
def test_special_characters_round_trip(spark, tmp_path, monkeypatch, header, names):
    monkeypatch.setattr(exports, "RECORDS_PER_QUOTED_FILE", 100)
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product('é "|\\\r\n\ufeff', repeat=length)
    ]
    df = spark.createDataFrame([[text] * len(names) for text in [*texts, None]], names)
    exports.export_rows(df, str(tmp_path / "export"), header=header, verify=True)
    assert_rows_equal(
        exports.read_export(spark, str(tmp_path / "export"), df.schema, header=header),
        df,
    )
    header_flags = [
        content.startswith("|".join(names).encode() + b"\n")
        for content in read_part_files(tmp_path).values()
    ]
    assert len(header_flags) > 5 and set(header_flags) == {header}


@pytest.mark.parametrize(
    ("text", "header", "by_line"),
    [
        ('"a|b"', True, True),
        (None, True, True),
        ("name", True, False),
        ("\ufeffa", False, False),
    ],
)
def test_files_are_splittable_only_when_each_line_is_a_record(
    spark, tmp_path, text, header, by_line
):
    df = spark.range(1000, numPartitions=1).select(
        F.lit(text).cast("string").alias("name")
    )
    folder = str(tmp_path / "export")
    exports.export_rows(df, folder, header=header)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        exported_df = exports.read_export(spark, folder, df.schema, header=header)
        assert (exported_df.rdd.getNumPartitions() > 1) == by_line
        assert_rows_equal(exported_df, df)


@pytest.mark.parametrize("first_id", [5, 10])
def test_every_file_has_header_when_first_partition_is_empty(spark, tmp_path, first_id):
    df = spark.range(0, 10, 1, 2).filter(F.col("id") >= first_id)
    exports.export_rows(df, str(tmp_path / "export"), header=True, verify=True)
    assert {content[:3] for content in read_part_files(tmp_path).values()} == {b"id\n"}


@pytest.mark.parametrize("lost", ["part-00001-*", exports.COMPLETION_MARKER])
def test_reading_incomplete_export_raises(spark, tmp_path, lost):
    exports.export_rows(spark.range(0, 10, 1, 2), str(tmp_path / "whole"))
    ignore_filter = shutil.ignore_patterns(lost)
    shutil.copytree(tmp_path / "whole", tmp_path / "part/run=1", ignore=ignore_filter)
    for folder in ("part", "part/run=1"):
        with pytest.raises(exports.IncompleteExportError):
            exports.read_export(spark, str(tmp_path / folder), spark.range(0).schema)


@pytest.mark.parametrize(("table", "header"), [(LISTINGS, False), (USERS, True)])
def test_export_round_trips_through_loader(
    spark, realistic, warehouse, tmp_path, table, header
):
    folder = str(tmp_path / "export")
    exports.export_rows(read_table(spark, realistic.dir, table), folder, header=header)
    load_paths(warehouse, [folder], exports.export_layout(table, header=header))
    assert_rows_equal(warehouse.read(table), realistic.rows(table))


def test_existing_export_is_not_overwritten(spark, tmp_path):
    exports.export_rows(spark.range(3), str(tmp_path / "export"))
    original_files = read_part_files(tmp_path)
    with pytest.raises(FileExistsError):
        exports.export_rows(spark.range(5), str(tmp_path / "export"))
    assert read_part_files(tmp_path) == original_files


def test_failed_export_leaves_no_partial_output(spark, tmp_path):
    failing_df = spark.range(8).selectExpr("IF(id = 7, raise_error('lost'), id) AS id")
    with pytest.raises(PySparkException):
        exports.export_rows(failing_df.coalesce(1), str(tmp_path / "export"))
    assert not list(tmp_path.iterdir())


def test_export_is_not_published_when_verification_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "read_export", lambda *_: spark.range(1, 4))
    with pytest.raises(exports.ExportMismatchError):
        exports.export_rows(spark.range(3), str(tmp_path / "export"), verify=True)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("stop_at", [None, 2])
def test_overwrite_month_replaces_only_its_partition(spark, tmp_path, stop_at):
    folder = tmp_path / "export"
    export_months(
        make_df(
            spark,
            SALES,
            [make_sale_row(1, 1), make_sale_row(2, 2), make_sale_row(3, None)],
        ),
        str(folder),
    )
    january_files = read_part_files(folder / "month=2008-01")
    new_sales_df = make_df(
        spark, SALES, [make_sale_row(7, 1), make_sale_row(8, 2), make_sale_row(9, 2)]
    )
    if stop_at:
        with pytest.raises(SimulatedCrash), stop_at_rename(stop_at):
            overwrite_month(new_sales_df, str(folder), "2008-02")
        assert not (folder / "_manifest").exists()
    manifest_df = overwrite_month(new_sales_df, str(folder), "2008-02")
    assert_rows_equal(
        manifest_df.select("month", "row_count", "max_salesid"),
        [("2008-01", 1, 1), ("2008-02", 2, 9), ("unknown", 1, 3)],
    )
    assert read_part_files(folder / "month=2008-01") == january_files


def test_month_without_sales_has_no_partition(spark, tmp_path):
    folder = str(tmp_path / "export")
    empty_df = make_df(spark, SALES, [])
    assert export_months(empty_df, folder).isEmpty()
    assert (
        overwrite_month(
            make_df(spark, SALES, [make_sale_row(1, 1)]), folder, "2008-01"
        ).count()
        == 1
    )
    assert overwrite_month(empty_df, folder, "2008-01").isEmpty()
    assert not list(tmp_path.glob("export/month=*"))


def test_incremental_export_writes_rows_exactly_once_after_crash(
    spark, warehouse, tmp_path
):
    table = TableSpec("numbers", columns(id="BIGINT"))
    warehouse.commit(append={table: spark.range(2)})
    assert export_appended(warehouse, table, str(tmp_path)) == 1
    warehouse.commit(append={table: spark.range(1)})
    with pytest.raises(SimulatedCrash), stop_at_rename(1):
        export_appended(warehouse, table, str(tmp_path))
    warehouse.commit(append={table: spark.range(5, 6)})
    assert export_appended(warehouse, table, str(tmp_path)) == 2
    assert export_appended(warehouse, table, str(tmp_path)) is None
    runs_df = exports.read_export(spark, str(tmp_path), spark.range(0).schema)
    assert_rows_equal(runs_df.select("run", "id"), [(1, 0), (1, 1), (2, 0), (2, 5)])


def test_incremental_export_includes_upserts_and_ignores_compaction(
    spark, warehouse, tmp_path
):
    table = TableSpec("names", columns(id="BIGINT", name="STRING"), "id")
    layout = FileLayout("names.txt", table)
    warehouse.commit(append={table: make_df(spark, table, [(1, "a"), (2, "b")])})
    export_appended(warehouse, table, str(tmp_path))
    repack(warehouse, table)
    warehouse.commit(append={table: make_df(spark, table, [(3, "c")])})
    upsert(
        warehouse,
        make_df(spark, LANDED_FILES, [make_landed_file_row(1, layout, "2|x", "4|d")]),
        layout,
    )
    export_appended(warehouse, table, str(tmp_path))
    second_run_df = exports.read_export(
        spark, str(tmp_path / "run=2"), warehouse.read(table).schema
    )
    assert_rows_equal(
        second_run_df.select("id", "name"), [(2, "x"), (3, "c"), (4, "d")]
    )
