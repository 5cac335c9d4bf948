"""Tests for warehouse table creation, storage layout and atomic commits."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from loadwright.operators.loader import load_landed
from loadwright.plans.errorlog.causes import publish_error_view
from loadwright.plans.tables.catalog import import_tables
from loadwright.plans.tables.layout import repack
from loadwright.plans.trial import reopen_warehouse
from loadwright.session import settings
from loadwright.sources.tables import LANDED_FILES
from loadwright.specs import TableSpec, columns
from loadwright.storage.results import ResultStore, UnknownStatementError
from loadwright.storage.scratch import materialize, scratch_scope
from loadwright.storage.warehouse import TableMismatchError, Warehouse
from loadwright.tickets import CALENDAR, VENUES, VENUES_FILE
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    make_landed_file_row,
)

NUMBERS = TableSpec(
    "numbers", columns(id="BIGINT", day="BIGINT"), dist_key="id", sort_key="day"
)
NOTES = TableSpec("notes", columns(id="BIGINT"))


def numbers(spark, *range_args):
    return spark.range(*range_args).selectExpr("id", "id * 7 % 10 AS day")


def test_create_registers_table_spec_in_catalog(warehouse):
    warehouse.create(CALENDAR)
    types, properties = warehouse.describe(CALENDAR.name)
    assert (types["day"], types["week"]) == ("char(3)", "smallint")
    assert properties["Bucket Columns"] == properties["Sort Columns"] == "[`dateid`]"
    ddl_df = warehouse.spark.sql(
        f"SHOW CREATE TABLE {warehouse.qualified(CALENDAR.name)}"
    )
    assert "holiday BOOLEAN DEFAULT false" in ddl_df.first()[0]


def test_create_raises_on_schema_mismatch(warehouse):
    warehouse.create(NUMBERS)
    with pytest.raises(TableMismatchError, match="numbers"):
        reopen_warehouse(warehouse).create(
            replace(NUMBERS, columns=columns(id="INT", day="BIGINT"))
        )


def test_attached_table_is_read_only(spark, warehouse, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "notes"))
    warehouse.attach(NOTES, str(tmp_path / "notes"))
    with pytest.raises(TableMismatchError):
        warehouse.commit(replace={NOTES: spark.range(1)})
    assert warehouse.read(NOTES).count() == 3


def test_commit_writes_one_sorted_file_per_bucket(spark, warehouse):
    warehouse.commit(append={NUMBERS: numbers(spark, 200)})
    files = [
        Path(uri.removeprefix("file://"))
        for uri in warehouse.read(NUMBERS).inputFiles()
    ]
    assert len(files) == warehouse.buckets(NUMBERS)
    for file in files:
        days = pq.read_table(file)["day"].to_pylist()
        assert days == sorted(days)


def test_failed_commit_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.commit(append={NUMBERS: numbers(spark, 3)})
    failing_df = spark.range(3).select(
        F.expr("IF(id = 2, raise_error('lost'), id) AS id")
    )
    with pytest.raises(PySparkException):
        warehouse.commit(
            replace={NUMBERS: numbers(spark, 9)},
            append={NOTES: failing_df},
            labels=["once"],
        )
    warehouse = reopen_warehouse(warehouse)
    assert (warehouse.read(NUMBERS).count(), warehouse.read(NOTES).count()) == (3, 0)
    assert not warehouse.has_committed("once")


def test_conflicting_commit_from_stale_writer_is_rejected(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.commit(append={NOTES: spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_writer.commit(append={NOTES: spark.range(5)})
    assert reopen_warehouse(warehouse).read(NOTES).count() == 1


def test_warehouse_state_is_restored_in_new_catalog(spark, tmp_path):
    first = Warehouse(spark, "first_catalog", str(tmp_path / "with space"), buckets=3)
    first.commit(append={NUMBERS: numbers(spark, 5)})
    first.commit(
        replace={NUMBERS: first.read(NUMBERS).filter("id > 2")}, labels=["trimmed"]
    )
    first.commit(append={NUMBERS: numbers(spark, 5, 7)})
    second = Warehouse(spark, "second_catalog", str(tmp_path / "with space"))
    assert (
        second.buckets(NUMBERS),
        second.last_commit,
        second.replaced_at(NUMBERS),
    ) == (3, 3, 2)
    assert second.has_committed("trimmed")
    assert_rows_equal(second.read(NUMBERS), numbers(spark, 3, 7))
    assert_rows_equal(second.appended(NUMBERS, after=0, through=2), numbers(spark, 5))
    reopen_warehouse(second).commit(append={NUMBERS: numbers(spark, 7, 8)})
    third = Warehouse(spark, "third_catalog", str(tmp_path / "with space"), buckets=4)
    third.commit(append={NUMBERS: numbers(spark, 8, 9)})
    assert third.buckets(NUMBERS) == 3


def test_repack_scales_bucket_count_and_keeps_tables_co_bucketed(
    spark, warehouse, monkeypatch
):
    other_table = replace(NUMBERS, name="others")
    other_warehouse = Warehouse(
        spark, f"{warehouse.database}_again", warehouse.root.path
    )
    other_warehouse.create(NUMBERS)
    monkeypatch.setattr("loadwright.storage.warehouse.BUCKET_BYTES", 1500)
    warehouse.commit(append={NUMBERS: numbers(spark, 1000)})
    warehouse.commit(
        append={other_table: numbers(spark, 10), NUMBERS: numbers(spark, 1000, 3000)}
    )
    assert warehouse.buckets(NUMBERS) == warehouse.buckets(other_table) == 8

    repack(warehouse, NUMBERS)
    assert warehouse.buckets(NUMBERS) == warehouse.buckets(other_table) > 8
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = warehouse.read(NUMBERS).join(warehouse.read(other_table), "id")
        assert "Exchange" not in get_final_plan(joined_df) and joined_df.count() == 10
    assert (
        reopen_warehouse(other_warehouse)
        .read(NUMBERS)
        .filter("id IN (5, 6, 7, 2999)")
        .count()
        == 4
    )


def test_import_rejects_only_strings_exceeding_column_length(spark, warehouse):
    rows = [(1, "a", "b", "O"), (2, "a", "b", "😀😀   "), (3, "a", "b", "OHIO"), (4,)]
    import_tables(warehouse, {VENUES: make_df(spark, VENUES, rows)})
    stored_df = warehouse.read(VENUES).select("venueid", "venuestate")
    assert_rows_equal(stored_df, [(1, "O "), (2, "😀😀"), (4, None)])


def test_error_view_shows_errors_logged_after_its_creation(spark, warehouse):
    files = [
        make_landed_file_row(1, VENUES_FILE, "x"),
        make_landed_file_row(2, VENUES_FILE, "1", "|"),
    ]
    load_landed(warehouse, make_df(spark, LANDED_FILES, files[:1]), [VENUES_FILE])
    assert (
        publish_error_view(warehouse).count()
        == publish_error_view(warehouse).count()
        == 1
    )
    load_landed(warehouse, make_df(spark, LANDED_FILES, files), [VENUES_FILE])
    view_df = spark.table(warehouse.qualified("loadview"))
    assert_rows_equal(
        view_df.select("table_name", "query", "line_number", "reason"),
        [
            ("venues", 1, 2, "invalid value"),
            ("venues", 2, 3, "null in required column"),
        ],
    )


def test_stored_result_preserves_order_across_files_after_source_is_dropped(
    spark, tmp_path
):
    spark.range(250).createOrReplaceTempView("short_lived")
    multi_file_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "17",
    }
    with settings(spark, multi_file_conf):
        statement_id = ResultStore(spark, str(tmp_path)).execute(
            "FROM short_lived ORDER BY id DESC"
        )
    spark.catalog.dropTempView("short_lived")
    store = ResultStore(spark, str(tmp_path))
    expected = [(249 - n, n + 1, n // 100 + 1) for n in range(250)]
    assert_rows_equal(store.fetch_pages(statement_id, page_rows=100), expected)
    assert_rows_equal(
        store.fetch_pages(statement_id, page=2, page_rows=100), expected[100:200]
    )
    assert store.fetch_pages(statement_id, page=4, page_rows=100).isEmpty()


@pytest.mark.parametrize("statement_id", ["0" * 32, "..", ""])
def test_fetch_raises_on_unknown_statement_id(spark, tmp_path, statement_id):
    with pytest.raises(UnknownStatementError):
        ResultStore(spark, str(tmp_path)).fetch(statement_id)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped_file.exists()
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
