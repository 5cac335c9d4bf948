"""Streaming results are unchanged when rows arrive out of order and micro-batches are replayed."""

import random
from datetime import timedelta
from hashlib import sha256
from pathlib import Path
from urllib.parse import quote_plus

import pytest

from loadwright.expected import load_expected_sql
from loadwright.operators.joins import balanced_join
from loadwright.operators.loader import ERROR_LOG
from loadwright.plans.loading.current import CurrentTable
from loadwright.sources.tables import (
    EXPECTED_FILES,
    LANDED_FILES,
    LOAD_ERRORS,
    TABLE_REGISTRY,
    ZIP_ARCHIVES,
    read_table,
)
from loadwright.storage.exports import read_export
from loadwright.streaming import intake, loads, monitors, sales
from loadwright.streaming.runner import read_table_stream
from loadwright.tickets import LISTINGS, LISTINGS_FILE, SALES, SALES_FILE
from tests.support import NEW_YEAR, assert_rows_equal, count_scanned_rows, write_table
from tests.test_archive_queries import staged_files

WAVES = 4


@pytest.fixture
def in_waves(spark, data, warehouse, tmp_path):
    """Run a job after each input batch, deleting the checkpoint commit to simulate a crash."""

    def run(job, *tables):
        for batch_id in range(WAVES):
            for table in tables:
                rows = random.Random(1).sample(data.rows(table), len(data.rows(table)))
                path = tmp_path / f"inbox/{table.name}.parquet/{batch_id}.parquet"
                write_table(path, table, rows[batch_id::WAVES])
            job(
                *(
                    read_table_stream(spark, str(tmp_path / "inbox"), table)
                    for table in tables
                )
            )
            roots = (tmp_path, Path(warehouse.root.path.removeprefix("file:")))
            (commit_file,) = [
                path for root in roots for path in root.rglob(f"commits/{batch_id}")
            ]
            commit_file.unlink()
            commit_file.with_name(f".{batch_id}.crc").unlink()

    return run


def stated(data, query_name):
    return data.duckdb.sql(load_expected_sql()[query_name]).fetchall()


def test_loads(data, warehouse, in_waves):
    in_waves(
        lambda landed_df: loads.load_arrivals(warehouse, landed_df, [SALES_FILE]),
        LANDED_FILES,
    )
    assert_rows_equal(
        warehouse.read(SALES), [record.row for _, record in data.loaded(SALES)]
    )
    assert warehouse.read(ERROR_LOG).count() == sum(
        len(f.rejects) for f in data.files_of(SALES)
    )


def test_merges(data, warehouse, in_waves):
    current_table = CurrentTable(warehouse, LISTINGS_FILE)
    in_waves(
        lambda landed_df: loads.merge_arrivals(current_table, landed_df), LANDED_FILES
    )
    latest_by_id = {record.row[0]: record.row for _, record in data.loaded(LISTINGS)}
    assert_rows_equal(
        current_table.read().select(*LISTINGS.names), latest_by_id.values()
    )


def test_staging(data, warehouse, in_waves, tmp_path):
    staging_dir = tmp_path / "stage"
    in_waves(
        lambda archives_df: intake.stage_arrivals(
            warehouse, archives_df, str(staging_dir)
        ),
        ZIP_ARCHIVES,
    )
    latest_digests = {
        (archive.sender, name): digest
        for archive, name, _, digest in staged_files(data)
    }
    current_files_df = intake.read_current_files(warehouse).select(
        "sender", "member", "sha256"
    )
    assert_rows_equal(
        current_files_df, [(*key, digest) for key, digest in latest_digests.items()]
    )
    staged_digests = {
        path: sha256(path.read_bytes()).hexdigest()
        for path in staging_dir.rglob("*")
        if path.is_file()
    }
    assert staged_digests == {
        staging_dir / f"sender={quote_plus(sender)}" / name: digest
        for (sender, name), digest in latest_digests.items()
    }


def test_ready_deliveries(spark, data, warehouse, in_waves):
    expected_files_df = read_table(spark, data.dir, EXPECTED_FILES)
    in_waves(
        lambda landed_df: intake.watch_deliveries(
            warehouse, landed_df, expected_files_df
        ),
        LANDED_FILES,
    )
    assert_rows_equal(
        warehouse.sql("TABLE ready_deliveries"), stated(data, "stream_delivery_ready")
    )
    assert not warehouse.replacements(intake.READY_SIGNALS)


def test_duplicate_profile(data, warehouse, in_waves):
    profiles = []
    in_waves(
        lambda listings_df: profiles.append(
            monitors.watch_duplicates(warehouse, listings_df, "listid", "p").first()
        ),
        LISTINGS,
    )
    assert profiles[0].total_row_count == len(data.rows(LISTINGS)[::WAVES])
    assert_rows_equal(profiles[-1:], stated(data, "stream_duplicate_key_profile"))


def test_error_windows(spark, data, warehouse, in_waves):
    registry_df = read_table(spark, data.dir, TABLE_REGISTRY)
    in_waves(
        lambda errors_df: monitors.watch_errors(warehouse, errors_df, registry_df),
        LOAD_ERRORS,
    )
    assert_rows_equal(
        warehouse.sql("TABLE error_windows"), stated(data, "stream_error_windows")
    )
    assert not warehouse.replacements(monitors.WINDOW_LOADS)


def test_distinct_export(spark, data, in_waves, tmp_path):
    export_dir = tmp_path / "export"
    file_snapshots = []

    def export(sales_df):
        sales.export_distinct(sales_df, str(export_dir))
        file_snapshots.append(
            {
                (path, path.stat().st_mtime_ns)
                for path in export_dir.glob("batch=*/part-*")
            }
        )

    in_waves(export, SALES)
    assert file_snapshots[0] < file_snapshots[1]
    exported_df = read_export(
        spark, str(export_dir), read_table(spark, data.dir, SALES).schema
    )
    assert_rows_equal(exported_df.drop("batch"), set(data.rows(SALES)))


def test_quick_sales(data, warehouse, in_waves):
    in_waves(
        lambda *streams: sales.match_quick_sales(warehouse, *streams), LISTINGS, SALES
    )
    assert_rows_equal(
        warehouse.read(sales.QUICK_SALES), stated(data, "stream_quick_sales")
    )


def write_listings_and_sales(folder, listing_values, sale_values):
    """Write listings from (listid, sellerid, listtime) and sales from (salesid, listid, saletime)."""
    listing_rows = [
        (listid, seller, 1, 1, 1, None, None, time)
        for listid, seller, time in listing_values
    ]
    write_table(folder / "listings.parquet", LISTINGS, listing_rows)
    sale_rows = [
        (salesid, listid, 1, 1, 1, 1, 1, None, None, time)
        for salesid, listid, time in sale_values
    ]
    write_table(folder / "ticket_sales.parquet", SALES, sale_rows)


def test_quick_sales_scans_each_join_side_independently(spark, monkeypatch, tmp_path):
    scanned_row_counts = []

    def spy_join(left_df, right_df, *keys):
        scanned_row_counts.append(
            (count_scanned_rows(left_df), count_scanned_rows(right_df))
        )
        return balanced_join(left_df, right_df, *keys)

    monkeypatch.setattr(sales, "balanced_join", spy_join)
    write_listings_and_sales(
        tmp_path, *([(n, n, NEW_YEAR) for n in range(count)] for count in (30, 20))
    )
    assert sales.stream_quick_sales(spark, str(tmp_path)).count() == 20
    assert scanned_row_counts == [(30, 20)]


def test_quick_sales_with_nulls_and_duplicates(spark, tmp_path):
    listed_at = NEW_YEAR - timedelta(minutes=30)
    sold_at = NEW_YEAR + timedelta(minutes=30)
    write_listings_and_sales(
        tmp_path,
        [
            (1, None, listed_at),
            (2, 7, listed_at),
            (2, 7, listed_at),
            (3, 7, None),
            (None, 7, listed_at),
        ],
        [
            (None, 1, sold_at),
            (5, 2, sold_at),
            (5, 2, sold_at),
            (6, 2, None),
            (8, 3, sold_at),
            (9, None, sold_at),
        ],
    )
    expected = [
        (1, None, None, None, listed_at, sold_at),
        *[(2, 5, 7, None, listed_at, sold_at)] * 4,
    ]
    assert_rows_equal(sales.stream_quick_sales(spark, str(tmp_path)), expected)


def test_quick_sales_with_empty_sales_table(spark, tmp_path):
    write_listings_and_sales(tmp_path, [(1, 7, NEW_YEAR)], [])
    assert sales.stream_quick_sales(spark, str(tmp_path)).isEmpty()
