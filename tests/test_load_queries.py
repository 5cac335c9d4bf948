"""Test the load and export queries against a reference implementation of the file parsing rules."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest

from loadwright import tickets
from loadwright.plans.exporting import incremental, monthly, tables
from loadwright.plans.loading import (
    deliveries,
    history,
    key_counts,
    loads,
    merges,
    replay,
)
from loadwright.plans.tables import catalog, layout
from loadwright.sources.tables import EXPECTED_FILES, LANDED_FILES
from loadwright.specs import ISO_TIME
from loadwright.streaming import loads as streams
from loadwright.tickets import CALENDAR, EVENTS, LISTINGS, SALES, USERS, VENUES
from tests import by_hand
from tests.support import assert_rows_equal, group_by


def loaded_rows(data, table):
    return [record.row for _, record in data.loaded(table)]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loads.load_sales, SALES),
        (loads.load_listings, LISTINGS),
        (loads.load_users, USERS),
        (loads.load_events, EVENTS),
    ],
)
def test_load_into_an_empty_table(spark, data, query, table):
    assert_rows_equal(query(spark, data.dir), loaded_rows(data, table))


@pytest.mark.parametrize(
    ("query", "table"),
    [(loads.load_append, VENUES), (loads.append_sales_with_restart, SALES)],
)
def test_append_to_an_existing_table(spark, data, query, table):
    assert_rows_equal(
        query(spark, data.dir), data.rows(table) + loaded_rows(data, table)
    )


def test_load_all_tables(spark, data):
    ready_folders = {file.landed.folder for file in data.files_of(EVENTS)}
    expected = [
        (
            (file.id, file.table.name, file.status, len(file.rejects), len(file.loaded))
            if file.landed.folder in ready_folders
            else (file.id, file.table.name, "waiting", None, 0)
        )
        for file in data.files
    ]
    assert_rows_equal(loads.load_all_tables(spark, data.dir), expected)


@pytest.mark.parametrize("query", [loads.load_many, streams.stream_load_on_arrival])
def test_control_totals_after_full_load(spark, data, query):
    expected = []
    for table in tickets.TABLES:
        files, rows = data.files_of(table), loaded_rows(data, table)
        failed_count = sum(f.fails for f in files)
        reject_count = sum(len(f.rejects) for f in files)
        totals = (len(rows), sum(row[0] for row in rows))
        expected.append(
            (table.name, len(files) - failed_count, failed_count, reject_count, *totals)
        )
    assert_rows_equal(query(spark, data.dir), expected)


def test_load_calendar_with_default(spark, data):
    expected = [
        (
            record.row
            if any(len(r.fields) == 8 for r in file.records)
            else (*record.row[:7], False)
        )
        for file, record in data.loaded(CALENDAR)
    ]
    assert_rows_equal(loads.load_calendar_with_default(spark, data.dir), expected)


def test_load_multiline_events(spark, data):
    multiline_layout = replace(tickets.EVENTS_FILE, multiline=True)
    expected = [
        (file.id, number, *record.row)
        for file in data.files_of(EVENTS)
        for number, record in enumerate(
            by_hand.File(file.landed, multiline_layout).loaded, start=1
        )
    ]
    assert_rows_equal(loads.load_multiline_events(spark, data.dir), expected)


def test_load_reject_log(spark, data):
    expected = [
        (
            *(file.id, reject.number, file.table.name, file.landed.landed_at),
            f"{file.landed.folder}/{file.landed.file_name}",
            *(
                reject.line,
                reject.code,
                by_hand.ERROR_REASONS[reject.code],
                reject.colname,
            ),
        )
        for file in data.files
        for reject in file.rejects
    ]
    assert_rows_equal(loads.load_reject_log(spark, data.dir), expected)


def test_load_complete_deliveries(spark, data):
    landed_paths = {(row.folder, row.file_name) for row in data.rows(LANDED_FILES)}
    latest_by_path = {
        (file.landed.folder, file.landed.file_name): file for file in data.files
    }
    expected = []
    expected_paths = {(row.folder, row.file_name) for row in data.rows(EXPECTED_FILES)}
    for folder, paths in group_by(expected_paths, lambda path: path[0]).items():
        files = [latest_by_path[path] for path in paths if path in latest_by_path]
        missing_count = len(set(paths) - landed_paths)
        failed_count = sum(file.fails for file in files)
        status = (
            "incomplete" if missing_count else "failed" if failed_count else "loaded"
        )
        row_count = sum(len(file.loaded) for file in files) if status == "loaded" else 0
        expected.append((folder, missing_count, failed_count, status, row_count))
    assert_rows_equal(deliveries.load_complete_deliveries(spark, data.dir), expected)


def test_replay_rejected_sales(spark, data):
    lenient_layout = replace(
        tickets.SALES_FILE, time_formats=(tickets.MONTH_FIRST_TIME, ISO_TIME)
    )
    already_loaded = {(file.id, record.number) for file, record in data.loaded(SALES)}
    expected = [
        (file.id, record.number, *record.row)
        for file in data.files_of(SALES)
        for record in by_hand.File(file.landed, lenient_layout).loaded
        if (file.id, record.number) not in already_loaded
    ]
    assert_rows_equal(replay.replay_rejected_sales(spark, data.dir), expected)


def test_upsert_users(spark, data):
    changes = {row[0]: row for row in loaded_rows(data, USERS)}
    existing_users = data.greatest(USERS)
    expected = [(*row, "kept") for row in data.rows(USERS) if row.userid not in changes]
    expected += [
        (*row, "updated" if key in existing_users else "inserted")
        for key, row in changes.items()
    ]
    assert_rows_equal(merges.upsert_users(spark, data.dir), expected)


def test_stream_upsert_listings(spark, data):
    latest_by_id = {key: (*row, None) for key, row in data.greatest(LISTINGS).items()}
    latest_by_id |= {
        record.row[0]: (*record.row, file.id) for file, record in data.loaded(LISTINGS)
    }
    assert_rows_equal(
        streams.stream_upsert_listings(spark, data.dir), latest_by_id.values()
    )


def test_insert_new_sales_only(spark, data):
    first_by_id = {
        record.row[0]: (*record.row, file.id)
        for file, record in data.loaded(SALES)[::-1]
    }
    existing_sales = data.greatest(SALES)
    expected = [row for key, row in first_by_id.items() if key not in existing_sales]
    assert_rows_equal(merges.insert_new_sales_only(spark, data.dir), expected)


def test_user_address_history(spark, data):
    snapshots = [(row, None) for row in data.greatest(USERS).values()]
    snapshots += [
        (record.row, file.landed.landed_at) for file, record in data.loaded(USERS)
    ]
    expected = []
    for userid, user_snapshots in group_by(snapshots, lambda pair: pair[0][0]).items():
        changes = []
        for row, landed_at in user_snapshots:
            if not changes or changes[-1][0] != row[4:6]:
                changes.append((row[4:6], landed_at))
        end_times = [landed_at for _, landed_at in changes[1:]] + [None]
        for version, ((address, valid_from), valid_to) in enumerate(
            zip(changes, end_times), start=1
        ):
            expected.append((userid, version, *address, valid_from, valid_to))
    assert_rows_equal(history.user_address_history(spark, data.dir), expected)


def test_refresh_key_counts(spark, data):
    existing_counts = Counter(row.sellerid for row in data.rows(LISTINGS))
    added_counts = Counter(row[1] for row in loaded_rows(data, LISTINGS))
    expected = [
        (
            seller,
            existing_counts[seller],
            added_counts[seller],
            total,
            existing_counts[seller] <= 1 < total,
        )
        for seller, total in (existing_counts + added_counts).items()
    ]
    assert_rows_equal(key_counts.refresh_key_counts(spark, data.dir), expected)


def test_export_sales_incremental(spark, data):
    expected = [(1, *row) for row in data.rows(SALES)] + [
        (2 if file.landed.landed_at < datetime(2008, 7, 1) else 3, *record.row)
        for file, record in data.loaded(SALES)
    ]
    assert_rows_equal(incremental.export_sales_incremental(spark, data.dir), expected)


def test_export_event_changes(spark, data):
    existing_events = data.greatest(EVENTS)
    expected = []
    for key, row in {row[0]: row for row in loaded_rows(data, EVENTS)}.items():
        if key not in existing_events:
            expected.append((*row, "insert", None))
        elif row != existing_events[key]:
            changed_columns = [
                name
                for name, a, b in zip(EVENTS.names, row, existing_events[key])
                if a != b
            ]
            expected.append((*row, "update", ",".join(changed_columns)))
    assert_rows_equal(tables.export_event_changes(spark, data.dir), expected)


def test_export_sales_by_month(spark, data):
    sales_by_month = group_by(
        data.rows(SALES), lambda s: f"{s.saletime:%Y-%m}" if s.saletime else "unknown"
    )
    expected = []
    for month, sales in sales_by_month.items():
        ids = [s.salesid for s in sales]
        amounts = [s.pricepaid for s in sales if s.pricepaid is not None]
        totals = (sum(s.qtysold for s in sales), sum(amounts) if amounts else None)
        expected.append((month, len(sales), min(ids), max(ids), *totals))
    manifest_df = monthly.export_sales_by_month(spark, data.dir)
    assert_rows_equal(manifest_df.filter("files >= 1").drop("files"), expected)


def test_create_and_register_tables(spark, data):
    expected = [
        (
            t.name,
            t.table_id,
            ",".join(t.names),
            t.dist_key,
            t.sort_key,
            len(data.rows(t)),
        )
        for t in tickets.TABLES
    ]
    assert_rows_equal(catalog.create_and_register_tables(spark, data.dir), expected)
    assert len({table.table_id for table in tickets.TABLES}) == 7


def test_bucket_row_counts_match_hash_partitioning(spark, data):
    listings_df = spark.read.parquet(f"{data.dir}/listings.parquet")
    bucket_expr = (
        f"pmod(hash(listid), {spark.sparkContext.defaultParallelism}) AS bucket"
    )
    expected = listings_df.selectExpr(bucket_expr).groupBy("bucket").count()
    assert_rows_equal(
        layout.distribute_by_key(spark, data.dir).select("bucket", "row_count"),
        expected,
    )


def test_sorted_files_have_ordered_key_ranges(spark, data):
    files = sorted(layout.sort_by_key(spark, data.dir).collect())
    assert sum(file.row_count for file in files) == len(data.rows(SALES))
    assert all(a.max_key <= b.min_key for a, b in zip(files, files[1:]))
