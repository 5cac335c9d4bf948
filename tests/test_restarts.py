"""Jobs reach the same state after crashes, reruns and out-of-order file arrivals."""

from dataclasses import replace
from datetime import datetime
from itertools import count

import pytest

from loadwright.operators import joins
from loadwright.operators.loader import (
    ERROR_LOG,
    LOAD_HISTORY,
    file_status,
    load_landed,
    quarantine,
)
from loadwright.plans.loading import key_counts, merges
from loadwright.plans.loading.deliveries import load_deliveries
from loadwright.plans.loading.loads import load_ready_folders, log_rejects
from loadwright.plans.loading.replay import replay
from loadwright.plans.tables.layout import compact, removed_rows_table_spec
from loadwright.plans.trial import reopen_warehouse
from loadwright.sources.tables import EXPECTED_FILES, LANDED_FILES
from loadwright.specs import ISO_TIME, FileLayout, TableSpec, columns, required
from loadwright.tickets import CATEGORIES, CATEGORIES_FILE, MONTH_FIRST_TIME
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    make_landed_file_row,
    stop_at_rename,
)

ITEMS = TableSpec(
    "items",
    required(id="BIGINT") + columns(name="VARCHAR(9)", time="TIMESTAMP_NTZ"),
    "id",
    "id",
)
ITEMS_FILE = FileLayout("items.txt", ITEMS, fill_missing=True, max_errors=2)


def landed(spark, *files):
    return make_df(spark, LANDED_FILES, files)


def read_sorted_rows(warehouse, table, *column_names):
    return sorted(
        tuple(row) for row in warehouse.read(table).select(*column_names).collect()
    )


def test_load_is_exactly_once_after_crash_at_any_rename(spark, warehouse):
    files = []
    for rename_count in count():
        files += [
            make_landed_file_row(
                2 * rename_count, ITEMS_FILE, str(rename_count), "bad"
            ),
            make_landed_file_row(
                2 * rename_count + 1, ITEMS_FILE, "99", "bad", "worse"
            ),
        ]
        try:
            with stop_at_rename(rename_count):
                load_landed(warehouse, landed(spark, *files), [ITEMS_FILE])
            break
        except SimulatedCrash:
            warehouse = reopen_warehouse(warehouse)
    assert rename_count > 3
    assert load_landed(warehouse, landed(spark, *files), [ITEMS_FILE]).file_count == 0
    assert read_sorted_rows(warehouse, ITEMS, "id") == [
        (n,) for n in range(rename_count + 1)
    ]
    assert warehouse.read(LOAD_HISTORY).count() == len(files)
    assert warehouse.read(ERROR_LOG).count() == 3 * (rename_count + 1)


def test_files_load_only_after_signal_file_arrives(spark, warehouse):
    items_file = make_landed_file_row(1, ITEMS_FILE, "1")
    signal_file = make_landed_file_row(2, CATEGORIES_FILE, "bad")
    load_args = ([ITEMS_FILE, CATEGORIES_FILE], CATEGORIES_FILE.file_name)
    assert_rows_equal(
        load_ready_folders(warehouse, landed(spark, items_file), *load_args),
        [(1, "items", "waiting", None, 0)],
    )
    assert_rows_equal(
        load_ready_folders(
            warehouse, landed(spark, items_file, signal_file), *load_args
        ),
        [(1, "items", "loaded", 0, 1), (2, "categories", "failed", 1, 0)],
    )
    assert (warehouse.read(ITEMS).count(), warehouse.read(CATEGORIES).count()) == (1, 0)


def test_delivery_loads_once_when_its_last_file_is_repaired(spark, warehouse):
    layouts = [ITEMS_FILE, CATEGORIES_FILE]
    expected_files_df = make_df(
        spark, EXPECTED_FILES, [("inbox/a", layout.file_name) for layout in layouts]
    )
    files = [
        make_landed_file_row(1, ITEMS_FILE, "1", "bad"),
        make_landed_file_row(2, CATEGORIES_FILE, "bad"),
        make_landed_file_row(3, CATEGORIES_FILE, "3"),
        make_landed_file_row(4, CATEGORIES_FILE, "4"),
    ]
    for file_count, status in enumerate(
        ["incomplete", "failed", "loaded", "loaded"], start=1
    ):
        report_df = load_deliveries(
            warehouse, expected_files_df, landed(spark, *files[:file_count]), layouts
        )
        assert [row.status for row in report_df.collect()] == [status]
        assert warehouse.read(ITEMS).count() == (status == "loaded")
    assert read_sorted_rows(warehouse, CATEGORIES, "catid") == [(3,)]
    assert_rows_equal(
        quarantine(warehouse).select("query", "raw_line"), [(1, "bad"), (2, "bad")]
    )


def test_replay_is_idempotent_and_keeps_invalid_records_quarantined(spark, warehouse):
    landed_df = landed(
        spark,
        make_landed_file_row(1, ITEMS_FILE, "1", "2||1/1/2008 0:00:00"),
        make_landed_file_row(2, ITEMS_FILE, "3", "4||1/1/2008 0:00:00", "bad"),
        make_landed_file_row(3, ITEMS_FILE, "5", "worse", "worst"),
    )
    load_landed(warehouse, landed_df, [ITEMS_FILE])
    lenient_layout = replace(ITEMS_FILE, time_formats=(ISO_TIME, MONTH_FIRST_TIME))
    assert_rows_equal(
        replay(warehouse, landed_df, lenient_layout).select("id"), [(2,), (3,), (4,)]
    )
    error_count = warehouse.read(ERROR_LOG).count()
    assert replay(warehouse, landed_df, lenient_layout).isEmpty()
    assert warehouse.read(ERROR_LOG).count() == error_count
    assert read_sorted_rows(warehouse, ITEMS, "id") == [(1,), (2,), (3,), (4,)]
    assert_rows_equal(
        quarantine(warehouse).select("raw_line"), [("bad",), ("worse",), ("worst",)]
    )
    assert_rows_equal(
        file_status(warehouse).select("file_id", "status", "rejects", "loaded_rows"),
        [(1, "loaded", 0, 2), (2, "loaded", 1, 2), (3, "failed", 2, 0)],
    )


def test_log_rejects_rerun_keeps_existing_entries_without_duplicates(spark, warehouse):
    files = [
        make_landed_file_row(1, ITEMS_FILE, "bad"),
        make_landed_file_row(2, ITEMS_FILE, "worse"),
    ]
    log_rejects(warehouse, landed(spark, files[0]), [ITEMS_FILE])
    error_log_df = log_rejects(warehouse, landed(spark, *files), [ITEMS_FILE])
    assert_rows_equal(error_log_df.select("raw_line"), [("bad",), ("worse",)])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_upsert_is_atomic_and_ignores_stale_updates(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    existing_rows = [(1, "a"), (1, "b"), (2, "c"), (2, "c")]
    warehouse.commit(append={ITEMS: make_df(spark, ITEMS, existing_rows)})
    newer_file = make_landed_file_row(9, ITEMS_FILE, "1|x", "1|new")
    older_file = make_landed_file_row(1, ITEMS_FILE, "1|stale", "3")
    with pytest.raises(SimulatedCrash), stop_at_rename(1):
        merges.upsert(warehouse, landed(spark, newer_file), ITEMS_FILE)
    assert read_sorted_rows(warehouse, ITEMS, "id", "name") == existing_rows
    warehouse = reopen_warehouse(warehouse)
    merges.upsert(warehouse, landed(spark, newer_file, older_file), ITEMS_FILE)
    assert read_sorted_rows(warehouse, ITEMS, "id", "name") == [
        (1, "new"),
        (2, "c"),
        (2, "c"),
        (3, None),
    ]


def test_resent_file_inserts_nothing(spark, warehouse):
    files = [make_landed_file_row(n, ITEMS_FILE, "1|first", "1|second") for n in (1, 2)]
    assert (
        merges.insert_new(warehouse, landed(spark, files[0]), ITEMS_FILE).count() == 1
    )
    assert merges.insert_new(warehouse, landed(spark, *files), ITEMS_FILE).isEmpty()
    assert read_sorted_rows(warehouse, ITEMS, "id", "name") == [(1, "first")]


def test_incremental_counts_match_full_recompute(spark, warehouse):
    warehouse.commit(append={ITEMS: make_df(spark, ITEMS, [(1,), (2,)])})
    key_counts.initialize_counts(warehouse, ITEMS, "id", warehouse.read(ITEMS))
    for ids in ([2, 3], [3, 4]):
        warehouse.commit(append={ITEMS: make_df(spark, ITEMS, zip(ids))})
        with pytest.raises(SimulatedCrash), stop_at_rename(ids[0] - 2):
            key_counts.refresh_counts(warehouse, ITEMS, "id")
        warehouse = reopen_warehouse(warehouse)
        counts_df = key_counts.refresh_counts(warehouse, ITEMS, "id")
    assert_rows_equal(
        counts_df.select("id", "rows_count"),
        warehouse.read(ITEMS).groupBy("id").count(),
    )


def test_counts_are_recomputed_after_table_overwrite(spark, warehouse):
    warehouse.commit(append={ITEMS: make_df(spark, ITEMS, [(1,), (1,), (2,)])})
    key_counts.initialize_counts(warehouse, ITEMS, "id", warehouse.read(ITEMS))
    warehouse.commit(replace={ITEMS: make_df(spark, ITEMS, [(1,)])})
    counts_df = key_counts.refresh_counts(warehouse, ITEMS, "id")
    assert_rows_equal(counts_df.select("id", "rows_count"), [(1, 1)])


def test_compaction_archives_exactly_the_removed_rows(spark, warehouse):
    rows = [
        (1, "z", None),
        (1, "a", datetime(2008, 1, 1)),
        (2, None, None),
        (2, "", None),
    ]
    for _ in range(2):
        warehouse.commit(append={ITEMS: make_df(spark, ITEMS, rows)})
    assert_rows_equal(
        compact(warehouse, ITEMS, "time").select("id", "removed_rows"), [(1, 3), (2, 3)]
    )
    assert_rows_equal(
        compact(warehouse, ITEMS, "time").select("id", "removed_rows"), [(1, 0), (2, 0)]
    )
    assert_rows_equal(warehouse.read(ITEMS), rows[1::2])
    assert_rows_equal(
        warehouse.read(ITEMS).union(warehouse.read(removed_rows_table_spec(ITEMS))),
        rows * 2,
    )
