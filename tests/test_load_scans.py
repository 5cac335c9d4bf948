"""Test that a load reads valid records without scanning rejects, and vice versa."""

import pytest

from loadwright.operators.loader import validate_landed
from loadwright.plans.exporting.incremental import export_sales_incremental
from loadwright.sources.tables import LANDED_FILES
from loadwright.tickets import SALES, SALES_FILE
from tests.support import (
    assert_rows_equal,
    make_df,
    make_landed_file_row,
    count_scanned_rows,
    write_table,
)

# Synthetic corrupt record.
MALFORMED_RECORD = "not\ta\tsale"


def record(salesid):
    """Return a tab-delimited sale record with no price, commission or timestamp."""
    return f"{salesid}\t1\t1\t1\t1\t1\t2\t\t\t"


def make_sale_row(salesid):
    return salesid, 1, 1, 1, 1, 1, 2, None, None, None


def test_valid_rows_and_rejects_are_scanned_separately(spark):
    file = make_landed_file_row(
        1, SALES_FILE, *[*map(record, range(20)), MALFORMED_RECORD] * 3
    )
    load = validate_landed(make_df(spark, LANDED_FILES, [file]), [SALES_FILE])
    assert count_scanned_rows(load.rows(SALES_FILE)) == 60
    assert count_scanned_rows(load.records.filter("bin < 0")) == 3
    assert_rows_equal(load.rejects().select("line_number"), [(22,), (43,), (64,)])


@pytest.mark.parametrize(
    "records", [[], [""], [MALFORMED_RECORD], [record(1), "", record(1)]]
)
def test_load_handles_no_valid_rows_or_no_rejects(spark, records):
    landed_df = make_df(
        spark, LANDED_FILES, [make_landed_file_row(1, SALES_FILE, *records)]
    )
    load = validate_landed(landed_df, [SALES_FILE])
    assert_rows_equal(
        load.rows(SALES_FILE), [make_sale_row(1)] * records.count(record(1))
    )
    assert_rows_equal(
        load.rejects().select("raw_line"),
        [(MALFORMED_RECORD,)] * records.count(MALFORMED_RECORD),
    )


def test_incremental_export_with_nulls_duplicates_and_a_failed_file(spark, tmp_path):
    files = [
        make_landed_file_row(1, SALES_FILE, record(1), MALFORMED_RECORD, "", record(1)),
        (*make_landed_file_row(2, SALES_FILE)[:-1], None),
        make_landed_file_row(
            30, SALES_FILE, record(2), *[MALFORMED_RECORD] * SALES_FILE.max_errors
        ),
        make_landed_file_row(31, SALES_FILE, record(3)),
    ]
    write_table(tmp_path / "landed_files.parquet", LANDED_FILES, files)
    write_table(tmp_path / "ticket_sales.parquet", SALES, [make_sale_row(1)])
    runs_df = export_sales_incremental(
        spark, str(tmp_path), second_load_from="2008-01-02"
    )
    assert_rows_equal(
        runs_df,
        [
            (1, *make_sale_row(1)),
            (2, *make_sale_row(1)),
            (2, *make_sale_row(1)),
            (3, *make_sale_row(3)),
        ],
    )
