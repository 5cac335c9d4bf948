"""Test the dry-run queries against a reference implementation of the file parsing rules."""

from collections import Counter
from itertools import zip_longest

import pytest

from loadwright.plans.inspection import files, records
from loadwright.tickets import CALENDAR, LISTINGS, SALES, SALES_FILE
from tests import by_hand
from tests.support import assert_rows_equal, group_by


def all_records(data):
    return [(file, record) for file in data.files for record in file.records]


def all_fields(data):
    """Return (file, record, column, text, code) for each column of each well-formed record."""
    return [
        (file, record, *field)
        for file, record in all_records(data)
        if record.codes
        for field in zip_longest(file.table.columns, record.fields, record.codes)
    ]


def test_scan_delimited_fields(spark, data):
    expected = [
        (f.id, r.number, r.fields, r.fields and len(r.fields))
        for f, r in all_records(data)
    ]
    assert_rows_equal(records.scan_delimited_fields(spark, data.dir), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [(records.sound_listing_records, LISTINGS), (records.sound_sale_records, SALES)],
)
def test_typed_scans_ignore_error_budgets(spark, data, query, table):
    expected = [(f.id, r.number, *r.row) for f in data.files_of(table) for r in f.sound]
    assert_rows_equal(query(spark, data.dir), expected)


def test_file_line_accounting(spark, data):
    expected = []
    for file in data.files:
        complete = sum(
            len(record.fields) == len(file.table.columns) for record in file.sound
        )
        malformed = sum(reject.code <= 2 for reject in file.rejects)
        expected.append(
            (
                *(
                    file.id,
                    len(file.lines),
                    len(file.lines[:1]),
                    file.lines[1:].count(""),
                ),
                *(
                    complete,
                    len(file.sound) - complete,
                    malformed,
                    len(file.rejects) - malformed,
                ),
            )
        )
    assert_rows_equal(files.file_line_accounting(spark, data.dir), expected)


def test_validate_all_columns(spark, data):
    expected = []
    for column_key, fields in group_by(
        all_fields(data), lambda f: (f[0].table.name, f[2].name)
    ).items():
        lengths = [len(text.rstrip(" ")) for *_, text, _ in fields if text is not None]
        code_counts = Counter(code for *_, code in fields)
        counts = (
            len(fields),
            len(fields) - len(lengths),
            code_counts[3],
            code_counts[4],
            code_counts[5],
        )
        expected.append((*column_key, *counts, max(lengths, default=None)))
    assert_rows_equal(records.validate_all_columns(spark, data.dir), expected)


@pytest.mark.parametrize(
    ("query", "wanted", "details"),
    [
        (records.invalid_fields, 3, lambda text: [text]),
        (records.missing_required_fields, 4, lambda text: []),
        (records.overlong_fields, 5, lambda text: [text, len(text.rstrip(" "))]),
    ],
)
def test_field_validation_errors(spark, data, query, wanted, details):
    expected = [
        (
            file.id,
            record.number,
            file.table.name,
            column.name,
            column.sql_type,
            *details(text),
        )
        for file, record, column, text, code in all_fields(data)
        if code == wanted
    ]
    assert_rows_equal(query(spark, data.dir), expected)


def classify_header(file):
    if not file.lines:
        return "empty", None
    line = file.lines[0].removeprefix("\ufeff")
    schema_names = file.table.names
    header_names = [
        name.strip(" ").lower() for name in line.split(file.layout.delimiter)
    ]
    if line and not by_hand.read_record(line, file.layout).code:
        return "data", None
    if sorted(header_names) == sorted(schema_names):
        return "match" if header_names == schema_names else "reordered", None
    if set(header_names) & set(schema_names):
        return "changed", ",".join(
            name for name in schema_names if name not in header_names
        )
    return "unknown", None


def test_header_audit(spark, data):
    expected = [
        (file.id, file.table.name, *classify_header(file)) for file in data.files
    ]
    assert_rows_equal(files.header_audit(spark, data.dir), expected)


def test_file_budget_use(spark, data):
    expected = [
        (
            f.id,
            f.table.name,
            f.layout.max_errors,
            len(f.sound),
            len(f.rejects),
            f.status,
        )
        for f in data.files
    ]
    assert_rows_equal(files.file_budget_use(spark, data.dir), expected)


def test_error_budget_what_if(spark, data):
    expected = []
    for table_name, table_files in group_by(
        data.files, lambda file: file.table.name
    ).items():
        for budget in (0, 5, 100, 1000):
            passing = [
                file for file in table_files if len(file.rejects) < max(budget, 1)
            ]
            failing = [file for file in table_files if file not in passing]
            row_counts = [
                sum(len(file.sound) for file in group) for group in (passing, failing)
            ]
            skipped_count = sum(len(file.rejects) for file in passing)
            expected.append(
                (
                    table_name,
                    budget,
                    len(passing),
                    len(failing),
                    *row_counts,
                    skipped_count,
                )
            )
    assert_rows_equal(files.error_budget_what_if(spark, data.dir), expected)


def test_sender_quality_scorecard(spark, data):
    files_by_sender_month = group_by(
        data.files,
        lambda f: (f.landed.sender, f.landed.landed_at.date().replace(day=1)),
    )
    expected = []
    for key, sender_files in files_by_sender_month.items():
        code_counts = Counter(
            sorted(reject.code for file in sender_files for reject in file.rejects)
        )
        record_count = sum(len(file.records) for file in sender_files)
        top_code = max(code_counts, key=code_counts.get, default=None)
        reject_rate = code_counts.total() / record_count if record_count else None
        expected.append(
            (
                *key,
                len(sender_files),
                sum(f.fails for f in sender_files),
                record_count,
                code_counts.total(),
                reject_rate,
                top_code,
            )
        )
    assert_rows_equal(files.sender_quality_scorecard(spark, data.dir), expected)


def test_reconcile_sales_files(spark, data):
    stored_rows = set(data.rows(SALES))
    sales_by_id = data.greatest(SALES)
    expected = []
    for file in data.files_of(SALES):
        match_count = sum(record.row in stored_rows for record in file.sound)
        missing_amounts = [
            record.row[7] or 0
            for record in file.sound
            if record.row[0] not in sales_by_id
        ]
        mismatch_count = len(file.sound) - match_count - len(missing_amounts)
        expected.append(
            (
                file.id,
                match_count,
                mismatch_count,
                len(missing_amounts),
                sum(missing_amounts),
            )
        )
    assert_rows_equal(files.reconcile_sales_files(spark, data.dir), expected)


def test_quoted_fields(spark, data):
    expected = []
    for file, record in all_records(data):
        remainder = record.line
        for field_number, text in enumerate(record.fields or [], start=1):
            raw_field = text or ""
            if remainder.startswith('"'):
                raw_field = '"' + text.replace('"', '""') + '"'
                expected.append((file.id, record.number, field_number, raw_field, text))
            remainder = remainder[len(raw_field) + 1 :]
    assert_rows_equal(records.quoted_fields(spark, data.dir), expected)


def test_skipped_headers(spark, data):
    expected = [
        (f.id, f.table.name, f.lines[0], len(f.records)) for f in data.files if f.lines
    ]
    assert_rows_equal(records.skipped_headers(spark, data.dir), expected)


def test_filled_records(spark, data):
    expected = [
        (
            file.id,
            record.number,
            file.table.name,
            missing_columns[0],
            len(missing_columns),
        )
        for file in data.files
        for record in file.sound
        if (missing_columns := file.table.names[len(record.fields) :])
    ]
    assert_rows_equal(records.filled_records(spark, data.dir), expected)


def test_malformed_records(spark, data):
    expected = [
        (
            f.id,
            r.number,
            f.table.name,
            r.code,
            r.fields and len(r.fields),
            len(f.table.columns),
        )
        for f, r in all_records(data)
        if r.code in (1, 2)
    ]
    assert_rows_equal(records.misshapen_records(spark, data.dir), expected)


def test_sale_timestamp_parsing(spark, data):
    expected = [
        (
            file.id,
            record.number,
            text,
            by_hand.read_value(text, SALES.columns[9], SALES_FILE)[0],
        )
        for file in data.files_of(SALES)
        for record in file.records
        for text in (record.fields or [])[9:10]
        if text is not None
    ]
    assert_rows_equal(records.sale_time_readings(spark, data.dir), expected)


def test_holiday_defaults(spark, data):
    expected = []
    for file in data.files_of(CALENDAR):
        holiday_field_count = sum(
            len(record.fields or []) >= 8 for record in file.records
        )
        if file.records:
            expected.append(
                (
                    file.id,
                    len(file.records),
                    holiday_field_count,
                    holiday_field_count == 0,
                )
            )
    assert_rows_equal(records.holiday_defaults(spark, data.dir), expected)
