"""Test record validation with explicit cases and against the reference parser on generated text."""

import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from loadwright.functions.values import time_pattern
from loadwright.operators.validation import classify_records, parse_valid_records
from loadwright.sources.lines import read_landed_lines
from loadwright.sources.tables import LANDED_FILES
from loadwright.specs import ColumnSpec, FileLayout, TableSpec, columns, required
from loadwright.tickets import (
    LAYOUTS,
    MONTH_FIRST_TIME,
    SALES_FILE,
    VENUES,
    VENUES_FILE,
)
from tests import by_hand
from tests.awkward_tables import generate_file_text
from tests.support import NEW_YEAR, assert_rows_equal, make_df


def read(spark, layout, *contents):
    """Parse file contents and return the rejects and typed rows, each with file ID and line number."""
    files = [
        (n, "a", "a", layout.file_name, NEW_YEAR, text)
        for n, text in enumerate(contents)
    ]
    lines_df = read_landed_lines(make_df(spark, LANDED_FILES, files), [layout])
    rejects_df = classify_records(lines_df, [layout]).filter("err_code IS NOT NULL")
    return (
        rejects_df.select("file_id", "line_number", "err_code", "colname").collect(),
        parse_valid_records(lines_df, layout, "file_id", "line_number").collect(),
    )


def assert_matches_reference_parser(spark, layout, *contents):
    rejects, rows = read(spark, layout, *contents)
    reference_records = [
        (n, r)
        for n, text in enumerate(contents)
        for r in by_hand.read_records(text, layout)
    ]
    assert_rows_equal(
        rejects,
        [(n, r.number, r.code, r.colname) for n, r in reference_records if r.code],
    )
    assert_rows_equal(
        rows, [(n, r.number, *r.row) for n, r in reference_records if not r.code]
    )


def make_single_column_layout(sql_type, **options):
    return FileLayout(
        "f", TableSpec("t", required(value=sql_type)), header_lines=0, **options
    )


def test_parses_valid_records_and_rejects_invalid_records(spark):
    lines = [
        "the header is skipped, whatever it holds",
        "1|North Hall|Avon|OH|500",
        '2|"Pit | ""Annex"""|Avon|OH|0',
        "3|Short Hall|Avon",
        '4|""||OH|',
        "5|Long Hall|Avon|OH|10|extra",
        "6|Bad Seats|Avon|OH|many",
        "|No Id|Avon|OH|10",
        "9|Two Faults|Avon|OHIO|many",
        '10|"Unclosed|Avon|OH|10',
        "",
        "12| Spaced |NULL|O| 7 ",
    ]
    rejects, rows = read(spark, VENUES_FILE, "\n".join(lines))
    assert_rows_equal(
        [reject[1:] for reject in rejects],
        [
            (6, 2, None),
            (7, 3, "venueseats"),
            (8, 4, "venueid"),
            (9, 5, "venuestate"),
            (10, 2, None),
        ],
    )
    assert_rows_equal(
        [row[2:] for row in rows],
        [
            (1, "North Hall", "Avon", "OH", 500),
            (2, 'Pit | "Annex"', "Avon", "OH", 0),
            (3, "Short Hall", "Avon", None, None),
            (4, "", None, "OH", None),
            (12, " Spaced ", "NULL", "O ", 7),
        ],
    )


def test_rounds_half_away_from_zero_and_accepts_dst_gap_timestamp(spark):
    _, (row,) = read(
        spark, SALES_FILE, "h\n1\t2\t3\t4\t5\t6\t7\t1.005\t-1.005\t3/9/2008 2:30:00"
    )
    assert row[-3:] == (Decimal("1.01"), Decimal("-1.01"), datetime(2008, 3, 9, 2, 30))


@pytest.mark.parametrize("layout", LAYOUTS, ids=lambda layout: layout.table.name)
def test_generated_files_match_reference(spark, layout):
    assert_matches_reference_parser(
        spark, layout, generate_file_text(random.Random(1), layout, 400, 1200)
    )


@pytest.mark.parametrize(
    ("multiline", "fill_missing"), [(False, False), (False, True), (True, True)]
)
def test_quote_delimiter_and_newline_combinations_match_reference(
    spark, multiline, fill_missing
):
    table = TableSpec("t", required(a="VARCHAR(1)") + columns(b="CHAR(2)"))
    layout = FileLayout(
        "f", table, "|", int(multiline), fill_missing, multiline=multiline
    )
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product('a "|\r\n', repeat=length)
    ]
    assert_matches_reference_parser(
        spark, layout, *texts, *(f"\n{text}" for text in texts)
    )


@pytest.mark.parametrize(
    ("sql_type", "bits"), [("TINYINT", 8), ("SMALLINT", 16), ("BIGINT", 64)]
)
def test_integer_boundary_values_match_reference(spark, sql_type, bits):
    limit = 2 ** (bits - 1)
    numbers = {
        abs(limit + step * 10**place) for step in range(-9, 10) for place in range(20)
    }
    texts = [
        f"{sign}{zeros}{n}"
        for sign, zeros, n in product(("", "+", "-"), ("", "00"), numbers)
    ]
    assert_matches_reference_parser(
        spark, make_single_column_layout(sql_type), "\n".join(texts)
    )


@pytest.mark.parametrize("sql_type", ["DECIMAL(3,1)", "DECIMAL(2,2)", "DECIMAL(2,0)"])
def test_short_decimal_strings_match_reference(spark, sql_type):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product("0459.-", repeat=length)
    ]
    assert_matches_reference_parser(
        spark, make_single_column_layout(sql_type), "\n".join(texts)
    )


def test_dates_and_timestamps_match_reference(spark):
    leap_days = [f"{year:04}-02-29" for year in range(10_000)]
    days = [f"2007-{month:02}-{day:02}" for month, day in product(range(14), range(33))]
    assert_matches_reference_parser(
        spark, make_single_column_layout("DATE"), "\n".join(leap_days + days)
    )
    timestamps = [
        f"{m}/{d}/2008 {m + d}:{2 * d:02}:{5 * m:02}"
        for m, d in product(range(14), range(33))
    ]
    timestamps += [
        f"{m:02}/{d:02}/2100 00:00:00" for m, d in product(range(14), range(33))
    ]
    layout = make_single_column_layout(
        "TIMESTAMP_NTZ", time_formats=(MONTH_FIRST_TIME,)
    )
    assert_matches_reference_parser(spark, layout, "\n".join(timestamps))


def test_custom_delimiter_and_time_formats(spark):
    table = TableSpec("t", columns(note="STRING", time="TIMESTAMP_NTZ"))
    layout = FileLayout(
        "f", table, "^", 2, time_formats=("d.M.yyyy", "yyyy-MM-dd'T'HH:mm:ss.SSS")
    )
    rejects, rows = read(
        spark, layout, 'x\ny\n"^"^9.3.2008\n${a}^2008-03-09T02:30:00.250\nc^9.3.08'
    )
    assert_rows_equal(rejects, [(0, 5, 3, "time")])
    expected = [
        ("^", datetime(2008, 3, 9)),
        ("${a}", datetime(2008, 3, 9, 2, 30, 0, 250_000)),
    ]
    assert_rows_equal([row[2:] for row in rows], expected)


def test_very_long_lines_do_not_cause_stack_overflow(spark):
    # Synthetic lines that would cause deep recursion or catastrophic backtracking in a naive regex.
    lines = [
        '1|"' + '""' * 200_000 + '"',
        '1|"' + "a" * 400_000,
        '""|' * 100_000,
        "0" * 3000 + "|a",
    ]
    assert_matches_reference_parser(spark, VENUES_FILE, "\n".join(["h", *lines]))
    assert_matches_reference_parser(
        spark, replace(VENUES_FILE, multiline=True), "\n".join(["h", *lines])
    )
    assert_matches_reference_parser(
        spark, SALES_FILE, "h\n" + ("0" * 18 + "\t") * 9 + "never"
    )


@pytest.mark.parametrize(
    "declare",
    [
        lambda: FileLayout("f", VENUES, delimiter="||"),
        lambda: FileLayout("f", VENUES, delimiter=":"),
        lambda: FileLayout("f", VENUES, max_errors=-1),
        lambda: TableSpec("t", columns(a="INT"), dist_key="b"),
        lambda: TableSpec("t", columns(a="INT", A="INT")),
        lambda: ColumnSpec("a b", "INT"),
        lambda: time_pattern("HH:mm"),
        lambda: time_pattern("yyyy-MMM-dd"),
    ],
)
def test_invalid_specs_raise_value_error(declare):
    with pytest.raises(ValueError):
        declare()
