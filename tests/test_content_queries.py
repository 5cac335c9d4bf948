"""Test truncation, overlap, arrival lag, value patterns and type capacity against plain Python."""

from collections import Counter
from decimal import Decimal
from itertools import accumulate, groupby

from loadwright.plans.inspection import contents, records
from loadwright.plans.profiling.capacity import column_capacity, profile_type_capacity
from loadwright.sources.tables import LANDED_FILES
from loadwright.specs import TableSpec, columns
from loadwright.tickets import LISTINGS, SALES, TABLES, VENUES_FILE
from tests.support import NEW_YEAR, assert_rows_equal, make_df, group_by


def test_find_cut_off_files(spark, data):
    expected = []
    for file in data.files:
        if file.records and not file.landed.content.endswith(("\r", "\n")):
            last_record = file.records[-1]
            column_count = len(file.table.columns)
            field_count = last_record.fields and len(last_record.fields)
            if field_count is None or field_count < column_count:
                expected.append(
                    (
                        file.id,
                        file.table.name,
                        last_record.line,
                        field_count,
                        column_count,
                        not last_record.code,
                    )
                )
    assert_rows_equal(contents.find_cut_off_files(spark, data.dir), expected)


def test_only_unterminated_short_records_are_flagged_as_truncated(spark):
    # These malformed file endings are synthetic.
    texts = [
        "h\r1|Ha",
        'h\n1|"Ha',
        "h\n1|Ha\n",
        "h\r\n1|Hall|Avon|OH|5",
        "venueid|venue",
        "",
    ]
    files = [
        (n, "a", "a", VENUES_FILE.file_name, NEW_YEAR, text)
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(
        contents.detect_truncated_files(
            make_df(spark, LANDED_FILES, files), [VENUES_FILE]
        ),
        [(0, "venues", "1|Ha", 2, 5, True), (1, "venues", '1|"Ha', None, 5, False)],
    )


def test_find_overlapping_files(spark, data):
    first_file_ids, expected = {}, []
    for file in data.files:
        overlap_counts = Counter(
            first_file_ids.setdefault((file.table, r.line), file.id)
            for r in file.records
        )
        del overlap_counts[file.id]
        if overlap_counts:
            top_source = min(
                overlap_counts.items(), key=lambda source: (-source[1], source[0])
            )
            expected.append(
                (
                    file.id,
                    file.table.name,
                    len(file.records),
                    overlap_counts.total(),
                    *top_source,
                )
            )
    assert_rows_equal(contents.find_overlapping_files(spark, data.dir), expected)


def test_arrival_lag_profile(spark, data):
    expected = []
    for table in (LISTINGS, SALES):
        lag_counts = Counter(
            (file.landed.landed_at.date() - record.row[-1].date()).days
            for file in data.files_of(table)
            for record in file.sound
            if record.row[-1]
        )
        for lag, cumulative_count in zip(
            sorted(lag_counts),
            accumulate(lag_counts[lag] for lag in sorted(lag_counts)),
        ):
            expected.append(
                (
                    table.name,
                    lag,
                    lag_counts[lag],
                    cumulative_count / lag_counts.total(),
                )
            )
    assert_rows_equal(contents.arrival_lag_profile(spark, data.dir), expected)


def get_text_pattern(text):
    char_classes = (
        "A" if c.isalpha() else "9" if c in "0123456789" else c for c in text
    )
    return "".join(
        char_class if char_class in "A9" else "".join(run)
        for char_class, run in groupby(char_classes)
    )


def test_invalid_value_shapes(spark, data):
    invalid_fields = [
        (file.table.name, column.name, get_text_pattern(text), file.id, text)
        for file in data.files
        for record in file.rejects
        for column, text, code in zip(
            file.table.columns, record.fields or [], record.codes or []
        )
        if code == 3
    ]
    expected = [
        (
            *group_key,
            len(fields),
            len({field[3] for field in fields}),
            min(f[4] for f in fields),
        )
        for group_key, fields in group_by(
            invalid_fields, lambda field: field[:3]
        ).items()
    ]
    assert_rows_equal(records.invalid_value_shapes(spark, data.dir), expected)


def get_magnitude(value):
    if isinstance(value, str):
        return len(value.rstrip(" "))
    return int(abs(value)) if isinstance(value, Decimal) else max(value, -value - 1)


def test_column_capacity(spark, data):
    expected = [
        (
            table.name,
            column.name,
            max((get_magnitude(v) for v in values if v is not None), default=None),
        )
        for table in TABLES
        for column, values in zip(table.columns, zip(*data.rows(table)))
        if column.kind in ("SMALLINT", "INT", "BIGINT", "DECIMAL", "VARCHAR")
    ]
    actual_df = column_capacity(spark, data.dir).select(
        "table_name", "column_name", "largest"
    )
    assert_rows_equal(actual_df, expected)


def test_suggested_types_hold_twice_the_largest_value(spark):
    column_specs = columns(
        a="INT", b="SMALLINT", c="BIGINT", d="DECIMAL(8,2)", e="VARCHAR(4)", f="INT"
    )
    table = TableSpec("t", column_specs)
    df = make_df(
        spark, table, [(16383, 16384, -(2**63), Decimal("-500.00"), "abc ", None)]
    )
    assert_rows_equal(
        profile_type_capacity({table: df}).select(
            "column_name", "used_share", "suggested_type"
        ),
        [
            ("a", 16383 / (2**31 - 1), "SMALLINT"),
            ("b", 16384 / 32767, "INT"),
            ("c", 1.0, "BIGINT"),
            ("d", 0.0005, "DECIMAL(6,2)"),
            ("e", 0.75, "VARCHAR(6)"),
            ("f", None, None),
        ],
    )
