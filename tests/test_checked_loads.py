"""Test header-based loading, file deduplication, rollback and late-arriving parent rows."""

from dataclasses import replace

import pytest

from loadwright.operators import joins, multisets
from loadwright.operators.loader import file_status, load_landed, quarantine
from loadwright.plans.loading import by_header, current, merges, parents, resends
from loadwright.plans.tables.layout import compact
from loadwright.plans.trial import reopen_warehouse
from loadwright.sources.tables import LANDED_FILES
from loadwright.specs import (
    ColumnSpec,
    FileLayout,
    ForeignKey,
    TableSpec,
    columns,
    required,
)
from loadwright.tickets import FOREIGN_KEYS, SALES, TABLES
from tests import by_hand
from tests.support import (
    NEW_YEAR,
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    make_landed_file_row,
    stop_at_rename,
)

NOTES = TableSpec(
    "notes",
    (
        *required(id="BIGINT", owner="BIGINT"),
        ColumnSpec("text", "VARCHAR(9)"),
        ColumnSpec("done", "BOOLEAN", default="false"),
    ),
    dist_key="id",
)
NOTES_FILE = FileLayout("notes.txt", NOTES, max_errors=9)
OWNERS = TableSpec(
    "owners", required(id="BIGINT") + columns(team="BIGINT"), dist_key="id"
)
OWNERS_FILE = FileLayout("owners.txt", OWNERS, fill_missing=True)
TEAMS_FILE = FileLayout("teams.txt", TableSpec("teams", required(id="BIGINT")))


def landed(spark, *files):
    return make_df(spark, LANDED_FILES, files)


def get_original_files(data):
    """Map each data file's id to the earliest file with the same name and content."""
    originals = {}
    return {
        f.id: originals.setdefault((f.table, f.landed.content), f) for f in data.files
    }


def read_by_header(file):
    """Return the column mapping mode and a validity flag for each record."""
    header = "".join(file.lines[:1]).removeprefix("\ufeff")
    layout = file.layout
    column_specs = file.table.columns
    for delimiter in (layout.delimiter, *"|\t,;"):
        names = [name.strip(' "').lower() for name in header.split(delimiter)]
        if len(set(names)) == len(names) and all(
            c.name in names for c in column_specs if c.required
        ):
            break
    else:
        is_headerless = bool(header) and not by_hand.read_record(header, layout).code
        valid_flags = [True] * is_headerless + [
            not record.code for record in file.records
        ]
        return "no header" if is_headerless else "positional", valid_flags

    def is_valid_line(line):
        fields = by_hand.split_fields(line, delimiter)
        if fields is None or len(fields) > len(names):
            return False
        if not layout.fill_missing and set(names[len(fields) :]) & set(
            file.table.names
        ):
            return False
        raw_values = dict(zip(names, fields))
        return not any(
            by_hand.read_value(raw_values.get(c.name), c, layout)[1]
            for c in column_specs
        )

    matches_layout = (delimiter, names) == (layout.delimiter, file.table.names)
    return "positional" if matches_layout else "by name", [
        is_valid_line(r.line) for r in file.records
    ]


def test_load_by_header(spark, data):
    expected = []
    for file in data.files:
        mapping_mode, valid_flags = read_by_header(file)
        reject_count = valid_flags.count(False)
        failed = reject_count >= max(file.layout.max_errors, 1)
        outcome = (
            ("failed", reject_count, 0)
            if failed
            else ("loaded", reject_count, sum(valid_flags))
        )
        expected.append((file.id, file.table.name, mapping_mode, *outcome))
    assert_rows_equal(by_header.load_by_header(spark, data.dir), expected)


def test_maps_columns_by_header_name(spark, warehouse):
    # These files and their errors are synthetic.
    contents = [
        "owner|ID|done|text\n10|1|t|a\n",
        '\ufeff"id",extra,owner,text\n2,x,20,a|b\n3,,30,"c,""d"\n4,,40,e,f\n5,,"50"|\n6,\n',
        "\ufeff7|70|first|\n8|80||y\n",
        "id|id|owner\n9|90|twice|n\n",
    ]
    files = [
        (n, "a", "a", NOTES_FILE.file_name, NEW_YEAR, c) for n, c in enumerate(contents)
    ]
    result = by_header.load_by_column_names(
        warehouse, landed(spark, *files), [NOTES_FILE]
    )
    expected_modes = ["by name", "by name", "no header", "positional"]
    assert_rows_equal(
        result.outcomes.select("file_id", "reading"), enumerate(expected_modes)
    )
    assert_rows_equal(
        warehouse.read(NOTES),
        [
            (1, 10, "a", True),
            (2, 20, "a|b", False),
            (3, 30, 'c,"d', False),
            (7, 70, "first", None),
            (8, 80, None, True),
            (9, 90, "twice", False),
        ],
    )
    assert_rows_equal(
        quarantine(warehouse).select("line_number", "err_code"),
        [(4, 2), (5, 2), (6, 1)],
    )
    with pytest.raises(ValueError, match="one header line"):
        by_header.load_by_column_names(
            warehouse, landed(spark), [replace(NOTES_FILE, header_lines=0)]
        )


def test_load_without_resends(spark, data):
    originals = get_original_files(data)
    expected = [
        (
            (f.id, f.table.name, f.status, f.id, len(f.rejects), len(f.loaded))
            if originals[f.id] is f
            else (f.id, f.table.name, "resent", originals[f.id].id, 0, 0)
        )
        for f in data.files
    ]
    assert_rows_equal(resends.load_without_resends(spark, data.dir), expected)


def test_later_run_skips_duplicate_file_even_if_it_landed_earlier(spark, warehouse):
    resends.load_deduplicated_files(
        warehouse,
        landed(spark, make_landed_file_row(5, OWNERS_FILE, "1")),
        [OWNERS_FILE],
    )
    next_batch_df = landed(
        spark,
        make_landed_file_row(1, OWNERS_FILE, "1"),
        make_landed_file_row(2, OWNERS_FILE, "2"),
    )
    result = resends.load_deduplicated_files(
        reopen_warehouse(warehouse), next_batch_df, [OWNERS_FILE]
    )
    outcomes_df = result.outcomes.select("file_id", "status", "original_file_id")
    assert_rows_equal(outcomes_df, [(1, "resent", 5), (2, "loaded", 2)])
    assert_rows_equal(warehouse.read(OWNERS), [(1, None), (2, None)])


def test_back_out_resent_sales(spark, data):
    originals = get_original_files(data)
    original_rows = [
        record.row for file, record in data.loaded(SALES) if originals[file.id] is file
    ]
    assert len(original_rows) < len(data.loaded(SALES))
    assert_rows_equal(
        resends.back_out_resent_sales(spark, data.dir), data.rows(SALES) + original_rows
    )


def test_rollback_is_idempotent_and_fails_after_compaction(spark, warehouse):
    files_df = landed(
        spark,
        *(make_landed_file_row(n, OWNERS_FILE, "7", "7", str(n)) for n in (1, 2, 3)),
    )

    def roll_back_file(file_id):
        return resends.back_out(
            warehouse, files_df, OWNERS_FILE, files_df.filter(f"file_id = {file_id}")
        )

    load_landed(warehouse, files_df, [OWNERS_FILE])
    with pytest.raises(SimulatedCrash), stop_at_rename(2):
        roll_back_file(1)
    warehouse = reopen_warehouse(warehouse)
    assert (roll_back_file(1), roll_back_file(2)) == (0, 3)
    assert load_landed(warehouse, files_df, [OWNERS_FILE]).file_count == 0
    assert_rows_equal(warehouse.read(OWNERS).select("id"), [(3,), (7,), (7,)])
    assert_rows_equal(
        file_status(warehouse).select("status", "loaded_rows"),
        [("backed out", 0), ("backed out", 0), ("loaded", 3)],
    )
    compact(warehouse, OWNERS, "team")
    with pytest.raises(resends.BackOutError, match="rewritten"):
        roll_back_file(3)


def test_rollback_rejects_partially_inserted_file(spark, warehouse):
    files_df = landed(
        spark,
        make_landed_file_row(1, OWNERS_FILE, "1"),
        make_landed_file_row(2, OWNERS_FILE, "1", "2"),
    )
    merges.insert_new(warehouse, files_df, OWNERS_FILE)
    with pytest.raises(resends.BackOutError, match="no longer give"):
        resends.back_out(
            warehouse, files_df, OWNERS_FILE, files_df.filter("file_id = 2")
        )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_without_rows_equals_except_all(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(multisets, "COPIES_PER_TASK", 7)
    df = spark.range(600).selectExpr("id % 6 AS id", "nullif(id % 4, 0) AS value")
    to_remove_df = spark.range(150).selectExpr(
        "id % 3 AS id", "nullif(id % 5 DIV 3, 0) AS value"
    )
    assert_rows_equal(
        multisets.without_rows(df, to_remove_df), df.exceptAll(to_remove_df)
    )


def test_load_holding_orphans(spark, data):
    known_ids, expected = {}, []
    for table in TABLES:
        known_ids[table] = set(data.greatest(table))
        foreign_keys = [key for key in FOREIGN_KEYS if key.table == table]
        for file, record in data.loaded(table):
            values = dict(zip(table.names, record.row))
            missing = ",".join(
                k.column
                for k in foreign_keys
                if values[k.column] not in known_ids[k.parent]
            )
            if missing:
                expected.append(
                    (table.name, record.row[0], file.id, record.number, missing)
                )
            else:
                known_ids[table].add(record.row[0])
    assert_rows_equal(parents.load_holding_orphans(spark, data.dir), expected)


def test_pending_rows_load_after_late_grandparent_arrives(spark, warehouse):
    layouts = [NOTES_FILE, OWNERS_FILE, TEAMS_FILE]
    foreign_keys = [
        ForeignKey(NOTES, "owner", OWNERS),
        ForeignKey(OWNERS, "team", TEAMS_FILE.table),
    ]
    files = [
        make_landed_file_row(1, NOTES_FILE, "1|10||", "2|20||"),
        make_landed_file_row(2, OWNERS_FILE, "10|5", "20"),
    ]
    parents.load_with_parents(warehouse, landed(spark, *files), layouts, foreign_keys)
    expected_pending = [("notes", 1, 1, 2, "owner"), ("owners", 10, 2, 2, "team")]
    assert_rows_equal(
        parents.read_pending_rows(warehouse, foreign_keys), expected_pending
    )

    files.append(make_landed_file_row(3, TEAMS_FILE, "5"))
    parents.load_with_parents(warehouse, landed(spark, *files), layouts, foreign_keys)
    assert parents.read_pending_rows(warehouse, foreign_keys).isEmpty()
    assert_rows_equal(warehouse.read(NOTES).select("id", "owner"), [(1, 10), (2, 20)])


def test_small_merges_append_until_compaction_threshold(spark, warehouse):
    table = current.CurrentTable(warehouse, OWNERS_FILE)
    table.start_from(make_df(spark, OWNERS, [(n % 30, n // 30) for n in range(60)]))
    expected_teams = dict.fromkeys(range(30), 1)
    stored_row_counts = []
    # File 1 is merged after file 5 but is older, so it must not overwrite that update.
    updates = [
        (5, "0|", {0: None}),
        (1, "0|9", {}),
        (6, "77|2", {77: 2}),
        (7, "1|3", {1: 3}),
    ]
    for file_id, record, change in updates:
        table.merge(landed(spark, make_landed_file_row(file_id, OWNERS_FILE, record)))
        expected_teams |= change
        assert_rows_equal(table.read().select("id", "team"), expected_teams.items())
        stored_row_counts.append(warehouse.read(table.versions).count())
    assert stored_row_counts == [31, 32, 33, 31]
