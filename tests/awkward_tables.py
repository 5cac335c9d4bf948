"""Small tables covering edge cases: nulls, ties, duplicates, special characters and corrupt files.

All data here, including the email addresses and corrupted contents, is synthetic test data.
"""

import random
import zipfile
from datetime import date, datetime, timedelta
from decimal import Decimal

from loadwright import tickets
from loadwright.sources import tables as inputs
from tests.support import write_table, zip_bytes

# Timestamps around a year boundary, a leap day, and New York's daylight saving transitions.
TIMES = [
    datetime.fromisoformat(text) + timedelta(minutes=minutes)
    for text in (
        "2007-12-31 23:00:00",
        "2008-02-29 23:59:59.999999",
        "2008-03-09 01:30:00",
        "2008-03-12 12:00:00.120000",
        "2008-06-30 23:00:00",
        "2008-09-30 23:00:00",
        "2008-11-02 00:45:00",
    )
    for minutes in (0, 15, 60, 61, 120)
]
TEXTS = [
    "",
    " ",
    "a",
    "A ",
    " b",
    "NULL",
    "x|y",
    '"',
    '"q"',
    'i"j',
    "\\",
    "é",
    "😀",
    "ｚ",
    "#",
    "t\tu",
]
LINE_BREAKS = ["l\nm", "\r", "n\r\n"]
EMAILS = [
    *(
        f"{name}@example.com"
        for name in ("ann", "anna", "annn", "nan", "an", "enn", "😀nn", "ÄNN")
    ),
    *(" Ann@Example.com ", "ann@example.co", "a", "b", "ab", "ba", "", "  "),
]
AMOUNTS = [
    Decimal(text) for text in ("0.00", "0.05", "-0.50", "10.00", "20.00", "999999.99")
]

# (valid tokens, invalid tokens) for each column type or timestamp format.
_INTEGERS = (
    ["+7", " 8 ", '"9"', "0" * 30 + "3", "-0"],
    ["x", "1.0", "1 2", "\t1", "٣", '""', " ", "-"],
)
TOKENS = {
    "BIGINT": (
        _INTEGERS[0] + [str(2**63 - 1), str(-(2**63))],
        _INTEGERS[1] + [str(2**63)],
    ),
    "INT": (_INTEGERS[0] + ["2147483647"], _INTEGERS[1] + ["2147483648"]),
    "SMALLINT": (_INTEGERS[0] + ["-32768"], _INTEGERS[1] + ["32768"]),
    "DECIMAL": (
        ["1.005", "-1.005", "12", " +3.1 ", "999999.994", '"0.004"', "0." + "4" * 60],
        ["999999.995", "1000000", ".5", "5.", "1e3", "NaN", "1,5"],
    ),
    "BOOLEAN": (["t", "TRUE", " Yes ", "0", '"n"'], ["2", "tru", "on", '""']),
    "DATE": (
        ["2008-02-29", '"2000-02-29"', "1582-10-10"],
        ["2007-02-29", "1900-02-29", "2008", "2008-1-1", " 2008-01-01", "0000-01-01"],
    ),
    "yyyy-MM-dd HH:mm:ss": (
        ["2008-03-09 02:30:00", '"2008-12-31 23:59:59"'],
        [
            "2008-04-31 00:00:00",
            "2008-01-01 24:00:00",
            "2008-01-01",
            "2008-01-01 00:00:00.5",
        ],
    ),
    "M/d/yyyy H:mm:ss": (
        ["3/9/2008 2:30:00", "02/29/2008 00:00:59"],
        [
            "2008-03-09 02:30:00",
            "2/30/2008 1:00:00",
            "2/18/08 2:36:48",
            "1/1/2008 1:00:60",
        ],
    ),
}


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    sizes = {tickets.LISTINGS: 160, tickets.SALES: 400, tickets.USERS: 60}
    rows = {
        table: _generate_table_rows(rng, table, sizes.get(table, 25))
        for table in tickets.TABLES
    }
    rows[inputs.LANDED_FILES] = _generate_landed_files(rng)
    rows[inputs.EXPECTED_FILES] = _generate_expected_files(
        rng, rows[inputs.LANDED_FILES]
    )
    rows[inputs.ZIP_ARCHIVES] = _generate_archives(rng)
    rows[inputs.LOAD_ERRORS] = _generate_load_errors(rng)
    names = [
        "listings",
        "listings  ",
        "ticket_sales",
        " Ticket_Sales",
        "ticket_sales",
        "püffer\t",
    ]
    rows[inputs.TABLE_REGISTRY] = [*zip([1, 1, 2, 2, 3, 4], names), (9, "unused")] * 2
    for table, table_rows in rows.items():
        write_table(folder / f"{table.name}.parquet", table, table_rows)


def generate_file_text(rng, layout, num_valid, num_malformed):
    """Generate file text with `num_valid` valid records and `num_malformed` likely rejects."""
    names = layout.table.names
    headers = [
        names,
        names,
        [f" {n.upper()}" for n in names],
        names[::-1],
        names[1:],
        [*names, "x"],
    ]
    header = rng.choice(
        [
            *map(layout.delimiter.join, headers),
            "# note",
            "",
            _generate_valid_record(rng, layout),
        ]
    )
    truncate = layout is tickets.CALENDAR_FILE and rng.random() < 0.4
    lines = [
        _generate_valid_record(rng, layout, truncate) for _ in range(num_valid)
    ] + [""] * rng.randrange(3)
    lines += [_generate_malformed_record(rng, layout) for _ in range(num_malformed)]
    rng.shuffle(lines)
    text = "".join(
        line + rng.choice(["\n", "\n", "\r\n", "\r"]) for line in [header, *lines]
    )
    return rng.choice(["", "", "\ufeff"]) + (
        text.rstrip("\r\n") if rng.random() < 0.3 else text
    )


def _generate_table_rows(rng, table, count):
    rows = [
        tuple(_generate_column_value(rng, column) for column in table.columns)
        for _ in range(count)
    ]
    corrections = [
        (*row[:-1], _generate_column_value(rng, table.columns[-1])) for row in rows[::7]
    ]
    return rows + corrections + rows[::5]


def _generate_column_value(rng, column):
    if not column.required and rng.random() < 0.2:
        return None
    if column.name in ("email", "phone"):
        common_values = (
            EMAILS if column.name == "email" else ["(1) 23", "1-2-3", "none", "٣4", "4"]
        )
        text = (
            rng.choice(common_values)
            if rng.random() < 0.4
            else str(rng.randrange(1000, 1200))
        )
        return text.ljust(column.width if column.kind == "CHAR" else 0)
    if column.is_text:
        text = rng.choice(TEXTS + LINE_BREAKS)[: column.width]
        return text.ljust(column.width if column.kind == "CHAR" else 0)
    choices = {
        "BIGINT": [_generate_skewed_id(rng, column)],
        "INT": [0, 500, 90000],
        "SMALLINT": [2007, 2008] if column.name == "year" else [-1, 0, 1, 2, 2, 4],
        "DECIMAL": AMOUNTS,
        "BOOLEAN": [True, False],
        "DATE": [
            date(2008, month, 1) + timedelta(days)
            for month in (1, 3, 4)
            for days in (-6, -1, 0, 5)
        ],
        "TIMESTAMP_NTZ": TIMES,
    }
    return rng.choice(choices[column.kind])


def _generate_skewed_id(rng, column):
    """Return an id from a small range with 1 as the hot key, or occasionally a large outlier."""
    upper_bound = {"salesid": 600, "listid": 60, "userid": 60, "buyerid": 40}.get(
        column.name, 16
    )
    hot_key_weight = 0.02 if column.name in ("salesid", "userid") else 0.25
    return rng.choices(
        [1, rng.randrange(-2, upper_bound), 2**40], [hot_key_weight, 0.7, 0.02]
    )[0]


def _tokens(rng, column, layout):
    if column.is_text:
        max_text = "😀" * column.width
        texts = [text for text in TEXTS if len(text) <= column.width] + [
            max_text,
            max_text + "  ",
        ]
        unquoted = [
            text
            for text in texts
            if text and layout.delimiter not in text and text[0] != '"'
        ]
        quoted = ['"' + text.replace('"', '""') + '"' for text in texts]
        return unquoted + quoted, [max_text + "x", f'" {max_text}"']
    if column.kind == "BIGINT" and rng.random() < 0.9:
        return [str(_generate_skewed_id(rng, column))], TOKENS["BIGINT"][1]
    return TOKENS[
        layout.time_formats[0] if column.kind == "TIMESTAMP_NTZ" else column.kind
    ]


def _generate_valid_tokens(rng, layout):
    return [
        (
            ""
            if not column.required and rng.random() < 0.2
            else rng.choice(_tokens(rng, column, layout)[0])
        )
        for column in layout.table.columns
    ]


def _generate_valid_record(rng, layout, truncate=False):
    tokens = _generate_valid_tokens(rng, layout)
    if layout.fill_missing and (truncate or rng.random() < 0.2):
        tokens = tokens[
            : rng.randrange(sum(c.required for c in layout.table.columns), len(tokens))
        ]
    return layout.delimiter.join(tokens)


def _generate_malformed_record(rng, layout):
    tokens = _generate_valid_tokens(rng, layout)
    for position in rng.sample(range(len(tokens)), rng.choice([1, 1, 2])):
        invalid = _tokens(rng, layout.table.columns[position], layout)[1]
        tokens[position] = rng.choice(
            rng.choice([invalid, invalid, invalid, ["", "", '"open', '"a"b']])
        )
    return layout.delimiter.join(
        rng.choice([tokens] * 5 + [tokens[:3], [*tokens, ""], [" "]])
    )


def _generate_landed_files(rng):
    files = []
    for delivery in range(14):
        for layout in tickets.LAYOUTS:
            error_limit = max(layout.max_errors, 1)
            num_malformed = (
                rng.choice([0, 0, error_limit - 1, error_limit, error_limit + 9])
                if delivery > 3
                else 0
            )
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]) if delivery > 1 else 1):
                files.append(
                    (
                        delivery,
                        layout.file_name,
                        generate_file_text(
                            rng, layout, rng.randrange(9), num_malformed
                        ),
                    )
                )
    year_first_record = "1\t2\t3\t4\t5\t6\t7\t8\t9\t2008-03-09 02:30:00\n"
    events_file = tickets.EVENTS_FILE.file_name
    files += [
        (
            14,
            events_file,
            'h"\r\n1|1|1|1|"a\r\n\n""b\r"|\n\n2|1|1|1|c"d\r3|1|1|1|"e|\n"',
        ),
        (14, events_file, 'h\n1|1|1|1|fine\n2|1|1|1|"never\nclosed\n'),
        (14, events_file, 'h\n1|1|1|1|"two\nlines"x\n'),
        (
            14,
            tickets.SALES_FILE.file_name,
            f"h\n{year_first_record * 120}junk\n9\t9\t9\t9\t9\t9\t9\t\t\t",
        ),
        (15, events_file, ""),
        (15, tickets.SALES_FILE.file_name, ""),
        (15, tickets.USERS_FILE.file_name, "\ufeff"),
        (15, tickets.VENUES_FILE.file_name, "\n\r\n"),
        (16, tickets.VENUES_FILE.file_name, "h\n1|waits\n"),
        (16, "_SUCCESS", ""),
        (16, "Sales_Tab.TXT", f"h\n{year_first_record}"),
    ]
    files += [
        (rng.choice([delivery, 17]), name, text) for delivery, name, text in files[::6]
    ]
    ids = rng.sample(range(-5, 1000), len(files))
    return [
        (
            file_id,
            ["a", "A", "a "][delivery % 3],
            f"inbox/{delivery}",
            name,
            rng.choice(TIMES),
            text,
        )
        for file_id, (delivery, name, text) in zip(ids, files)
    ]


def _generate_expected_files(rng, landed):
    paths = [
        (f"inbox/{n}", layout.file_name)
        for n in (*range(9), 99)
        for layout in tickets.LAYOUTS
    ]
    paths += [(row[2], row[3]) for row in landed[::3]] + [("inbox/16", "_SUCCESS")]
    return [(*path, rng.choice([None, *TIMES[::5]])) for path in paths + paths[::4]]


def _generate_archives(rng):
    def generate_members():
        num_malformed = rng.choice([0, 0, 3, 130])
        return [
            (layout.file_name, generate_file_text(rng, layout, 5, num_malformed))
            for layout in tickets.LAYOUTS
        ]

    extra_members = [
        ("docs/", ""),
        ("docs/über sicht%20[1].txt", "x"),
        ("_done", ""),
        ("seal.gz", bytes(range(256))),
        ("a..b", "x"),
        *((name, "x") for name in ("../up", "/root", "docs/../../up", "..")),
    ]
    uncompressed_zip = zip_bytes(
        ("a", "intact"),
        ("b", "payload"),
        ("b", "again"),
        compression=zipfile.ZIP_STORED,
    )
    contents = [zip_bytes(*generate_members()) for _ in range(6)]
    contents += [
        contents[0],
        zip_bytes(*generate_members(), *extra_members, *generate_members()),
        zip_bytes(
            *(m for m in generate_members() if m[0] != tickets.EVENTS_FILE.file_name)
        ),
        zip_bytes(*((f"nested/{name}", text) for name, text in generate_members())),
        uncompressed_zip.replace(b"payload", b"PAYLOAD"),
        contents[1][:-40],
        zip_bytes(),
        b"",
        b"not an archive",
    ]
    senders = ["a", "a", "A", "../b", ""]
    return [
        (n, rng.choice(senders), f"{n}.zip", rng.choice(TIMES[:3]), content)
        for n, content in enumerate(contents, start=-1)
    ]


def _generate_load_errors(rng):
    rows = []
    for query_id in range(40):
        table_id = rng.choice([1, 1, 2, 3, 4, 7, 8])
        start_time = rng.choice(TIMES)
        for _ in range(rng.choice([1, 4, 5, 6, 30])):
            rows.append(
                (
                    table_id if rng.random() < 0.9 else 3,
                    query_id,
                    start_time if rng.random() < 0.9 else rng.choice(TIMES),
                    rng.choice(["f", "f  ", " f", "F", "f\t", "\xa0f"]),
                    rng.randrange(2, 14),
                    rng.choice([None, "listid", "listid  ", "dateid"]),
                    rng.choice([1, 2, 3, 10]),
                    rng.choice([None, "why", "why  ", "\twhy"]),
                )
            )
    return rows + rows[::6]
