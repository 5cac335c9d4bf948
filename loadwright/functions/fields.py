"""SQL expressions for splitting text into lines, records and fields.

A field that starts with a double quote is quoted: it may contain the delimiter, embedded quotes
are escaped by doubling, and it must close immediately before a delimiter or the end of the record.
Any other quote is literal text. Spark's CSV reader tolerates malformed quoting and cannot
distinguish too few fields from too many, so it cannot determine which records to reject.

A token is the raw text of a field, including its quotes. The patterns use possessive quantifiers,
which keep Java's regex engine from recursing once per character of a long field.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from loadwright.functions.sqltext import case_when, literal, full_match
from loadwright.functions.values import fast_value_pattern, value_pattern
from loadwright.specs import ColumnSpec, FileLayout

_LINE_END = r"(?:\r\n?|\n|\z)"
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'


def lines(text: str) -> str:
    """Split text into an array of lines on LF, CRLF or CR. A trailing line ending adds no line."""
    normalized = rf"replace(replace({text}, '\r\n', '\n'), '\r', '\n')"
    normalized = rf"IF(contains({text}, '\r'), {normalized}, {text})"
    terminator = rf"IF({text} = '' OR endswith({text}, '\n') OR endswith({text}, '\r'), '', '\n')"
    # Normalized text has no CR, so CR is a safe sentinel for the element after the last newline.
    return rf"array_remove(split(concat({normalized}, {terminator}, '\r'), '\n'), '\r')"


def first_line(text: str) -> str:
    """Extract the first line and strip any leading byte order mark, without splitting the rest."""
    line = rf"substring_index(substring_index({text}, '\n', 1), '\r', 1)"
    return rf"regexp_replace({line}, '^\uFEFF', '')"


def unterminated_line(text: str) -> str:
    """Extract the text after the last line ending, without splitting the rest."""
    return rf"substring_index(substring_index({text}, '\n', -1), '\r', -1)"


def split_multiline_records(text: str, layout: FileLayout) -> str:
    """Skip the header and split the text into records on line endings outside quoted fields.

    A record with an unclosed quote consumes the rest of the text.
    """
    sep = re.escape(layout.delimiter)
    field_pattern = rf'(?:{_QUOTED_FIELD_PREFIX}"?)?+[^{sep}\r\n]*+'
    unquoted_pattern = r'[^"\r\n]*+'
    record_pattern = rf"(?!\z)({unquoted_pattern}|{field_pattern}(?:{sep}{field_pattern})*+){_LINE_END}"
    header_pattern = rf"\A(?:[^\r\n]*+{_LINE_END}){{{layout.header_lines}}}+"
    body = f"regexp_replace({text}, {literal(header_pattern)}, '')"
    return f"regexp_extract_all({body}, {literal(record_pattern)}, 1)"


def tokens(record: str, delimiter: str, check_quoting: bool = True) -> str:
    """Split a record into a token array. With `check_quoting`, malformed quoting yields null."""
    sep = re.escape(delimiter)
    pattern = _any_token_pattern(delimiter)
    terminated = f"concat({record}, {literal(delimiter)})"
    has_valid_quoting = (
        full_match(record, f"{pattern}(?:{sep}{pattern})*+")
        if check_quoting
        else "true"
    )
    return case_when(
        [
            (f"NOT contains({record}, '\"')", f"split({record}, {literal(sep)})"),
            (
                has_valid_quoting,
                f"regexp_extract_all({terminated}, {literal(f'({pattern}){sep}')}, 1)",
            ),
        ]
    )


def quoted(text: str) -> str:
    """Wrap `text` in double quotes, escaping embedded quotes by doubling them."""
    return f"""concat('"', replace({text}, '"', '""'), '"')"""


def unquote(token: str) -> str:
    """Unquote a token. An empty token becomes null; a quoted empty token, the empty string."""
    inner = f"substring({token}, 2, length({token}) - 2)"
    return case_when(
        [
            (f"startswith({token}, '\"')", f"replace({inner}, '\"\"', '\"')"),
            (f"{token} != ''", token),
        ]
    )


def unquote_valid_token(token: str, column: ColumnSpec) -> str:
    """Unquote a token that is valid for `column`. Only text columns can have embedded quotes."""
    if column.is_text:
        return unquote(token)
    text = f"replace({token}, '\"', '')"
    return text if column.required else f"nullif({text}, '')"


def token_pattern(column: ColumnSpec, layout: FileLayout) -> str:
    """Build a regex for a column's valid tokens. Only trailing spaces may exceed its width."""
    if column.is_text:
        width = column.width or ""
        unquoted_pattern = f'(?!")[^{re.escape(layout.delimiter)}]{{1,{width}}}+ *+'
        quoted_pattern = f'(?:[^"]|""){{0,{width}}}+ *+'
    else:
        unquoted_pattern = quoted_pattern = value_pattern(column, layout.time_formats)
    return f'(?:{unquoted_pattern}|"{quoted_pattern}"{"" if column.required else "|"})'


def is_valid_record(record: str, layout: FileLayout) -> str:
    """Build a predicate that checks whether a record is valid for a layout.

    Most records use simple formatting, and a regex for just those runs about three times as fast
    as the exact one. The exact regex is therefore only a fallback for when the fast path fails.
    """
    fast_match = full_match(record, _record_pattern(layout, _fast_token_pattern))
    exact_match = full_match(record, _record_pattern(layout, token_pattern))
    return f"({fast_match} OR {exact_match})"


def count_leading_valid_fields(record: str, layout: FileLayout) -> str:
    """Count the consecutive valid fields at the start of a correctly quoted record."""
    sep = re.escape(layout.delimiter)
    prefix_pattern = ""
    for column in reversed(layout.table.columns):
        prefix_pattern = f"(?:{token_pattern(column, layout)}{sep}{prefix_pattern})?"
    terminated = f"concat({record}, {literal(layout.delimiter)})"
    valid_prefix = f"regexp_extract({terminated}, {literal(prefix_pattern)}, 0)"
    return f"regexp_count({valid_prefix}, {literal(_any_token_pattern(layout.delimiter) + sep)})"


def _fast_token_pattern(column: ColumnSpec, layout: FileLayout) -> str:
    """Build a fast-path regex for the simple, unquoted subset of `token_pattern`."""
    if column.is_text:
        length_bounds = f"{int(column.required)},{column.width or ''}"
        return f'[^"{re.escape(layout.delimiter)}]{{{length_bounds}}}+'
    pattern = fast_value_pattern(column, layout.time_formats)
    return pattern if column.required else f"(?:{pattern})?+"


def _record_pattern(
    layout: FileLayout, pattern_fn: Callable[[ColumnSpec, FileLayout], str]
) -> str:
    """Join column patterns into a record regex, making trailing fields optional where allowed."""
    first_column, *remaining_columns = layout.table.columns
    suffix, can_omit = "", layout.fill_missing
    for column in reversed(remaining_columns):
        can_omit = can_omit and not column.required
        suffix = re.escape(layout.delimiter) + pattern_fn(column, layout) + suffix
        suffix = f"(?:{suffix})?" if can_omit else suffix
    return pattern_fn(first_column, layout) + suffix


def _any_token_pattern(delimiter: str) -> str:
    return rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!")[^{re.escape(delimiter)}]*+)'
