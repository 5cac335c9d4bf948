"""Validation patterns and casts for each supported column type.

Spark's casts are too lenient for a load: they accept '2008' as a date, '1e3' as a decimal and tabs
around a number. Valid values are therefore defined by regexes, which also cover ranges and leap
years. Combined, a table's patterns validate a record in one match, without splitting or casting.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from loadwright.functions.sqltext import case_when, literal, full_match
from loadwright.specs import INTEGER_LIMITS, ISO_DATE, ISO_TIME, ColumnSpec

# Accepted boolean literals, case-insensitive.
_BOOLEAN = "(?i:true|false|yes|no|t|f|y|n|1|0)"

# Patterns for valid date and time fields, keyed by format letter. "_" is a placeholder for a
# leading zero, which is required for a doubled letter and optional for a single letter.
_YEAR = "(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_DATE_FIELD_PATTERNS = (
    {"y": _YEAR, "M": "1[0-2]|_[1-9]", "d": "1[0-9]|2[0-8]|_[1-9]"},
    {"y": _YEAR, "M": "1[0-2]|_[13-9]", "d": "29|30"},
    {"y": _YEAR, "M": "1[02]|_[13578]", "d": "31"},
    {"y": f"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00", "M": "_2", "d": "29"},
)
_TIME_FIELD_PATTERNS = {
    "H": "1[0-9]|2[0-3]|_[0-9]",
    "m": "[1-5][0-9]|_[0-9]",
    "s": "[1-5][0-9]|_[0-9]",
}
_FORMAT_PART = re.compile(
    r"(yyyy|MM?|dd?|HH?|mm?|ss?|S{1,6})|'([^']+)'|([^A-Za-z'\[\]{}#])"
)


def value_pattern(column: ColumnSpec, time_formats: Sequence[str]) -> str:
    """Build a regex that matches exactly the valid values of a non-text column."""
    if column.kind in INTEGER_LIMITS:
        limit = INTEGER_LIMITS[column.kind]
        return rf" *+(?:\+?{_integer_range_pattern(limit)}|-{_integer_range_pattern(limit + 1)}) *+"
    if column.kind == "DECIMAL":
        return f" *+{_decimal_pattern(column.precision, column.scale)} *+"
    if column.kind == "BOOLEAN":
        return f" *+{_BOOLEAN} *+"
    if column.kind == "DATE":
        return time_pattern(ISO_DATE)
    if column.kind == "TIMESTAMP_NTZ":
        return f"(?:{'|'.join(map(time_pattern, time_formats))})"
    raise ValueError(
        f"column {column.name}: {column.sql_type} cannot be loaded from text"
    )


def fast_value_pattern(column: ColumnSpec, time_formats: Sequence[str]) -> str:
    """Build a fast-path regex for common values: unsigned, unpadded and too short to overflow."""
    if column.kind in INTEGER_LIMITS:
        safe_digits = len(str(INTEGER_LIMITS[column.kind])) - 1
        return f"[0-9]{{1,{safe_digits}}}+"
    if column.kind == "DECIMAL" and 0 < column.scale < column.precision:
        integer_part = f"[0-9]{{1,{column.precision - column.scale}}}+"
        return rf"{integer_part}(?:\.[0-9]{{1,{column.scale}}}+)?+"
    return _BOOLEAN if column.kind == "BOOLEAN" else value_pattern(column, time_formats)


def time_pattern(time_format: str) -> str:
    """A pattern for the existing times in a Spark datetime format such as 'M/d/yyyy H:mm:ss'."""
    parts = _FORMAT_PART.findall(time_format)
    symbols = [letters[0] for letters, _, _ in parts if letters]
    if (
        _FORMAT_PART.sub("", time_format)
        or len(set(symbols)) < len(symbols)
        or set("yMd") - set(symbols)
    ):
        raise ValueError(
            f"{time_format!r} must have yyyy, M and d, and may have H, m, s and S"
        )

    def build_pattern(field_patterns: dict[str, str]) -> str:
        pattern = ""
        for letters, quoted_text, separator in parts:
            if letters.startswith("S"):
                pattern += f"[0-9]{{{len(letters)}}}"
            elif letters:
                leading_zero = "0" if len(letters) > 1 else "0?"
                pattern += (
                    f"(?:{field_patterns[letters[0]].replace('_', leading_zero)})"
                )
            else:
                pattern += re.escape(quoted_text or separator)
        return pattern

    return f"(?:{'|'.join(build_pattern(date_fields | _TIME_FIELD_PATTERNS) for date_fields in _DATE_FIELD_PATTERNS)})"


def cast_to_column_type(
    text: str, column: ColumnSpec, time_formats: Sequence[str] = (ISO_TIME,)
) -> str:
    """Cast validated `text` to the column's type, without any time zone conversion."""
    if column.kind == "CHAR":
        return f"rpad({text}, {column.width}, ' ')"
    if column.kind == "VARCHAR":
        return f"substring({text}, 1, {column.width})"
    if column.kind != "TIMESTAMP_NTZ":
        return f"CAST({text} AS {column.sql_type})"

    def parse_timestamp(time_format: str) -> str:
        if (
            time_format.rstrip("S") in (ISO_TIME, f"{ISO_TIME}.")
            and "sS" not in time_format
        ):
            return f"CAST({text} AS TIMESTAMP_NTZ)"
        return f"to_timestamp_ntz({text}, {literal(time_format)})"

    *formats, fallback = time_formats
    return case_when(
        ((full_match(text, time_pattern(f)), parse_timestamp(f)) for f in formats),
        parse_timestamp(fallback),
    )


def _integer_range_pattern(limit: int) -> str:
    """Build a regex for the integers from 0 to `limit`, inclusive.

    A number is below the limit if it has fewer digits or its first differing digit is lower.
    """
    digits = str(limit)
    below_limit_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"(?=[0-9])0*+(?:[0-9]{{0,{len(digits) - 1}}}+|{'|'.join(below_limit_patterns)}|{digits})"


def _decimal_pattern(precision: int, scale: int) -> str:
    """Build a regex for numbers that fit DECIMAL(precision, scale) after HALF_UP rounding."""
    integer_digits = precision - scale
    rounding_overflow = rf"0*9{{{integer_digits}}}\.9{{{scale}}}[5-9]"
    return rf"[+-]?(?=[0-9])(?!{rounding_overflow})0*+[0-9]{{0,{integer_digits}}}+(?:\.[0-9]++)?+"
