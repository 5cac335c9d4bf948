"""Specifications for tables and the delimited files loaded into them."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, replace
from typing import NamedTuple

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"

# Candidate delimiters to try when a file does not match its layout.
COMMON_DELIMITERS = ("|", "\t", ",", ";")

# Maximum value of each integer type, ordered from narrowest to widest.
INTEGER_LIMITS = {
    "TINYINT": 2**7 - 1,
    "SMALLINT": 2**15 - 1,
    "INT": 2**31 - 1,
    "BIGINT": 2**63 - 1,
}

_PLAIN_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. `sql_type` and `default` use Spark DDL syntax."""

    name: str
    sql_type: str
    required: bool = False
    default: str | None = None

    def __post_init__(self) -> None:
        require_plain_name(self.name)

    @property
    def kind(self) -> str:
        """The type without its parameters, such as DECIMAL for DECIMAL(8,2)."""
        return self.sql_type.partition("(")[0].upper()

    @property
    def is_text(self) -> bool:
        return self.kind in ("CHAR", "VARCHAR", "STRING")

    @property
    def width(self) -> int | None:
        """The maximum length of a CHAR or VARCHAR in code points; None for other types."""
        return self._parameter(0, 1) if self.kind in ("CHAR", "VARCHAR") else None

    @property
    def precision(self) -> int:
        """The total number of digits in a DECIMAL."""
        return self._parameter(0, 10)

    @property
    def scale(self) -> int:
        """The number of digits after the decimal point in a DECIMAL."""
        return self._parameter(1, 0)

    @property
    def frame_type(self) -> str:
        """The type used in DataFrames, where Spark does not allow CHAR or VARCHAR."""
        return "STRING" if self.is_text else self.sql_type

    @property
    def ddl(self) -> str:
        """The column definition for a CREATE TABLE statement."""
        constraint = " NOT NULL" if self.required else ""
        default = "" if self.default is None else f" DEFAULT {self.default}"
        return f"`{self.name}` {self.sql_type}{constraint}{default}"

    def _parameter(self, position: int, default: int) -> int:
        type_params = re.findall("[0-9]+", self.sql_type)
        return int(type_params[position]) if position < len(type_params) else default


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Rows are bucketed by `dist_key` and sorted by `sort_key` in each file."""

    name: str
    columns: tuple[ColumnSpec, ...]
    dist_key: str | None = None
    sort_key: str | None = None

    def __post_init__(self) -> None:
        require_plain_name(self.name)
        if not self.columns or len({name.lower() for name in self.names}) < len(
            self.columns
        ):
            raise ValueError(f"table {self.name} needs columns with distinct names")
        for key in (self.dist_key, self.sort_key):
            if key is not None and key not in self.names:
                raise ValueError(f"table {self.name} has no column {key}")

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def id_column(self) -> str:
        """The first column, which serves as the primary key. Uniqueness is not enforced."""
        return self.columns[0].name

    @property
    def schema(self) -> str:
        """The DataFrame schema as a DDL string."""
        return ", ".join(
            f"`{column.name}` {column.frame_type}" for column in self.columns
        )

    @property
    def table_id(self) -> int:
        """The id in the error log. It depends only on the name, so it is stable across rebuilds."""
        return int(
            hashlib.md5(self.name.encode(), usedforsecurity=False).hexdigest()[:15], 16
        )

    def extended(self, name: str, *columns: ColumnSpec) -> TableSpec:
        """Return a copy of this spec with the given name and `columns` appended."""
        return replace(self, name=name, columns=self.columns + columns)


@dataclass(frozen=True)
class FileLayout:
    """Parsing options for loading files named `file_name` into `table`.

    Attributes:
        delimiter: Field separator character.
        header_lines: Number of leading lines to skip, regardless of content.
        fill_missing: Pad records that have too few fields with nulls instead of rejecting them.
        time_formats: Accepted timestamp formats, tried in order.
        max_errors: Number of rejected records at which a file fails; 0 allows none.
        multiline: Allow quoted fields to span multiple lines.
    """

    file_name: str
    table: TableSpec
    delimiter: str = "|"
    header_lines: int = 1
    fill_missing: bool = False
    time_formats: tuple[str, ...] = (ISO_TIME,)
    max_errors: int = 0
    multiline: bool = False

    def __post_init__(self) -> None:
        reserved_chars = '"\r\n +-.' + "".join(self.time_formats)
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter in reserved_chars
        ):
            raise ValueError(
                "the delimiter must be one character that is no quote, no line end, "
                "and no part of a number or a time"
            )
        if self.header_lines < 0 or self.max_errors < 0:
            raise ValueError("header_lines and max_errors cannot be negative")
        if not self.time_formats:
            raise ValueError("at least one time format is needed")


class ForeignKey(NamedTuple):
    """An unenforced foreign key from `column` of `table` to the id column of `parent`."""

    table: TableSpec
    column: str
    parent: TableSpec


def columns(**sql_types: str) -> tuple[ColumnSpec, ...]:
    """Build nullable column specs from name=type arguments."""
    return tuple(ColumnSpec(name, sql_type) for name, sql_type in sql_types.items())


def required(**sql_types: str) -> tuple[ColumnSpec, ...]:
    """Build NOT NULL column specs from name=type arguments."""
    return tuple(
        ColumnSpec(name, sql_type, True) for name, sql_type in sql_types.items()
    )


def require_plain_name(name: str) -> None:
    """Raise ValueError if the name would need escaping in SQL or in a path."""
    if not _PLAIN_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
