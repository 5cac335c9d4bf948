"""Parse table schemas and file layouts from a TOML config file.

    [orders]
    file_name = "orders.csv"
    delimiter = ","
    max_errors = 10
    dist_key = "order_id"
    parents = { customer_id = "customers" }

    [orders.columns]
    order_id = { type = "BIGINT", required = true }
    customer_id = "BIGINT"
    gift = { type = "BOOLEAN", default = "false" }

Besides `columns`, `dist_key`, `sort_key` and `parents`, a table accepts the `FileLayout` options.
"""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from loadwright.functions.fields import token_pattern
from loadwright.specs import ColumnSpec, FileLayout, ForeignKey, TableSpec


class ConfigError(ValueError):
    """Raised when the configuration is invalid. The message gives the location and cause."""


@dataclass(frozen=True)
class WarehouseConfig:
    """A warehouse's tables, with their file layouts and foreign keys."""

    layouts: tuple[FileLayout, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def tables(self) -> list[TableSpec]:
        return [layout.table for layout in self.layouts]

    def layout_of(self, table_name: str) -> FileLayout:
        """Return a table's file layout, or raise ConfigError if the table is unknown."""
        for layout in self.layouts:
            if layout.table.name == table_name:
                return layout
        known_tables = ", ".join(table.name for table in self.tables)
        raise ConfigError(
            f"no table named {table_name} is declared, only {known_tables}"
        )


def read_declarations(path: str | Path) -> WarehouseConfig:
    """Read and validate a TOML config file on the machine that submits the job."""
    try:
        sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"{path}: {error}") from error
    if not sections:
        raise ConfigError(f"{path} declares no table")

    layouts, parent_refs = [], []
    for name, section in sections.items():
        try:
            options = dict(section)
            parent_refs += [
                (name, *ref) for ref in dict(options.pop("parents", {})).items()
            ]
            layouts.append(_parse_layout(name, **options))
        except (TypeError, ValueError) as error:
            raise ConfigError(f"{path}, table {name}: {error}") from error

    config = WarehouseConfig(tuple(layouts))
    foreign_keys = []
    for name, column, parent in parent_refs:
        table = config.layout_of(name).table
        if column not in table.names:
            raise ConfigError(f"{path}, table {name}: there is no column {column}")
        foreign_keys.append(ForeignKey(table, column, config.layout_of(parent).table))
    return WarehouseConfig(config.layouts, tuple(foreign_keys))


def _parse_layout(
    name: str,
    columns: dict[str, Any],
    dist_key: str | None = None,
    sort_key: str | None = None,
    **options: Any,
) -> FileLayout:
    specs = tuple(
        _parse_column(column, definition)
        for column, definition in dict(columns).items()
    )
    if "time_formats" in options:
        options["time_formats"] = tuple(options["time_formats"])
    layout = FileLayout(table=TableSpec(name, specs, dist_key, sort_key), **options)
    for column in specs:
        # Fail early: building the pattern raises on an unsupported type or time format.
        token_pattern(column, layout)
    return layout


def _parse_column(name: str, definition: str | dict[str, Any]) -> ColumnSpec:
    options = {"type": definition} if isinstance(definition, str) else dict(definition)
    return ColumnSpec(name, options.pop("type", ""), **options)
