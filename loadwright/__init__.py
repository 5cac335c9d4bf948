"""Validated loads, audits and exports of delimited data on Apache Spark."""

from loadwright.config import read_declarations
from loadwright.operators.loader import (
    Load,
    file_status,
    load_landed,
    load_paths,
    quarantine,
)
from loadwright.specs import (
    ColumnSpec,
    FileLayout,
    ForeignKey,
    TableSpec,
    columns,
    required,
)
from loadwright.storage.exports import export_layout, export_rows, read_export
from loadwright.storage.results import ResultStore
from loadwright.storage.warehouse import Warehouse

__all__ = [
    "ColumnSpec",
    "FileLayout",
    "ForeignKey",
    "Load",
    "ResultStore",
    "TableSpec",
    "Warehouse",
    "columns",
    "export_layout",
    "export_rows",
    "file_status",
    "load_landed",
    "load_paths",
    "quarantine",
    "read_declarations",
    "read_export",
    "required",
]
