"""DuckDB reference SQL that defines each query's expected results independently of Spark."""

from __future__ import annotations

from pathlib import Path


def load_expected_sql() -> dict[str, str]:
    """Return the contents of each `.sql` file in the package, keyed by query name."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
