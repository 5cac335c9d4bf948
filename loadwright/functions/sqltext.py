"""Helpers for safely building Spark SQL strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Constant = str | int | bool | None


def literal(value: Constant) -> str:
    """Convert a Python constant to a SQL literal."""
    if value is None:
        return "NULL"
    if not isinstance(value, str):
        return str(value)
    # "${" is escaped because Spark would substitute a session variable for it.
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def array_literal(values: Iterable[Constant]) -> str:
    """Convert Python constants to a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive select expression so downstream filters and columns do not recompute it.

    Spark inlines a regular projection into downstream filters, but not the output of a generator.
    """
    return f"explode(array({expression}))"


def case_when(branches: Iterable[tuple[str, object]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from (condition, result) pairs; the first true condition applies."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def full_match(text: str, pattern: str) -> str:
    """Build a predicate that checks whether `text` fully matches a Java regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def map_lookup(key: str, mapping: Mapping[Constant, Constant]) -> Column:
    """Look up the SQL expression `key` in `mapping`, yielding null if there is no match."""
    return F.expr(
        case_when((f"{key} = {literal(k)}", literal(v)) for k, v in mapping.items())
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Constant]], *column_names: str
) -> DataFrame:
    """Create a small, single-partition DataFrame from SQL literals, without a Python worker."""
    values = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT inline(array({values}))").toDF(*column_names)
