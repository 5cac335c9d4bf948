"""Test that every query is documented and matches the DuckDB result of its `.sql` file, if any."""

import re
from pathlib import Path

import pytest

from loadwright.expected import load_expected_sql
from loadwright.queries import all_queries
from tests.support import assert_rows_equal

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE)) == set(
        all_queries()
    )


@pytest.mark.parametrize("name", load_expected_sql())
def test_query_matches_reference_sql(spark, data, name):
    expected = data.duckdb.sql(load_expected_sql()[name])
    actual = all_queries()[name](spark, data.dir)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    assert_rows_equal(actual, expected.fetchall())
