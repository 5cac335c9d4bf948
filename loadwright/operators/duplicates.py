"""Duplicate profiling: four metrics that describe duplication in a key column.

    id_count             number of distinct values
    duplicate_id_count   number of values that appear in more than one row
    total_row_count      number of rows profiled
    duplicate_row_count  number of rows with a duplicated value, including first occurrences

All four metrics exclude null keys. Empty input yields 0, 0, null, null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.specs import require_plain_name

# These aggregates expect one row per key value, with its row count in `rows_count`.
PROFILE_MEASURES = (
    "count(*) AS id_count",
    "count_if(rows_count > 1) AS duplicate_id_count",
    "sum(rows_count) AS total_row_count",
    "sum(rows_count) - count_if(rows_count = 1) AS duplicate_row_count",
)


def build_profile_sql(table_name: str, key: str) -> str:
    """Build the SQL query for the exact duplicate profile of a table column."""
    require_plain_name(key)
    return f"""
        SELECT {", ".join(PROFILE_MEASURES)}
        FROM (
            SELECT count(*) AS rows_count
            FROM {table_name}
            WHERE `{key}` IS NOT NULL
            GROUP BY `{key}`
        )
    """


def estimate_duplicate_profile(
    df: DataFrame, key: str, sample_size: int = 50_000
) -> DataFrame:
    """Estimate the duplicate profile from about `sample_size` distinct keys, at any cardinality.

    Keys are sampled by hash, so all rows of a sampled key are included. Duplicate rows are
    estimated as total rows minus unique rows, which holds even if the sample misses a hot key with
    most of the rows. The standard error is about 1 / sqrt(sample_size) of the distinct key count.
    """
    keys = df.select(key).dropna()
    row_count, distinct_count = keys.agg(
        F.count("*"), F.approx_count_distinct(key)
    ).first()
    scale_factor = max(1, distinct_count // sample_size)
    counts = (
        keys.filter(F.pmod(F.xxhash64(key), F.lit(scale_factor)) == 0)
        .groupBy(key)
        .count()
    )
    unique_count, duplicate_count = (
        F.count_if(F.expr(predicate)) * scale_factor
        for predicate in ("count = 1", "count > 1")
    )
    exact_total = F.lit(row_count or None).cast("long")
    return counts.agg(
        (unique_count + duplicate_count).alias("id_count"),
        duplicate_count.alias("duplicate_id_count"),
        exact_total.alias("total_row_count"),
        (exact_total - F.least(unique_count, exact_total)).alias("duplicate_row_count"),
    )
