"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Slice size for running totals, kept small because rows may contain full document texts.
DOCUMENTS_PER_SLICE = 64

_MAX_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return `text`, replacing null with an empty string."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def id_nulls_last() -> Column:
    """Return `doc_id` as a non-null sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))


def document_key() -> Column:
    """Build a sort key on id, with the text hash as tiebreaker. Only duplicates share a key."""
    return F.struct(id_nulls_last().alias("id"), F.xxhash64("text").alias("text_hash"))


def pack_row() -> Column:
    """Pack all columns into a single `row` struct to avoid column name collisions."""
    return F.struct("*").alias("row")


def unpack_row(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the struct from `pack_row` and add `new_columns`, replacing any of the same name."""
    original = {
        name.lower(): F.col("row")[name].alias(name)
        for name in _packed_column_names(packed_df)
    }
    added = {name.lower(): column.alias(name) for name, column in new_columns.items()}
    return packed_df.select(*(original | added).values())


def random_sort_key(df: DataFrame, seed: int) -> Column:
    """Build a unique sort key that puts rows in a pseudorandom order determined by `seed`.

    Physical row position only breaks ties between rows that match on every hashable column.
    """
    hashable_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.struct(
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        F.xxhash64(F.lit(seed), *hashable_columns).alias("content"),
        F.monotonically_increasing_id().alias("copy"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), body)[0]


def index_array(count: Column) -> Column:
    """Return the array [0, 1, ..., `count` - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def _packed_column_names(packed_df: DataFrame) -> list[str]:
    return packed_df.schema["row"].dataType.names
