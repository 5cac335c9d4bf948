"""Profiling of id columns: duplicates, skew and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.functions.sqltext import create_literal_df, map_lookup
from loadwright.operators.duplicates import PROFILE_MEASURES, build_profile_sql
from loadwright.operators.joins import materialize_join_side, union_all
from loadwright.operators.versions import concat_matching_names
from loadwright.plans import trial
from loadwright.session import run_concurrently
from loadwright.sources.tables import read_tables
from loadwright.specs import ForeignKey, TableSpec
from loadwright.storage.results import ResultStore
from loadwright.storage.scratch import scratch_folder
from loadwright.tickets import EVENTS, FOREIGN_KEYS, LISTINGS, SALES, TABLES, USERS

Tables = Mapping[TableSpec, DataFrame]
Keys = Sequence[tuple[TableSpec, str]]


def submit_profile(store: ResultStore, table_name: str, key: str) -> str:
    """Run the duplicate profile of a column and return the statement id of the stored result."""
    return store.execute(build_profile_sql(table_name, key))


def get_id_columns(tables: Tables) -> Keys:
    return [
        (table, c.name) for table in tables for c in table.columns if c.kind == "BIGINT"
    ]


def count_key_values(tables: Tables, keys: Keys) -> DataFrame:
    """Count the rows per `key` (an index into `keys`) and non-null `value` as `rows_count`."""
    return (
        _unpivot_keys(tables, keys)
        .groupBy("key", "value")
        .agg(F.count("*").alias("rows_count"))
    )


def profile_duplicates(tables: Tables, keys: Keys) -> DataFrame:
    """Compute the duplicate profile of each key column."""
    profiles = (
        count_key_values(tables, keys)
        .groupBy("key")
        .agg(*map(F.expr, PROFILE_MEASURES))
    )
    named_profiles = (
        _key_names(profiles, keys).join(profiles, "key", "left").drop("key")
    )
    return named_profiles.fillna(0, ["id_count", "duplicate_id_count"])


def compute_skew_histogram(tables: Tables, keys: Keys) -> DataFrame:
    """Count each key's values and rows in power-of-two bins (1, 2, 4, ... rows per value)."""
    band = F.expr("shiftleft(1L, length(bin(rows_count)) - 1) AS band")
    by_frequency = count_key_values(tables, keys).groupBy("key", "rows_count")
    histogram = (
        by_frequency.agg(F.count("*").alias("values"), F.min("value").alias("least"))
        .groupBy("key", band)
        .agg(
            F.sum("values").alias("value_count"),
            F.sum(F.col("values") * F.col("rows_count")).alias("row_count"),
            F.max_by("least", "rows_count").alias("top_value"),
            F.max("rows_count").alias("top_rows"),
        )
    )
    row_share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy("key"))
    return histogram.join(_key_names(histogram, keys), "key").select(
        "table_name",
        "column_name",
        "band",
        "value_count",
        "row_count",
        row_share.alias("row_share"),
        "top_value",
        "top_rows",
    )


def count_orphans(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Count the rows and distinct values of each foreign key that have no matching parent id.

    Rows are pre-aggregated by value, so only distinct values are joined.
    """
    parents = list(dict.fromkeys(fk.parent for fk in foreign_keys))
    parent_ids = (
        _unpivot_keys(tables, [(parent, parent.id_column) for parent in parents])
        .distinct()
        .selectExpr("key AS parent", "value", "true AS found")
    )
    parent_index_by_key = {
        i: parents.index(fk.parent) for i, fk in enumerate(foreign_keys)
    }
    totals = (
        count_key_values(tables, [(fk.table, fk.column) for fk in foreign_keys])
        .withColumn("parent", map_lookup("key", parent_index_by_key))
        .join(parent_ids, ["parent", "value"], "left")
        .groupBy("key")
        .agg(
            F.expr("sum(rows_count) AS row_count"),
            F.expr("sum(IF(found, 0, rows_count)) AS orphan_rows"),
            F.expr("count_if(found IS NULL) AS orphan_ids"),
            F.expr("min(IF(found, NULL, value)) AS min_orphan_id"),
        )
    )
    key_names = create_literal_df(
        totals.sparkSession,
        [
            (i, fk.table.name, fk.column, fk.parent.name)
            for i, fk in enumerate(foreign_keys)
        ],
        "key",
        "table_name",
        "column_name",
        "parent_table",
    )
    named_totals = key_names.join(totals, "key", "left").drop("key")
    return named_totals.fillna(0, ["row_count", "orphan_rows", "orphan_ids"])


def compute_key_containment(tables: Tables) -> DataFrame:
    """Measure the containment of each id column's values in the ids of every other table.

    To avoid pairwise joins, a single aggregation builds a bitmask of the columns each value occurs
    in. All overlaps are then derived from the count of each mask.
    """
    keys = get_id_columns(tables)
    mask_words = (
        F.expr(f"bit_or(IF(key DIV 64 = {word_index}, shiftleft(1L, key % 64), 0L))")
        for word_index in range(len(keys) // 64 + 1)
    )
    parents = {
        i: table for i, (table, column) in enumerate(keys) if column == table.id_column
    }
    mask_counts = (
        _unpivot_keys(tables, keys)
        .groupBy("value")
        .agg(F.array(*mask_words).alias("mask"))
        .groupBy("mask")
        .count()
        .withColumn("key", F.expr(f"explode(sequence(0, {len(keys) - 1}))"))
        .filter("getbit(mask[key DIV 64], key % 64) = 1")
    )
    # One row per key, holding its overlap with every key. The self-overlap is its distinct count.
    bit_exprs = (f"getbit(mask[{i // 64}], {i % 64})" for i in range(len(keys)))
    overlap_array = F.array(*(F.expr(f"sum(count * {bit})") for bit in bit_exprs))
    overlaps = mask_counts.groupBy("key").agg(overlap_array.alias("shared"))
    candidate_pairs = [
        (key_index, parent_index, table.name, column, parent_table.name)
        for key_index, (table, column) in enumerate(keys)
        for parent_index, parent_table in parents.items()
        if parent_table != table
    ]
    name_columns = ("table_name", "column_name", "parent_table")
    return (
        create_literal_df(
            mask_counts.sparkSession, candidate_pairs, "key", "parent", *name_columns
        )
        .join(overlaps, "key", "left")
        .join(overlaps.toDF("parent", "of_parent"), "parent", "left")
        .selectExpr(
            *name_columns,
            "coalesce(shared[key], 0) AS distinct_values",
            "coalesce(shared[parent], 0) AS shared_values",
            "try_divide(shared[parent], shared[key]) AS containment",
            "try_divide(coalesce(shared[parent], 0), of_parent[parent]) AS coverage",
        )
    )


def id_conflicts(rows: DataFrame) -> DataFrame:
    """Return the row count, version count and differing columns per duplicate id (first column).

    Ids are counted first, so full rows are compared only for duplicate ids.
    """
    key, *value_columns = rows.columns
    duplicate_ids = rows.groupBy(key).count().filter("count > 1").select(key)
    versions = (
        rows.join(materialize_join_side(duplicate_ids), key, "semi")
        .groupBy(*rows.columns)
        .count()
    )
    conflict_conditions = {
        name: F.expr(
            f"min(`{name}`) != max(`{name}`) OR count(`{name}`) NOT IN (0, count(*))"
        )
        for name in value_columns
    }
    return versions.groupBy(F.col(key).alias("id")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("versions"),
        concat_matching_names(conflict_conditions).alias("differing_columns"),
    )


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile duplicate seller ids in the listings, store the result and fetch it by statement id.

    Returns one row with the number of distinct and duplicate ids and the row count of each.
    """
    table_name = trial.create_warehouse_with_external_tables(
        spark, data_dir, LISTINGS
    ).qualified(LISTINGS.name)
    store = ResultStore(spark, scratch_folder(spark, "results"))
    return store.fetch(submit_profile(store, table_name, "sellerid"))


def duplicate_profile_all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the duplicate profile on every id column of the seven tables."""
    tables = read_tables(spark, data_dir, TABLES)
    return profile_duplicates(tables, get_id_columns(tables))


def distribution_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the skew of each candidate distribution key of the listings and sales.

    Returns a power-of-two frequency histogram per key, with each bin's row share and top value.
    """
    tables = read_tables(spark, data_dir, (LISTINGS, SALES))
    return compute_skew_histogram(
        tables, [key for key in get_id_columns(tables) if key != (SALES, "salesid")]
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign key values, which can occur because tables load independently.

    Returns one row per foreign key, with its counts of orphaned rows and distinct missing ids.
    """
    return count_orphans(read_tables(spark, data_dir, TABLES), FOREIGN_KEYS)


def discover_key_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign key relationships from the values of the id columns.

    For each column and candidate parent table, returns the fraction of the column's values found
    in the table's ids (`containment`) and the fraction of those ids it references (`coverage`).
    """
    return compute_key_containment(read_tables(spark, data_dir, TABLES))


def repeated_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids in the large tables, distinguishing exact duplicates from conflicts."""
    tables = read_tables(spark, data_dir, (USERS, EVENTS, LISTINGS, SALES))
    return union_all(
        conflicts.select(F.lit(table.name).alias("table_name"), "*")
        for table, conflicts in zip(
            tables, run_concurrently(spark, id_conflicts, tables.values())
        )
    )


def _unpivot_keys(tables: Tables, keys: Keys) -> DataFrame:
    """Unpivot the key columns into non-null (`key`, `value`) rows, scanning each table once."""
    dfs = []
    for table, indexed_keys in groupby(enumerate(keys), lambda entry: entry[1][0]):
        pairs = [f"{i}, bigint(`{column}`)" for i, (_, column) in indexed_keys]
        stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (key, value)"
        dfs.append(tables[table].selectExpr(stack_expr))
    return union_all(dfs).filter("value IS NOT NULL")


def _key_names(df: DataFrame, keys: Keys) -> DataFrame:
    names = [(i, table.name, column) for i, (table, column) in enumerate(keys)]
    return create_literal_df(df.sparkSession, names, "key", "table_name", "column_name")
