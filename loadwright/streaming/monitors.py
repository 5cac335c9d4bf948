"""Streaming monitors for duplicate keys and for load errors per one-hour sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.sqltext import create_literal_df
from loadwright.plans.errorlog.causes import trimmed, with_table_names
from loadwright.sources.tables import LOAD_ERRORS, TABLE_REGISTRY, read_table
from loadwright.specs import TableSpec, columns, required
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.distinct import track_row_counts, summarize_row_counts, unseen
from loadwright.streaming.runner import commit_batches_once, stream_for_state
from loadwright.tickets import LISTINGS

_PROFILE_COLUMNS = (
    *required(id_count="BIGINT", duplicate_id_count="BIGINT"),
    *columns(total_row_count="BIGINT", duplicate_row_count="BIGINT"),
)

# The number of new errors in each batch, per window and load.
WINDOW_LOADS = TableSpec(
    "error_window_loads",
    required(
        table_name="STRING",
        window_start="TIMESTAMP_NTZ",
        window_end="TIMESTAMP_NTZ",
        query="BIGINT",
        errors="BIGINT",
    ),
)

_ERROR_WINDOWS = """
    SELECT table_name, window_start, window_end,
           sum(errors) AS errors, count(DISTINCT query) AS loads
    FROM error_window_loads
    GROUP BY ALL
"""


def watch_duplicates(
    warehouse: Warehouse, stream: DataFrame, key: str, name: str
) -> DataFrame:
    """After each batch of `stream`, publish the duplicate profile of `key` as the table `name`.

    Row counts per key are kept in streaming state. Each batch updates only its own keys and
    applies the resulting delta to the previous profile. Returns the published table.
    """
    profile = TableSpec(name, _PROFILE_COLUMNS)

    def publish_profile(delta: DataFrame, label: str) -> None:
        updated = _apply_profile_delta(warehouse.read(profile), delta)
        warehouse.commit(replace={profile: updated}, labels=[label])

    # Count each row under its own key and under a null key, which tracks the total row count.
    keys = stream.dropna(subset=key).select(
        F.explode(F.array(key, F.lit(None))).alias("key")
    )
    commit_batches_once(
        warehouse,
        name,
        track_row_counts(keys),
        publish_profile,
        "update",
        _compute_profile_delta,
    )
    if not warehouse.has_rows(profile):
        empty_profile = create_literal_df(
            warehouse.spark, [(0, 0, None, None)], *profile.names
        )
        warehouse.commit(replace={profile: empty_profile})
    return warehouse.read(profile)


def watch_errors(
    warehouse: Warehouse, errors: DataFrame, registry: DataFrame
) -> DataFrame:
    """Maintain the `error_windows` view: distinct errors and loads per table and sliding hour.

    Log rows are deduplicated using streaming state. Each batch appends its own counts without
    reading earlier ones. Returns the view.
    """

    def commit_batch(new_errors: DataFrame, label: str) -> None:
        counts = (
            with_table_names(new_errors, registry)
            .groupBy(
                "table_name", F.window("starttime", "1 hour", "15 minutes"), "query"
            )
            .count()
            .select("table_name", "window.start", "window.end", "query", "count")
        )
        warehouse.commit(
            append={WINDOW_LOADS: counts.toDF(*WINDOW_LOADS.names)}, labels=[label]
        )

    warehouse.create(WINDOW_LOADS)
    warehouse.create_view("error_windows", _ERROR_WINDOWS)
    error_keys = trimmed(errors).select(
        "tbl", "query", "starttime", "input", "line_number"
    )
    commit_batches_once(
        warehouse,
        "error_windows",
        track_row_counts(error_keys),
        commit_batch,
        "update",
        unseen,
    )
    return warehouse.sql("TABLE error_windows")


def stream_duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the duplicate profile of listing ids to detect duplicate loads early."""
    with stream_for_state(spark, data_dir, LISTINGS) as listings:
        return watch_duplicates(
            Warehouse.temporary(spark), listings, "listid", "listid_profile"
        )


def stream_error_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the error log in one-hour windows that slide every 15 minutes.

    Returns distinct error and load counts per table name and window, including late-arriving rows.
    """
    registry = read_table(spark, data_dir, TABLE_REGISTRY)
    with stream_for_state(spark, data_dir, LOAD_ERRORS) as errors:
        return watch_errors(Warehouse.temporary(spark), errors, registry)


def _compute_profile_delta(batch: DataFrame) -> DataFrame:
    """Count new ids, newly duplicated ids and cumulative rows from a `track_row_counts` batch."""
    return summarize_row_counts(batch).selectExpr(
        "count_if(key IS NOT NULL AND _earlier = 0) AS id_count",
        "count_if(key IS NOT NULL AND _earlier < 2 AND _total >= 2) AS duplicate_id_count",
        "max(_total) FILTER (WHERE key IS NULL) AS total_row_count",
    )


def _apply_profile_delta(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Apply a batch's `delta` to the previous profile, if any, and return the updated profile."""
    totals = delta.unionByName(previous.select(*delta.columns)).agg(
        F.sum("id_count").alias("id_count"),
        F.sum("duplicate_id_count").alias("duplicate_id_count"),
        F.max("total_row_count").alias("total_row_count"),
    )
    unique_row_count = F.col("id_count") - F.col("duplicate_id_count")
    return totals.withColumn(
        "duplicate_row_count", F.col("total_row_count") - unique_row_count
    )
