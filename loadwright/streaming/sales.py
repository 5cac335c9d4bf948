"""Streaming sales jobs: continuous export, and detecting tickets sold soon after being listed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import balanced_join, filter_by_keys, union_all
from loadwright.specs import TableSpec, columns
from loadwright.storage.exports import export_rows, read_export, require_complete
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import scratch_folder
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming.distinct import track_row_counts, unseen
from loadwright.streaming.runner import (
    process_available_batches,
    commit_batches_once,
    stream_for_state,
    read_table_stream,
)
from loadwright.tickets import LISTINGS, SALES

QUICK_SALES = TableSpec(
    "quick_sales",
    columns(
        listid="BIGINT",
        salesid="BIGINT",
        sellerid="BIGINT",
        priceperticket="DECIMAL(8,2)",
        listtime="TIMESTAMP_NTZ",
        saletime="TIMESTAMP_NTZ",
    ),
)

# Listings and sales are joined within time buckets (`slot`) of this many hours.
SLOT_HOURS = 6

# Rows buffered for future matches. They are never evicted, as a match can arrive arbitrarily late.
BUFFERED_LISTINGS = TableSpec(
    "quick_sale_listings",
    columns(
        listid="BIGINT",
        slot="BIGINT",
        sellerid="BIGINT",
        priceperticket="DECIMAL(8,2)",
        listtime="TIMESTAMP_NTZ",
    ),
    sort_key="slot",
)
BUFFERED_SALES = TableSpec(
    "quick_sale_sales",
    columns(listid="BIGINT", slot="BIGINT", salesid="BIGINT", saletime="TIMESTAMP_NTZ"),
    sort_key="slot",
)

_DEADLINE = "listtime + INTERVAL 1 HOUR"

# In a batch, each side has nulls in the other side's columns. Spark does not push TIMESTAMP_NTZ
# filters down to Parquet, so the id predicate is needed for a scan to skip the other side's files.
_IS_LISTING = "listtime IS NOT NULL AND salesid IS NULL"
_IS_SALE = "saletime IS NOT NULL AND sellerid IS NULL"


def export_distinct(stream: DataFrame, folder: str) -> None:
    """Deduplicate a stream and export each row once, to `<folder>/batch=<n>/`.

    Each batch folder is published atomically and never rewritten.
    """
    export_dir = Folder(stream.sparkSession, folder)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        target = export_dir / f"batch={batch_id}"
        if target.exists():
            require_complete(target)
            # A replayed batch must still be evaluated to update the state store.
            batch.write.mode("append").format("noop").save()
        else:
            export_rows(unseen(batch), target.path)

    process_available_batches(
        track_row_counts(stream), f"{export_dir.path}/_checkpoint", on_batch, "update"
    )


def match_quick_sales(
    warehouse: Warehouse, listings: DataFrame, sales: DataFrame
) -> None:
    """Join listings to their sales within the next hour and append the matches to `quick_sales`.

    Each batch appends the matches that involve at least one new row. Rows are buffered in tables
    rather than in stream-stream join state, which would permanently assign all sales of a listing
    to one task. Adding a time bucket to the join key avoids comparing rows that are far apart in
    time, and lets a batch read only the buffered rows in the affected buckets.
    """

    def read_buffered_rows(new_rows: DataFrame, table: TableSpec) -> DataFrame:
        return filter_by_keys(warehouse.read(table), new_rows.select("slot"))

    def commit_batch(batch: DataFrame, label: str) -> None:
        new_listings = batch.filter(_IS_LISTING).select(*BUFFERED_LISTINGS.names)
        new_sales = batch.filter(_IS_SALE).select(*BUFFERED_SALES.names)
        join_inputs = [(new_listings, new_sales)]
        if warehouse.has_rows(BUFFERED_LISTINGS):
            old_sales = read_buffered_rows(new_listings, BUFFERED_SALES)
            old_listings = read_buffered_rows(new_sales, BUFFERED_LISTINGS)
            join_inputs = [
                (new_listings, old_sales.unionByName(new_sales)),
                (old_listings, new_sales),
            ]
        pairs = union_all(
            balanced_join(left, right, "listid", "slot") for left, right in join_inputs
        )
        matches = pairs.filter(f"saletime >= listtime AND saletime <= {_DEADLINE}")
        warehouse.commit(
            append={
                QUICK_SALES: matches,
                BUFFERED_LISTINGS: new_listings,
                BUFFERED_SALES: new_sales,
            },
            labels=[label],
        )

    # Replicate each listing into every time bucket that its one-hour window overlaps.
    slots = F.expr(
        f"explode(sequence({_build_slot_expr('listtime')}, {_build_slot_expr(_DEADLINE)}))"
    )
    combined_stream = union_all(
        [
            listings.withColumn("slot", slots).select(*BUFFERED_LISTINGS.names),
            sales.withColumn("slot", F.expr(_build_slot_expr("saletime"))).select(
                *BUFFERED_SALES.names
            ),
        ]
    )
    commit_batches_once(warehouse, QUICK_SALES.name, combined_stream, commit_batch)


def stream_export_distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated sales as they are appended, and return the exported rows."""
    folder = scratch_folder(spark, "export")
    with stream_for_state(spark, data_dir, SALES) as sales:
        export_distinct(sales, folder)
    return read_export(spark, folder, sales.schema).drop("batch")


def stream_quick_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the listings and sales streams to find tickets sold within an hour of being listed.

    Rows may arrive out of order and arbitrarily late. Returns one row per matching pair.
    """
    warehouse = Warehouse.temporary(spark)
    listings, sales = (
        read_table_stream(spark, data_dir, table) for table in (LISTINGS, SALES)
    )
    match_quick_sales(warehouse, listings, sales)
    return warehouse.read(QUICK_SALES)


def _build_slot_expr(time: str) -> str:
    return (
        f"({time} - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL {SLOT_HOURS} HOUR"
    )
