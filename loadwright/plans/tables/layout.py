"""Jobs that use or restore table layout: bucketing by distribution key and ordering by sort key."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import balanced_join, unbucket_if_skewed
from loadwright.operators.loader import traceable_label
from loadwright.plans import trial
from loadwright.sources.tables import read_table
from loadwright.specs import TableSpec
from loadwright.storage.scratch import materialize
from loadwright.storage.warehouse import Warehouse
from loadwright.tickets import CALENDAR, LISTINGS, SALES

# Without a distribution key, a table is globally sorted by its sort key across all its files.
SALES_BY_DATE = replace(SALES, dist_key=None)


def removed_rows_table_spec(table: TableSpec) -> TableSpec:
    """Return the spec of the archive table for rows that compaction removes from `table`."""
    return TableSpec(f"{table.name}_removed", table.columns)


def repack(
    warehouse: Warehouse, table: TableSpec, num_buckets: int | None = None
) -> None:
    """Merge the small files left by appends into sorted buckets without changing any rows.

    By default, `num_buckets` is derived from the current stored size. Tables with the same
    distribution key are also rewritten if their bucket count differs, so joins stay colocated.
    """
    warehouse.create(table)
    colocated = warehouse.colocated_with(table)
    num_buckets = num_buckets or warehouse.buckets_for(
        max(map(warehouse.stored_bytes, [table, *colocated]))
    )
    to_rebucket = [
        other
        for other in colocated
        if warehouse.buckets(other) not in (None, num_buckets)
    ]
    warehouse.commit(
        replace={spec: warehouse.read(spec) for spec in (table, *to_rebucket)},
        labels=[traceable_label(warehouse.last_commit + 1)],
        buckets=num_buckets,
    )


def compact(warehouse: Warehouse, table: TableSpec, newest_by: str) -> DataFrame:
    """Deduplicate a table by id, keeping the latest row by `newest_by` (the maximum row on ties).

    Removed rows are appended to the archive table in the same commit. Returns the retained rows,
    each with the number of `removed_rows` for its id.

    A single task sorts each bucket, so a table with oversized buckets is repacked first.
    """
    if warehouse.has_outgrown_buckets(table):
        repack(warehouse, table)
    key = table.id_column
    # Exact duplicates differ only in their storage location, so use it as the final tiebreaker.
    stored = warehouse.read(table).selectExpr(
        "*", "struct(xxhash64(_metadata.file_path), _metadata.row_index) AS place"
    )
    stored = unbucket_if_skewed(stored, key)
    order_by = [
        newest_by,
        *(name for name in table.names[1:] if name != newest_by),
        "place",
    ]
    deduplicated = materialize(
        stored.groupBy(key)
        .agg(
            F.max(F.struct(*order_by)).alias("row"),
            F.expr("count(*) - 1 AS removed_rows"),
        )
        .select(key, "row.*", "removed_rows")
    )
    duplicate_ids = deduplicated.filter("removed_rows > 0").selectExpr(
        key, "place AS kept_place"
    )
    removed = stored.join(duplicate_ids, key).filter("place != kept_place")
    warehouse.commit(
        append={removed_rows_table_spec(table): removed}, replace={table: deduplicated}
    )
    return deduplicated.select(*table.names, "removed_rows")


def join_sales_with_listings(warehouse: Warehouse) -> DataFrame:
    """Join the stored listings and sales on `listid` using a bucketed join."""
    listings = warehouse.read(LISTINGS).select(
        "listid",
        "sellerid",
        "numtickets",
        "priceperticket",
        F.expr("date(listtime) AS listed_on"),
    )
    sales = warehouse.read(SALES).select(
        "listid", "salesid", "qtysold", "pricepaid", F.expr("date(saletime) AS sold_on")
    )
    joined = balanced_join(listings, sales, "listid")
    days_to_sale = F.datediff("sold_on", "listed_on")
    return joined.withColumn("days_to_sale", days_to_sale).drop("listed_on", "sold_on")


def aggregate_sales_between(
    sales: DataFrame, calendar: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate sales by date id and event over an inclusive date range.

    The minimum and maximum date ids are pushed down to the scan as literals, so row groups outside
    the range are skipped when the table is sorted by `dateid`.
    """
    date_ids = calendar.filter(F.col("caldate").between(start_date, end_date)).select(
        "dateid"
    )
    min_date_id, max_date_id = date_ids.agg(F.min("dateid"), F.max("dateid")).first()
    return (
        sales.filter(F.col("dateid").between(F.lit(min_date_id), F.lit(max_date_id)))
        .join(date_ids, "dateid", "semi")
        .groupBy("dateid", "eventid")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("qtysold").alias("tickets"),
            F.sum("pricepaid").alias("revenue"),
        )
    )


def get_bucket_sizes(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Return file, byte and row counts per bucket. An unbucketed table yields a single row."""
    bucket = (
        F.regexp_extract("file_path", r"_(\d+)\.[^/]*$", 1)
        .try_cast("int")
        .alias("bucket")
    )
    return (
        get_file_key_ranges(warehouse, table)
        .groupBy(bucket)
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("row_count").alias("row_count"),
        )
    )


def get_file_key_ranges(warehouse: Warehouse, table: TableSpec) -> DataFrame:
    """Return each file's size, row count and sort key range (id range if there is no sort key)."""
    key = table.sort_key or table.id_column
    return (
        warehouse.read(table)
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(
            F.count("*").alias("row_count"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )
    )


def compact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listings table by id and archive the removed rows.

    Keeps the row with the latest `listtime`. Returns the retained rows with their `removed_rows`.
    """
    return compact(
        trial.create_warehouse_with_copies(spark, data_dir, LISTINGS),
        LISTINGS,
        newest_by="listtime",
    )


def colocated_listing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket listings and sales by their join key, and join each sale to its listing.

    Duplicate ids fan out. Returns one row per matching pair, with the days from listing to sale.
    """
    return join_sales_with_listings(
        trial.create_warehouse_with_copies(spark, data_dir, LISTINGS, SALES)
    )


def sorted_sales_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2008, 3, 1),
    end_date: date = date(2008, 3, 31),
) -> DataFrame:
    """Store the sales sorted by date, and aggregate a date range from the stored table.

    Returns the sale count, tickets and revenue per date id and event.
    """
    sorted_sales = trial.create_warehouse_with_copies(
        spark, data_dir, SALES_BY_DATE
    ).read(SALES_BY_DATE)
    return aggregate_sales_between(
        sorted_sales, read_table(spark, data_dir, CALENDAR), start_date, end_date
    )


def distribute_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the listings by their distribution key, and report bucket sizes to show any skew."""
    return get_bucket_sizes(
        trial.create_warehouse_with_copies(spark, data_dir, LISTINGS), LISTINGS
    )


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales ordered by their sort key, and report the date id range of each file."""
    ranges = get_file_key_ranges(
        trial.create_warehouse_with_copies(spark, data_dir, SALES_BY_DATE),
        SALES_BY_DATE,
    )
    return ranges.select("min_key", "max_key", "row_count")
