"""Data quality checks for sales: consistency with listings and gaps in the id sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup, materialize_join_side
from loadwright.operators.running import (
    PreviousValue,
    RunningSum,
    with_running_aggregates,
)
from loadwright.operators.sampling import stratified_sample
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.tables import read_table
from loadwright.storage.scratch import materialize
from loadwright.tickets import LISTINGS, SALES

_MISMATCH_CONDITIONS = {
    "wrong_seller": "sellerid != listing.sellerid",
    "wrong_event": "eventid != listing.eventid",
    "wrong_price": "pricepaid != qtysold * listing.priceperticket",
    "sold_before_listed": "saletime < listing.listtime",
}


def find_listing_mismatches(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return sale rows inconsistent with their listing. Null comparisons are not mismatches."""
    listing_lookup = get_max_row_per_id(listings).select(
        "listid", F.struct("*").alias("listing")
    )
    flags = (
        f"coalesce({condition}, false) AS {flag}"
        for flag, condition in _MISMATCH_CONDITIONS.items()
    )
    flagged = skew_safe_lookup(sales, listing_lookup, "listid", "inner").selectExpr(
        "salesid", "listid", *flags
    )
    return flagged.filter(" OR ".join(_MISMATCH_CONDITIONS))


def find_oversold_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each oversold listing with the first sale that exceeded its ticket count.

    Totals are computed first, so only the sales of oversold listings need sorting.
    """
    sales = materialize(get_max_row_per_id(sales, "listid", "qtysold", "saletime"))
    totals = sales.groupBy("listid").agg(F.sum("qtysold").alias("tickets_sold"))
    oversold = get_max_row_per_id(listings, "sellerid", "numtickets").join(
        totals, "listid"
    )
    oversold = materialize_join_side(oversold.filter("tickets_sold > numtickets"))
    order_by = ["untimed", "saletime", "salesid"]
    oversold_sales = sales.join(oversold, "listid").withColumn(
        "untimed", F.isnull("saletime")
    )
    return (
        with_running_aggregates(
            oversold_sales,
            ["listid"],
            order_by,
            sold_so_far=RunningSum(F.col("qtysold")),
        )
        .filter("sold_so_far > numtickets")
        .groupBy("listid", "sellerid", "numtickets", "tickets_sold")
        .agg(F.min(F.struct(*order_by))["salesid"].alias("first_excess_salesid"))
    )


def find_id_gaps(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing sale ids, with the sale times before and after each gap."""
    times_by_id = sales.groupBy("salesid").agg(
        F.min("saletime").alias("earliest"), F.max("saletime").alias("latest")
    )
    lagged = with_running_aggregates(
        times_by_id, [], ["salesid"], below=PreviousValue(F.struct("salesid", "latest"))
    )
    return lagged.filter("below.salesid + 1 < salesid").selectExpr(
        "below.salesid + 1 AS gap_start",
        "salesid - 1 AS gap_end",
        "try_subtract(salesid - 1, below.salesid) AS missing_ids",
        "below.latest AS time_before",
        "earliest AS time_after",
    )


def sales_listing_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose seller, event, price or time is inconsistent with their listing.

    Returns each mismatched sale row with one flag per mismatch type.
    """
    return find_listing_mismatches(
        read_table(spark, data_dir, SALES), read_table(spark, data_dir, LISTINGS)
    )


def oversold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that sold more tickets than they offered.

    Returns each listing with its tickets sold and the earliest sale that exceeded its ticket count.
    """
    return find_oversold_listings(
        read_table(spark, data_dir, LISTINGS), read_table(spark, data_dir, SALES)
    )


def sales_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the sale id sequence, which indicate skipped records or missing files."""
    return find_id_gaps(read_table(spark, data_dir, SALES))


def sample_sales_for_audit(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Draw a reproducible 1-in-50 sample of distinct sales, stratified by day, for manual audit."""
    return stratified_sample(
        read_table(spark, data_dir, SALES), "dateid", one_in=50, seed=seed
    )
