"""Asking prices and ticket inventory for each event over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import union_all
from loadwright.operators.running import LastValue, with_running_aggregates
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.tables import read_table_list
from loadwright.tickets import LISTINGS, SALES


def join_latest_listings(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each sale to the latest priced listing of its event at or before the sale time.

    This as-of join uses a union and forward fill instead of a range join. Rows are ordered by time
    within each event, with listings first on ties, and each sale takes the last preceding listing.
    """
    priced_listings = get_max_row_per_id(
        listings, "eventid", "listtime", "priceperticket"
    ).dropna()
    priced_listings = priced_listings.toDF("id", "eventid", "time", "price")
    sales = get_max_row_per_id(sales, "eventid", "saletime", "pricepaid", "qtysold")
    sales = sales.toDF("id", "eventid", "time", "price", "qtysold")
    timeline = union_all(
        [
            priced_listings.withColumn("is_sale", F.lit(False)),
            sales.withColumn("is_sale", F.lit(True)),
        ]
    )
    listing = F.when(~F.col("is_sale"), F.struct("id", "time", "price"))
    forward_filled = with_running_aggregates(
        timeline, ["eventid"], ["time", "is_sale", "id"], newest=LastValue(listing)
    )
    return forward_filled.filter("is_sale").selectExpr(
        "id AS salesid",
        "eventid",
        "qtysold",
        "price AS pricepaid",
        "newest.id AS newest_listid",
        "newest.time AS newest_listtime",
        "newest.price AS asking_price",
    )


def open_tickets(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute tickets listed, tickets sold and closing inventory per event and active day.

    The window runs over daily totals, so its size is bounded by the number of days.
    """
    inventory_changes = union_all(
        [
            get_max_row_per_id(listings).selectExpr(
                "eventid", "date(listtime) AS day", "numtickets"
            ),
            get_max_row_per_id(sales).selectExpr(
                "eventid", "date(saletime) AS day", "qtysold"
            ),
        ]
    )
    cumulative_window = Window.partitionBy("eventid").orderBy("day")
    return (
        inventory_changes.filter("day IS NOT NULL")
        .groupBy("eventid", "day")
        .agg(F.sum("numtickets").alias("listed"), F.sum("qtysold").alias("sold"))
        .fillna(0, ["listed", "sold"])
        .withColumn(
            "open_tickets",
            F.sum(F.col("listed") - F.col("sold")).over(cumulative_window),
        )
    )


def asking_price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the latest asking price for its event as of the sale time."""
    return join_latest_listings(*read_table_list(spark, data_dir, SALES, LISTINGS))


def open_tickets_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily inventory of unsold tickets for each event."""
    return open_tickets(*read_table_list(spark, data_dir, LISTINGS, SALES))
