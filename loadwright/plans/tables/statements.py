"""SQL over catalog tables: direct queries, views, and results stored by statement id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.plans import trial
from loadwright.storage.results import ResultStore
from loadwright.storage.scratch import scratch_folder
from loadwright.tickets import LISTINGS, SALES

LISTINGS_PER_SELLER_AND_EVENT = """
    SELECT sellerid, eventid, count(*) AS rows_count
    FROM listings
    GROUP BY sellerid, eventid
    ORDER BY rows_count DESC, sellerid, eventid
"""

TICKETS_PER_EVENT = """
    SELECT eventid, count(*) AS sale_count, sum(qtysold) AS tickets
    FROM ticket_sales
    GROUP BY eventid
"""

# With DISTINCT, Spark would reuse the aggregation's partitioning for the join and could not split
# skewed listing partitions. Joining on the result of max() forces a separate shuffle.
UNSOLD_LISTINGS = """
    SELECT listings.*
    FROM listings
    LEFT ANTI JOIN (SELECT max(listid) AS id FROM ticket_sales GROUP BY listid) AS sold
        ON listings.listid = sold.id
"""

WRONG_TOTALS = """
    SELECT listid, numtickets, priceperticket, totalprice
    FROM listings
    WHERE totalprice <> numtickets * priceperticket
"""


def store_and_page_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a large sorted result under a statement id, and fetch it with pagination.

    Returns the listing row count per seller and event, with each row's `position` and `page`.
    """
    warehouse = trial.create_warehouse_with_external_tables(spark, data_dir, LISTINGS)
    store = ResultStore(spark, scratch_folder(spark, "results"))
    return store.fetch_pages(
        store.execute(LISTINGS_PER_SELLER_AND_EVENT, warehouse.database)
    )


def stored_tickets_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tickets sold per event under a statement id, and fetch them by that id."""
    warehouse = trial.create_warehouse_with_external_tables(spark, data_dir, SALES)
    store = ResultStore(spark, scratch_folder(spark, "results"))
    return store.fetch(store.execute(TICKETS_PER_EVENT, warehouse.database))


def wrong_totals_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a view of listings whose total differs from quantity times unit price."""
    return trial.create_warehouse_with_external_tables(
        spark, data_dir, LISTINGS
    ).create_view("wrong_totals", WRONG_TOTALS)


def listings_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings by their qualified name, as any client of the catalog would."""
    return spark.table(
        trial.create_warehouse_with_external_tables(
            spark, data_dir, LISTINGS
        ).qualified(LISTINGS.name)
    )


def unsold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with no sales, using a SQL anti join over the catalog tables."""
    return trial.create_warehouse_with_external_tables(
        spark, data_dir, LISTINGS, SALES
    ).sql(UNSOLD_LISTINGS)
