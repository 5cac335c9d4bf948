"""Spot checks of the listings. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.tables import read_table
from loadwright.tickets import LISTINGS


def priced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings with a non-null price."""
    listings = read_table(spark, data_dir, LISTINGS)
    return listings.select("listid", "sellerid", "priceperticket").dropna(
        subset="priceperticket"
    )


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the distinct ids of the listings."""
    return read_table(spark, data_dir, LISTINGS).agg(
        F.count("*").alias("row_count"), F.countDistinct("listid").alias("id_count")
    )


def listings_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listing rows of each seller."""
    listings = read_table(spark, data_dir, LISTINGS)
    return listings.groupBy("sellerid").agg(F.count("*").alias("rows_count"))


def listing_copy_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings by the number of times they were loaded."""
    return (
        read_table(spark, data_dir, LISTINGS)
        .groupBy("listid")
        .agg(F.count("*").alias("times_loaded"))
        .groupBy("times_loaded")
        .agg(F.count("*").alias("listing_count"))
    )


def listing_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each listing row with its first failed validation check, or null if none fails."""
    tickets = F.col("numtickets")
    price = F.col("priceperticket")
    defect = (
        F.when(tickets <= 0, "no tickets")
        .when(price.isNull() | (price <= 0), "no price")
        .when(F.col("totalprice") != tickets * price, "wrong total")
    )
    return read_table(spark, data_dir, LISTINGS).select(
        "listid", defect.alias("defect")
    )
