"""Spot checks of the sales. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.sources.tables import read_table
from loadwright.tickets import SALES


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tickets sold and revenue over all sale rows."""
    return read_table(spark, data_dir, SALES).agg(
        F.sum("qtysold").alias("tickets"), F.sum("pricepaid").alias("revenue")
    )


def charges_and_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum charges (positive amounts) and refunds (negative amounts) separately."""
    price_paid = F.col("pricepaid")
    return read_table(spark, data_dir, SALES).agg(
        F.sum(F.when(price_paid > 0, price_paid).otherwise(0)).alias("charged"),
        F.sum(F.when(price_paid < 0, -price_paid).otherwise(0)).alias("refunded"),
    )


def incomplete_sale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales with a null price and those with a null sale time."""
    return read_table(spark, data_dir, SALES).agg(
        F.count_if(F.isnull("pricepaid")).alias("without_price"),
        F.count_if(F.isnull("saletime")).alias("without_time"),
    )


def seller_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seller's payout for each sale."""
    return read_table(spark, data_dir, SALES).selectExpr(
        "salesid AS sale", "sellerid AS seller", "pricepaid - commission AS payout"
    )


def suspect_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sales where the buyer is also the seller or the commission exceeds the price."""
    flagged = read_table(spark, data_dir, SALES).selectExpr(
        "salesid",
        "buyerid = sellerid AS own_purchase",
        "commission > pricepaid AS fee_above_price",
    )
    return flagged.filter("own_purchase OR fee_above_price")
