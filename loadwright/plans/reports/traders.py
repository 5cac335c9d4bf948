"""Buyer and seller reports: top buyers, cohort retention, sell-through and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.graphs import page_rank
from loadwright.operators.joins import broadcast_if_small
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.tables import read_table_list, read_table
from loadwright.storage.scratch import materialize
from loadwright.tickets import LISTINGS, SALES, USERS


def get_top_buyers(sales: DataFrame, users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` buyers by tickets purchased. Only these are looked up in `users`."""
    order_by = [F.desc("tickets"), "buyerid"]
    ranked_buyers = materialize(
        get_max_row_per_id(sales, "buyerid", "qtysold", "pricepaid")
        .groupBy("buyerid")
        .agg(F.sum("qtysold").alias("tickets"), F.sum("pricepaid").alias("spent"))
        .orderBy(*order_by)
        .limit(top_n)
        .withColumn("position", F.row_number().over(Window.orderBy(*order_by)))
    )
    accounts = users.withColumnRenamed("userid", "buyerid")
    accounts = accounts.join(
        broadcast_if_small(ranked_buyers, top_n), "buyerid", "semi"
    )
    enriched = ranked_buyers.join(
        get_max_row_per_id(accounts, "firstname", "lastname"), "buyerid", "left"
    )
    return enriched.select(
        "position", "buyerid", "firstname", "lastname", "tickets", "spent"
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by month of first purchase.

    Both windows run over distinct months, so their size is bounded by the number of months.
    """
    activity = sales.filter("saletime IS NOT NULL")
    activity = activity.selectExpr(
        "buyerid", "trunc(date(saletime), 'month') AS month"
    ).distinct()
    months_since = "12 * (year(month) - year(cohort)) + month(month) - month(cohort)"
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    return (
        activity.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("buyerid"))
        )
        .groupBy("cohort", F.expr(months_since).alias("months_since"))
        .agg(F.count("*").alias("active_buyers"))
        .withColumn("cohort_size", F.first("active_buyers").over(cohort_window))
        .withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))
    )


def sell_through(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute tickets listed, tickets sold and payout net of commission per listing seller."""
    sales_by_listing = (
        get_max_row_per_id(sales, "listid", "qtysold", "pricepaid", "commission")
        .groupBy("listid")
        .agg(
            F.sum("qtysold").alias("sold"),
            F.expr(
                "coalesce(sum(pricepaid), 0) - coalesce(sum(commission), 0) AS payout"
            ),
        )
    )
    return (
        get_max_row_per_id(listings, "sellerid", "numtickets")
        .join(sales_by_listing, "listid", "left")
        .groupBy("sellerid")
        .agg(
            F.expr("count(*) AS listing_count"),
            F.expr("count_if(sold IS NULL) AS unsold_listings"),
            F.expr("sum(numtickets) AS tickets_listed"),
            F.expr("coalesce(sum(sold), 0) AS tickets_sold"),
            F.expr(
                "try_divide(coalesce(sum(sold), 0), sum(numtickets)) AS sell_through"
            ),
            F.expr("CAST(coalesce(sum(payout), 0) AS DECIMAL(19,2)) AS payout"),
        )
    )


def compute_trader_pagerank(sales: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each user's PageRank, treating a purchase as an edge from buyer to seller."""
    edges = sales.filter("buyerid != sellerid").selectExpr(
        "buyerid AS source", "sellerid AS target"
    )
    return page_rank(edges, iterations).toDF("userid", "buyers", "sellers", "score")


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten buyers by tickets purchased."""
    return get_top_buyers(*read_table_list(spark, data_dir, SALES, USERS))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report buyer retention by cohort and months since first purchase."""
    return compute_cohort_retention(read_table(spark, data_dir, SALES))


def seller_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's sell-through rate and payout."""
    return sell_through(*read_table_list(spark, data_dir, LISTINGS, SALES))


def trader_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by their centrality in the buyer-to-seller graph.

    Returns each user's PageRank after 20 iterations, with their distinct buyer and seller counts.
    """
    return compute_trader_pagerank(read_table(spark, data_dir, SALES))
