"""Revenue by category, event and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.joins import skew_safe_lookup
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.tables import read_table_list
from loadwright.storage.scratch import materialize
from loadwright.tickets import CALENDAR, CATEGORIES, EVENTS, SALES


def rollup_by_category(
    sales: DataFrame, events: DataFrame, categories: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Roll up quarterly sales by category (level 3), group (2), quarter (1) and grand total (0)."""
    sales = get_max_row_per_id(
        sales, "buyerid", "eventid", "dateid", "qtysold", "pricepaid", "commission"
    )
    quarters = get_max_row_per_id(calendar, "year", "qtr").withColumn(
        "qtr", F.rtrim("qtr")
    )
    event_categories = skew_safe_lookup(
        get_max_row_per_id(events, "catid"),
        get_max_row_per_id(categories, "catgroup", "catname"),
        "catid",
    )
    dimensions = ["year", "qtr", "catgroup", "catname"]
    return (
        skew_safe_lookup(
            skew_safe_lookup(sales, quarters, "dateid"), event_categories, "eventid"
        )
        .groupingSets([dimensions, dimensions[:3], dimensions[:2], []], *dimensions)
        .agg(
            F.expr(
                "3 - grouping(qtr) - grouping(catgroup) - grouping(catname) AS level"
            ),
            F.count("*").alias("sale_count"),
            F.sum("qtysold").alias("tickets"),
            F.countDistinct("buyerid").alias("buyers"),
            F.sum("pricepaid").alias("revenue"),
            F.sum("commission").alias("commission"),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def get_top_events(sales: DataFrame, events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the highest-grossing events of each category, with their share of its revenue.

    Filtering on the rank lets each task keep only its local top events before the shuffle.
    """
    priced_sales = get_max_row_per_id(sales, "eventid", "pricepaid").filter(
        "pricepaid IS NOT NULL"
    )
    revenues = priced_sales.groupBy("eventid").agg(F.sum("pricepaid").alias("revenue"))
    revenues = materialize(
        revenues.join(get_max_row_per_id(events, "catid", "eventname"), "eventid")
    )
    rank_window = Window.partitionBy("catid").orderBy(F.desc("revenue"), "eventid")
    category_totals = revenues.groupBy("catid").agg(F.sum("revenue").alias("total"))
    return (
        revenues.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(category_totals, "catid")
        .selectExpr(
            *("catid", "position", "eventid", "eventname", "revenue"),
            "try_divide(double(revenue), double(total)) AS share",
        )
    )


def compute_daily_trend(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sales for every calendar date, with rolling seven-day and year-to-date revenue."""
    totals_by_date_id = (
        get_max_row_per_id(sales, "dateid", "qtysold", "pricepaid")
        .groupBy("dateid")
        .agg(
            F.count("*").alias("sales"),
            F.sum("qtysold").alias("sold"),
            F.sum("pricepaid").alias("paid"),
        )
    )
    daily_totals = (
        get_max_row_per_id(calendar, "caldate")
        .join(totals_by_date_id, "dateid", "left")
        .groupBy("caldate")
        .agg(
            F.expr("coalesce(sum(sales), 0) AS sale_count"),
            F.expr("coalesce(sum(sold), 0) AS tickets"),
            F.expr("CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS revenue"),
        )
    )
    # Copy each year's last six days into the next year's partition to complete its rolling windows.
    partition_years = (
        "explode(sequence(year(caldate), year(date_add(caldate, 6)))) AS year"
    )
    year_window = Window.partitionBy("year").orderBy(F.unix_date("caldate"))
    is_original_row = F.col("year") == F.year("caldate")
    return (
        daily_totals.selectExpr("*", partition_years)
        .withColumn(
            "revenue_7d", F.sum("revenue").over(year_window.rangeBetween(-6, 0))
        )
        .filter(is_original_row)
        .withColumn("revenue_ytd", F.sum("revenue").over(year_window))
        .drop("year")
    )


def sales_rollup_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by quarter, category group and category, with subtotals and a grand total."""
    return rollup_by_category(
        *read_table_list(spark, data_dir, SALES, EVENTS, CATEGORIES, CALENDAR)
    )


def top_events_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five highest-grossing events of each category."""
    return get_top_events(*read_table_list(spark, data_dir, SALES, EVENTS))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales for every calendar date, with rolling seven-day and year-to-date revenue."""
    return compute_daily_trend(*read_table_list(spark, data_dir, SALES, CALENDAR))
