"""Approximate profiles from sketches and samples, for tables too large for exact value counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.operators.bloom import build_filter, probe_filter
from loadwright.operators.duplicates import estimate_duplicate_profile
from loadwright.operators.joins import skew_safe_lookup, union_all
from loadwright.operators.validation import parse_valid_records
from loadwright.operators.versions import get_max_row_per_id
from loadwright.sources.lines import read_landed_lines
from loadwright.sources.tables import LANDED_FILES, read_table_list, read_table
from loadwright.storage.folders import Folder
from loadwright.storage.scratch import scratch_folder
from loadwright.tickets import EVENTS, LISTINGS, SALES, SALES_FILE

# A HyperLogLog sketch has 2**SKETCH_BITS registers: about 8 KB, with a standard error below 1%.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the values of each key column whose fraction of the rows is at least `min_support`.

    A fixed-size frequent-items sketch finds every such value, plus a few false positives. A second
    pass counts only those candidates, so the shuffle size does not grow with the table.
    """
    candidates = df.stat.freqItems(list(keys), min_support / 2).first()
    value_structs = [
        F.struct(
            F.lit(key).alias("column_name"),
            F.when(F.col(key).isin(values), F.col(key)).alias("value"),
        )
        for key, values in zip(keys, candidates)
    ]
    grouped_values = df.select(F.inline(F.array(*value_structs))).groupBy(
        "column_name", "value"
    )
    return (
        grouped_values.agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "table_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(f"value IS NOT NULL AND estimated_rows >= table_rows * {min_support:f}")
    )


def store_buyer_sketches(sales: DataFrame, output_dir: str) -> None:
    """Write one row per day: its `sale_rows` and a HyperLogLog `sketch` of its buyers."""
    daily_sketches = (
        sales.filter("saletime IS NOT NULL")
        .groupBy(F.col("saletime").cast("date").alias("day"))
        .agg(
            F.count("*").alias("sale_rows"),
            F.hll_sketch_agg("buyerid", SKETCH_BITS).alias("sketch"),
        )
    )
    with Folder(sales.sparkSession, output_dir).published() as staging:
        daily_sketches.write.parquet(staging.path)


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up sketches into sale counts and estimated distinct buyers by day, month and overall."""
    periods_expr = (
        "stack(3, 'day', string(day), 'month', left(string(day), 7), 'all', 'all')"
    )
    return (
        sketches.selectExpr(f"{periods_expr} AS (grain, period)", "sale_rows", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_price_quantiles(listings: DataFrame, events: DataFrame) -> DataFrame:
    """Return the min, max and approximate p01, p50 and p99 of asking prices per category."""
    priced_listings = listings.filter("priceperticket IS NOT NULL")
    return (
        skew_safe_lookup(
            priced_listings, get_max_row_per_id(events, "catid"), "eventid"
        )
        .groupBy("catid")
        .agg(
            F.count("*").alias("price_count"),
            F.min("priceperticket").alias("min_price"),
            F.percentile_approx(
                "priceperticket", [0.01, 0.5, 0.99], QUANTILE_ACCURACY
            ).alias("q"),
            F.max("priceperticket").alias("max_price"),
        )
        .withColumns({"p01": F.col("q")[0], "p50": F.col("q")[1], "p99": F.col("q")[2]})
        .select("catid", "price_count", "min_price", "p01", "p50", "p99", "max_price")
    )


def store_id_bloom_filter(sales: DataFrame, output_dir: str) -> None:
    """Write a Bloom filter of the table's sale ids."""
    with Folder(sales.sparkSession, output_dir).published() as staging:
        build_filter(sales, "salesid").write.parquet(staging.path)


def screen_incoming_sale_ids(landed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count valid records per incoming sale id, and flag ids that may already be loaded."""
    valid_records = parse_valid_records(
        read_landed_lines(landed, [SALES_FILE]), SALES_FILE
    )
    record_counts = valid_records.groupBy("salesid").agg(F.count("*").alias("records"))
    return probe_filter(record_counts, "salesid", bloom_filter, "maybe_loaded")


def approx_duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the duplicate profile of the listings' seller ids from a sample of the sellers."""
    return estimate_duplicate_profile(read_table(spark, data_dir, LISTINGS), "sellerid")


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers, buyers and events that account for at least 1% of listings or sales."""
    keys_by_table = {
        LISTINGS: ["sellerid", "eventid"],
        SALES: ["sellerid", "buyerid", "eventid"],
    }
    return union_all(
        find_heavy_hitters(read_table(spark, data_dir, table), keys).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, keys in keys_by_table.items()
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily buyer sketches, and merge them to estimate distinct buyers over longer periods."""
    sketch_dir = scratch_folder(spark, "buyer-sketches")
    store_buyer_sketches(read_table(spark, data_dir, SALES), sketch_dir)
    return estimate_buyers_by_period(spark.read.parquet(sketch_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking price quantiles per category, to use as expected ranges for new loads."""
    return estimate_price_quantiles(*read_table_list(spark, data_dir, LISTINGS, EVENTS))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe a stored Bloom filter with incoming sale ids, so only hits need an exact check.

    `maybe_loaded` is true for every id in the table, with a false positive rate of about 0.5%.
    """
    filter_dir = scratch_folder(spark, "sale-id-filter")
    store_id_bloom_filter(read_table(spark, data_dir, SALES), filter_dir)
    return screen_incoming_sale_ids(
        read_table(spark, data_dir, LANDED_FILES), spark.read.parquet(filter_dir)
    )
