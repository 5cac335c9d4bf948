"""Test that estimates and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loadwright.operators.bloom import build_filter, probe_filter
from loadwright.operators.duplicates import estimate_duplicate_profile
from loadwright.operators.sampling import stratified_sample
from loadwright.plans.profiling import estimates
from loadwright.plans.profiling.sales import sample_sales_for_audit
from loadwright.tickets import EVENTS, LISTINGS, SALES
from tests.support import assert_rows_equal, group_by


def test_approx_duplicate_key_profile(spark, data):
    counts = Counter(row.sellerid for row in data.rows(LISTINGS))
    duplicate_counts = [count for count in counts.values() if count > 1]
    profile = estimates.approx_duplicate_key_profile(spark, data.dir).first()
    assert profile.total_row_count == counts.total()
    assert profile[:2] == pytest.approx(
        (len(counts), len(duplicate_counts)), abs=0.05 * len(counts)
    )
    assert profile.duplicate_row_count == pytest.approx(
        sum(duplicate_counts), abs=0.05 * counts.total()
    )


def test_estimated_profile_is_accurate_when_sample_misses_hot_key(spark):
    keys_df = spark.range(600_000).selectExpr(
        "IF(id < 200000, -1, IF(id < 400000, id DIV 2, id)) AS k"
    )
    distinct_keys, duplicate_keys, total_rows, duplicate_rows = (
        estimate_duplicate_profile(keys_df, "k", 20_000).first()
    )
    assert (distinct_keys, duplicate_keys, duplicate_rows) == pytest.approx(
        (300_001, 100_001, 400_000), abs=9000
    )
    assert total_rows == 600_000
    assert estimate_duplicate_profile(keys_df.limit(0), "k").first() == (
        0,
        0,
        None,
        None,
    )


def test_approx_heavy_keys(spark, data):
    expected = []
    for table in (LISTINGS, SALES):
        rows = data.rows(table)
        for key in {"sellerid", "buyerid", "eventid"} & set(table.names):
            counts = Counter(getattr(row, key) for row in rows).items()
            expected += [
                (table.name, key, v, n, len(rows))
                for v, n in counts
                if 100 * n >= len(rows)
            ]
    assert_rows_equal(estimates.approx_heavy_keys(spark, data.dir), expected)


def test_approx_distinct_buyers(spark, data):
    timestamped_sales = [sale for sale in data.rows(SALES) if sale.saletime]
    sales_by_period = {
        (grain, period): sales
        for grain, date_format in (
            ("day", "%Y-%m-%d"),
            ("month", "%Y-%m"),
            ("all", "all"),
        )
        for period, sales in group_by(
            timestamped_sales, lambda sale: sale.saletime.strftime(date_format)
        ).items()
    }
    actual = estimates.approx_distinct_buyers(spark, data.dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*key, len(sales)) for key, sales in sales_by_period.items()],
    )
    for row in actual:
        buyers = {sale.buyerid for sale in sales_by_period[row[:2]]}
        assert row.buyers == pytest.approx(len(buyers), rel=0.05, abs=2)


def test_approx_price_quantiles(spark, data):
    category_by_event = {
        key: event.catid for key, event in data.greatest(EVENTS).items()
    }
    priced_listings = [
        row for row in data.rows(LISTINGS) if row.priceperticket is not None
    ]
    groups = group_by(priced_listings, lambda row: category_by_event.get(row.eventid))
    actual = estimates.approx_price_quantiles(spark, data.dir).collect()
    assert_rows_equal(
        [row[:2] for row in actual], [(key, len(rows)) for key, rows in groups.items()]
    )
    for row in actual:
        prices = sorted(listing.priceperticket for listing in groups[row.catid])
        assert (row.min_price, row.max_price) == (prices[0], prices[-1])
        rank_tolerance = 0.002 * len(prices) + 1
        for quantile, price in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - rank_tolerance
                <= quantile * len(prices)
                <= max_rank + rank_tolerance
            )


def test_approx_already_loaded(spark, data):
    incoming_counts = Counter(
        record.row[0] for file in data.files_of(SALES) for record in file.sound
    )
    actual = estimates.approx_already_loaded(spark, data.dir).collect()
    existing_sales = data.greatest(SALES)
    assert_rows_equal([row[:2] for row in actual], incoming_counts.items())
    assert all(row.maybe_loaded for row in actual if row.salesid in existing_sales)
    false_positive_flags = [
        row.maybe_loaded for row in actual if row.salesid not in existing_sales
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark):
    blocks_df = build_filter(spark.range(0, 200_000, 2), "id")
    probed_df = probe_filter(spark.range(200_000), "id", blocks_df, "maybe")
    hit_rates = dict(
        probed_df.groupBy(F.col("id") % 2)
        .agg(F.avg(F.col("maybe").cast("int")))
        .collect()
    )
    assert hit_rates[0] == 1 and hit_rates[1] < 0.01
    assert blocks_df.count() < 2500


def test_sample_sales_for_audit(spark, data):
    distinct_sales = set(data.rows(SALES))
    stratum_sizes = Counter(sale.dateid for sale in distinct_sales)
    sample = sample_sales_for_audit(spark, data.dir).collect()
    assert len({row[:10] for row in sample} & distinct_sales) == len(sample)
    sample_counts = Counter((row.dateid, row.stratum_rows) for row in sample)
    assert sample_counts == {
        (day, size): -(-size // 50) for day, size in stratum_sizes.items()
    }


def test_sample_is_uniform_and_depends_on_seed_but_not_row_order(spark):
    df = spark.range(90_000).selectExpr("id", "nullif(least(id % 9, 2), 0) AS stratum")
    sample = set(stratified_sample(df, "stratum", 30, seed=1).collect())
    assert Counter(row.stratum for row in sample) == {None: 334, 1: 334, 2: 2334}
    assert sum(row.id < 30_000 for row in sample) == pytest.approx(1000, abs=100)
    shuffled_df = df.union(df).repartition(3)
    assert (
        set(stratified_sample(shuffled_df, "stratum", 30, seed=1).collect()) == sample
    )
    assert (
        len(set(stratified_sample(df, "stratum", 30, seed=2).collect()) & sample) < 200
    )
