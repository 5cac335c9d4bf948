"""Hot keys are spread across tasks without changing results; plans avoid extra scans and shuffles."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from loadwright.operators import joins, partitioning, running
from loadwright.operators.duplicates import build_profile_sql
from loadwright.operators.running import LastValue, PreviousValue, RunningSum
from loadwright.operators.validation import classify_records
from loadwright.operators.versions import get_max_row_per_id
from loadwright.plans import trial
from loadwright.plans.profiling.keys import compute_key_containment
from loadwright.plans.tables.layout import (
    join_sales_with_listings,
    sorted_sales_date_range,
)
from loadwright.plans.tables.statements import UNSOLD_LISTINGS
from loadwright.queries import all_queries
from loadwright.session import settings
from loadwright.sources.lines import read_landed_lines
from loadwright.sources.tables import LANDED_FILES, read_table
from loadwright.specs import TableSpec, columns
from loadwright.tickets import LAYOUTS, LISTINGS, SALES, VENUES_FILE
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_df,
    make_landed_file_row,
    count_scanned_rows,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = NO_BROADCASTS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def skewed(spark):
    """Return 60,000 rows, a third of them with key 0."""
    return spark.range(0, 60_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def get_max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("slice_rows", [1, 20, 10**9])
def test_running_aggregates_match_window_functions(
    spark, monkeypatch, keys, slice_rows
):
    monkeypatch.setattr(running, "SLICE_ROWS", slice_rows)
    df = spark.range(600).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot\"' ELSE string(id % 40) END AS key",
        "IF(id % 7 = 0, NULL, TIMESTAMP_NTZ '2008-03-09 02:30:00'"
        " + id % 5 * INTERVAL 1 MICROSECOND) AS time",
        "IF(id % 37 = 0, id - 300, NULL) AS value",
    )
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("time", "id")
    expected_df = df.select(
        "*",
        F.sum(value).over(window),
        F.last(value, True).over(window),
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    aggregates = {
        "total": RunningSum(value),
        "latest": LastValue(value),
        "previous": PreviousValue(value),
    }
    assert_rows_equal(
        running.with_running_aggregates(df, keys, ["time", "id"], **aggregates),
        expected_df,
    )


def test_running_aggregates_spread_hot_key_across_partitions(
    spark, monkeypatch, skewed
):
    monkeypatch.setattr(running, "SLICE_ROWS", 500)
    with settings(spark, TINY_PARTITIONS):
        ranked_df = running.with_running_aggregates(
            skewed, ["key"], ["value"], rank=RunningSum(F.lit(1))
        )
        assert get_max_partition_rows(ranked_df.filter("rank > 0")) < 8000


def test_skew_safe_lookup_allows_aqe_skew_join(spark, skewed):
    nullable_key_df = skewed.withColumn("key", F.nullif("key", F.lit(1)))
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" not in get_final_plan(
            nullable_key_df.join(
                get_max_row_per_id(nullable_key_df).toDF("key", "top"), "key"
            )
        )
        for left_df in (nullable_key_df, skewed):
            assert "skew=true" in get_final_plan(
                joins.skew_safe_lookup(
                    left_df, get_max_row_per_id(left_df).toDF("key", "top"), "key"
                )
            )


def test_hot_bucket_is_written_by_several_tasks(spark, warehouse, skewed):
    table = TableSpec("skewed", columns(key="BIGINT", value="BIGINT"), "key", "value")
    with settings(spark, TINY_PARTITIONS):
        warehouse.commit(append={table: skewed})
    rows_per_file_df = (
        warehouse.read(table).filter("key = 0").groupBy("_metadata.file_name").count()
    )
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 5000


def test_balanced_join_spreads_duplicate_rows_across_partitions(
    spark, monkeypatch, skewed
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    left_df = spark.createDataFrame(
        [(0, "a"), (0, "a"), (1, "b"), (None, "c")], "key LONG, name STRING"
    )
    with settings(spark, TINY_PARTITIONS):
        joined_df = joins.balanced_join(left_df, skewed.select("key"), "key")
        assert get_max_partition_rows(joined_df) < 15_000
        assert_rows_equal(
            joined_df.groupBy("key", "name").count(), [(0, "a", 40_000), (1, "b", 1)]
        )


def test_hot_keys_are_detected_by_join_output_size(spark):
    left_df, right_df = (
        spark.range(4000).selectExpr("0L AS key", f"id AS {name}") for name in "ab"
    )
    with settings(spark, NO_BROADCASTS):
        partition_sizes_df = (
            joins.balanced_join(left_df, right_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(
            F.sum("count"), F.max("count") < 2_000_000
        ).first() == (16_000_000, True)


def test_unsold_listings_query_allows_aqe_skew_join(spark, warehouse, skewed):
    column_specs = columns(listid="BIGINT", value="BIGINT")
    tables = [TableSpec(table.name, column_specs) for table in (LISTINGS, SALES)]
    warehouse.commit(append=dict.fromkeys(tables, skewed.toDF("listid", "value")))
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in get_final_plan(warehouse.sql(UNSOLD_LISTINGS))


def test_filter_by_keys_skips_data_between_sparse_keys(spark, warehouse):
    table = TableSpec("waiting", columns(slot="BIGINT"), sort_key="slot")
    for batch in range(5):
        warehouse.commit(
            append={table: spark.range(1000 * batch, 1000 * batch + 1000).toDF("slot")}
        )
    sparse_keys_df = spark.range(5000).filter("id < 20 OR id > 4990").toDF("slot")
    matched_df = joins.filter_by_keys(warehouse.read(table), sparse_keys_df)
    assert count_scanned_rows(matched_df) <= 2000
    assert_rows_equal(matched_df, sparse_keys_df)


def test_key_containment_supports_many_id_columns(spark):
    wide_table = TableSpec("wide", columns(**{f"id{n}": "BIGINT" for n in range(70)}))
    narrow_table = TableSpec("narrow", columns(id="BIGINT"))
    tables = {
        wide_table: make_df(spark, wide_table, [range(70)]),
        narrow_table: make_df(spark, narrow_table, [[66]]),
    }
    assert_rows_equal(
        compute_key_containment(tables).filter("containment = 1").select("column_name"),
        [("id66",)],
    )


@pytest.mark.parametrize(
    "name",
    [
        "asking_price_at_sale",
        "colocated_listing_sales",
        "compact_listings",
        "error_line_runs",
        "export_sales_wide",
        "load_retry_outcomes",
        "load_sales",
        "oversold_listings",
        "repeated_id_conflicts",
        "sales_id_gaps",
        "stream_quick_sales",
        "user_address_history",
    ],
)
def test_large_input_code_paths_return_same_rows(spark, data, monkeypatch, name):
    expected = all_queries()[name](spark, data.dir).collect()
    monkeypatch.setattr(running, "SLICE_ROWS", 9)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCASTS):
        assert_rows_equal(all_queries()[name](spark, data.dir), expected)


def test_large_file_is_repartitioned_unless_input_exceeds_size_limit(
    spark, monkeypatch
):
    landed_df = make_df(
        spark, LANDED_FILES, [make_landed_file_row(1, VENUES_FILE, *["1"] * 200_000)]
    )
    assert get_max_partition_rows(read_landed_lines(landed_df, [VENUES_FILE])) < 100_000
    monkeypatch.setattr(partitioning, "MAX_CELL_BYTES", 1)
    assert "Exchange" not in get_final_plan(
        read_landed_lines(landed_df, [VENUES_FILE]).filter("line = ''")
    )


def test_all_layouts_are_validated_in_one_scan_without_python_udfs(spark, realistic):
    lines_df = read_landed_lines(
        read_table(spark, realistic.dir, LANDED_FILES), LAYOUTS
    )
    plan = get_final_plan(
        classify_records(lines_df, LAYOUTS).groupBy("err_code").count()
    )
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow", plan)


def test_duplicate_profile_reads_one_column(spark, realistic):
    table_name = trial.create_warehouse_with_external_tables(
        spark, realistic.dir, LISTINGS
    ).qualified(LISTINGS.name)
    plan = get_final_plan(spark.sql(build_profile_sql(table_name, "sellerid")))
    assert (
        "PushedFilters: [IsNotNull(sellerid)], ReadSchema: struct<sellerid:bigint>"
        in plan
    )


def test_bucketed_listings_and_sales_join_without_shuffle(spark, realistic):
    warehouse = trial.create_warehouse_with_copies(
        spark, realistic.dir, LISTINGS, SALES
    )
    with settings(spark, NO_BROADCASTS):
        assert "Exchange" not in get_final_plan(join_sales_with_listings(warehouse))


def test_date_range_filter_is_pushed_down(spark, realistic):
    plan = get_final_plan(sorted_sales_date_range(spark, realistic.dir))
    assert re.search(
        r"GreaterThanOrEqual\(dateid,\d+\), LessThanOrEqual\(dateid,\d+\)", plan
    )
