"""Task count scales with data volume while task size stays bounded."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loadwright.plans.loading.current import CurrentTable
from loadwright.plans.tables.layout import (
    compact,
    removed_rows_table_spec,
    join_sales_with_listings,
)
from loadwright.plans.trial import reopen_warehouse
from loadwright.session import settings
from loadwright.sources.tables import LANDED_FILES
from loadwright.storage.warehouse import Warehouse
from loadwright.streaming import monitors, runner
from loadwright.tickets import LISTINGS, LISTINGS_FILE, SALES
from tests.support import assert_rows_equal, make_df, make_landed_file_row, write_table
from tests.test_skew import NO_BROADCASTS


def make_listid_df(spark, table, *range_args):
    """Return one row per `listid` in the range, with nulls in the other columns."""
    ids_df = spark.range(*range_args).toDF("listid")
    null_columns = {
        c.name: F.lit(None).cast(c.frame_type)
        for c in table.columns
        if c.name != "listid"
    }
    return ids_df.withColumns(null_columns).select(*table.names)


def test_join_tasks_are_limited_to_about_one_million_listings(spark, warehouse):
    listings_df = make_listid_df(spark, LISTINGS, 8_400_000)
    sales_df = make_listid_df(spark, SALES, 0, 8_400_000, 100)
    warehouse.commit(append={LISTINGS: listings_df, SALES: sales_df})
    with settings(spark, NO_BROADCASTS):
        partition_sizes_df = (
            join_sales_with_listings(warehouse).groupBy(F.spark_partition_id()).count()
        )
        total_rows, max_partition_rows = partition_sizes_df.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert total_rows == 84_000
    assert max_partition_rows < 12_000


@pytest.mark.parametrize(
    ("files_per_partition", "batches", "partitions"), [(0.6, 2, 4), (0.18, 3, 6)]
)
def test_micro_batches_are_sized_to_state_partitions(
    spark, warehouse, monkeypatch, tmp_path, files_per_partition, batches, partitions
):
    files = [tmp_path / f"listings.parquet/{n}.parquet" for n in range(3)]
    for n, file in enumerate(files):
        write_table(
            file, LISTINGS, [(listid,) for listid in range(40 * n, 40 * n + 50)]
        )
    bytes_per_partition = int(files_per_partition * files[0].stat().st_size)
    monkeypatch.setattr(
        runner, "BATCH_BYTES_PER_STATE_PARTITION", bytes_per_partition, raising=False
    )
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)

    assert_rows_equal(
        monitors.stream_duplicate_key_profile(spark, str(tmp_path)),
        [(130, 20, 150, 40)],
    )
    checkpoint = Path(
        runner.get_checkpoint_path(warehouse, "listid_profile").removeprefix("file:")
    )
    assert warehouse.last_commit == batches
    assert len(list(checkpoint.glob("state/0/[0-9]*"))) == partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


def test_stateful_stream_starts_without_input_files(spark, tmp_path):
    assert_rows_equal(
        monitors.stream_duplicate_key_profile(spark, str(tmp_path)),
        [(0, 0, None, None)],
    )
    (tmp_path / "listings.parquet").mkdir()
    assert_rows_equal(
        monitors.stream_duplicate_key_profile(spark, str(tmp_path)),
        [(0, 0, None, None)],
    )


def test_compaction_increases_bucket_count_after_table_growth(
    spark, warehouse, monkeypatch
):
    warehouse.commit(
        append={table: make_listid_df(spark, table, 10) for table in (LISTINGS, SALES)}
    )
    warehouse.commit(append={LISTINGS: make_listid_df(spark, LISTINGS, 2000)})
    assert warehouse.buckets(LISTINGS) == 4
    bucket_bytes = warehouse.stored_bytes(LISTINGS) // 10
    monkeypatch.setattr("loadwright.storage.warehouse.BUCKET_BYTES", bucket_bytes)

    compacted_df = compact(warehouse, LISTINGS, newest_by="listtime")
    assert warehouse.buckets(LISTINGS) == warehouse.buckets(SALES) == 16
    assert_rows_equal(
        compacted_df.select("listid", "removed_rows"),
        [(n, int(n < 10)) for n in range(2000)],
    )
    assert_rows_equal(warehouse.read(LISTINGS), make_listid_df(spark, LISTINGS, 2000))
    assert_rows_equal(
        warehouse.read(removed_rows_table_spec(LISTINGS)),
        make_listid_df(spark, LISTINGS, 10),
    )
    assert_rows_equal(warehouse.read(SALES), make_listid_df(spark, SALES, 10))


def test_merge_scales_buckets_and_shuffle_partitions_with_table_size(
    spark, warehouse, monkeypatch
):
    current_table = CurrentTable(warehouse, LISTINGS_FILE)
    current_table.start_from(make_listid_df(spark, LISTINGS, 10))
    assert warehouse.buckets(current_table.versions) == 4
    bucket_bytes = warehouse.stored_bytes(current_table.versions) // 4
    monkeypatch.setattr("loadwright.storage.warehouse.BUCKET_BYTES", bucket_bytes)
    original_commit = warehouse.commit
    shuffle_partitions = []

    def spy_commit(*args, **kwargs):
        shuffle_partitions.append(int(spark.conf.get("spark.sql.shuffle.partitions")))
        return original_commit(*args, **kwargs)

    monkeypatch.setattr(warehouse, "commit", spy_commit)
    records = [f"{n}|1|1|1|1|1.00|1.00|2008-01-01 00:00:00" for n in range(5, 2000)]
    current_table.merge(
        make_df(spark, LANDED_FILES, [make_landed_file_row(7, LISTINGS_FILE, *records)])
    )

    assert warehouse.buckets(current_table.versions) > 8
    assert shuffle_partitions == [warehouse.buckets(current_table.versions)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    expected = [(n, 7 if n >= 5 else None) for n in range(2000)]
    assert_rows_equal(current_table.read().select("listid", "file_id"), expected)
    reopened_table = CurrentTable(reopen_warehouse(warehouse), LISTINGS_FILE)
    assert reopened_table.read().filter("listid IN (1, 7, 1999)").count() == 3
