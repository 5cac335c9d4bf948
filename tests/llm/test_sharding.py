import zlib
from collections import Counter

import pyarrow.parquet as pq

from loadwright.llm.queries import shard_manifest
from loadwright.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, group_by


def assert_shards_balanced_and_contiguous(rows, num_shards):
    shards = group_by(rows, lambda row: row.shard)
    assert set(shards) <= set(range(num_shards))
    sizes = [len(shards[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(
        sorted(r.slot for r in group) == list(range(len(group)))
        for group in shards.values()
    )


def test_shards_are_stratified_by_source(spark, corpus):
    rows = shard_manifest(spark, corpus.dir).collect()
    texts = corpus.column("text")
    sources = corpus.column("source")
    expected = [
        (i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert_shards_balanced_and_contiguous(rows, 24)
    counts = Counter((row.shard, sources[row.doc_id]) for row in rows)
    for source, size in Counter(sources.values()).items():
        assert all(
            abs(counts[shard, source] - size / 24) < 2 + size / 200
            for shard in range(24)
        )


def test_shuffle_order_depends_only_on_seed(spark):
    rows = [(n, f"text {n}", None, "large" if n % 3 else "small") for n in range(600)]

    def get_assignments(num_partitions, seed):
        sharded_df = assign_shards(documents(spark, rows, num_partitions), 7, seed=seed)
        return {row.doc_id: (row.shard, row.slot) for row in sharded_df.collect()}

    assert (
        get_assignments(1, seed=1)
        == get_assignments(5, seed=1)
        != get_assignments(5, seed=2)
    )


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    rows = make_edge_case_rows() + [(9, "copy", None, "a")] * 300
    sharded_df = assign_shards(with_conflicting_columns(documents(spark, rows)), 5)
    actual = sharded_df.collect()
    assert_rows_equal([row[:4] for row in actual], rows)
    assert_shards_balanced_and_contiguous(actual, 5)
    assert_extra_columns_preserved(actual, "shard", "slot")

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=2").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row.shard == 2 for row in actual)))


def test_handles_fewer_rows_than_shards(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
    assert_shards_balanced_and_contiguous(
        assign_shards(documents(spark, [(1, "a"), (2, "b")]), 4).collect(), 4
    )
