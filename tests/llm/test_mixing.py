import math
from collections import Counter
from itertools import cycle

import pytest

from loadwright.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    cyclic_weights,
    compute_source_targets,
)
from loadwright.llm.queries import source_mix
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, get_final_plan, group_by


def compute_capped_targets(sizes, weights, budget_ratio=1.0):
    """Iteratively cap targets at three times the source size and redistribute the excess."""
    targets = {source: 0.0 for source in sizes if not weights[source]}
    while pending_sources := sizes.keys() - targets.keys():
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(targets.values())
        scale = remaining_budget / sum(weights[source] for source in pending_sources)
        capped = {
            s: 3.0 * sizes[s]
            for s in pending_sources
            if weights[s] * scale > 3 * sizes[s]
        }
        targets |= capped or {
            source: weights[source] * scale for source in pending_sources
        }
    return targets


def assert_follows_weights(rows):
    rows_by_source = group_by(rows, lambda row: row.source)
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    for source, target in compute_capped_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    ).items():
        group, rate = rows_by_source[source], target / max(sizes[source], 1)
        assert all(
            r.source_size == sizes[source] and math.isclose(r.target, target)
            for r in group
        )
        assert all(math.floor(rate) <= row.copies <= math.ceil(rate) for row in group)
        sampled_size = sum(row["size"] * row.copies for row in group)
        assert abs(sampled_size - target) <= max(row["size"] for row in group)


def test_each_source_is_within_one_document_of_target(spark, corpus):
    mix_df = source_mix(spark, corpus.dir)
    rows = mix_df.collect()
    texts = corpus.column("text")
    assert {r.doc_id: r["size"] for r in rows} == {
        i: len(split_words(t)) for i, t in texts.items()
    }
    assert all(row.taken == row["size"] * row.copies for row in rows)
    assert_follows_weights(rows)
    assert "Python" not in get_final_plan(mix_df) and "Arrow" not in get_final_plan(
        mix_df
    )


@pytest.mark.parametrize("share", [0.1, 1.0, 5.0])
def test_redistributes_excess_until_no_source_exceeds_cap(spark, share):
    sizes = {
        "tiny": 1,
        "small": 40,
        "empty": 0,
        "unwanted": 70,
        "large": 500,
        None: 300,
    }
    weights = {
        "tiny": 9.0,
        "small": 2.0,
        "empty": 4.0,
        "unwanted": 0.0,
        "large": 1.0,
        None: 3.5,
    }
    rows = [(source, size, weights[source]) for source, size in sizes.items()]
    sources_df = spark.createDataFrame(
        rows, "source STRING, source_size BIGINT, weight DOUBLE"
    )
    targets_df = compute_source_targets(sources_df, share).select("source", "target")
    assert_rows_equal(targets_df, compute_capped_targets(sizes, weights, share).items())


def test_mix_matches_plan_for_edge_case_rows_regardless_of_partitioning(spark):
    rows = make_edge_case_rows() + [(8, "a b", "en", "copies")] * 200
    weights = cyclic_weights([5, 2, 1])
    planned = plan_mix(
        with_conflicting_columns(documents(spark, rows, 1)), weights
    ).collect()
    assert_rows_equal([row[:4] for row in planned], rows)
    assert_follows_weights(planned)
    assert_extra_columns_preserved(planned, "size", "target", "copies")

    mixed = mix_sources(
        with_conflicting_columns(documents(spark, rows, 4)), weights
    ).collect()
    assert Counter(r[:4] for r in mixed) == Counter(
        r[:4] for r in planned for _ in range(r.copies)
    )
    assert_extra_columns_preserved(mixed)


def test_excludes_sources_without_a_weight(spark):
    rows = [
        (n, "one two", None, source) for n, source in enumerate(["a", "b", None] * 10)
    ]
    mixed_df = mix_sources(documents(spark, rows), named_weights({"a": 1}))
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 30}


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), cyclic_weights([1])).collect() == []
