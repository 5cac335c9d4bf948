"""Check that each document query returns one row per input row on edge-case and empty tables."""

import pytest

from loadwright.llm import queries
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal


@pytest.fixture(
    scope="module", params=[make_edge_case_rows(), []], ids=["odd", "empty"]
)
def folder_and_rows(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    df = documents(spark, request.param)
    with_conflicting_columns(df).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir), request.param


@pytest.mark.parametrize(
    "query",
    [
        queries.katz_scores,
        queries.near_duplicate_components,
        queries.predicted_languages,
        queries.shard_manifest,
        queries.source_mix,
        queries.texts_without_repeated_lines,
        queries.texts_without_repeated_passages,
        queries.token_digests,
    ],
)
def test_returns_one_row_per_input_row(spark, folder_and_rows, query):
    data_dir, rows = folder_and_rows
    actual = query(spark, data_dir).collect()
    assert_rows_equal([(row.doc_id,) for row in actual], [row[:1] for row in rows])
