from loadwright.llm import queries
from loadwright.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_final_plan


def test_query_matches_reference_sql(spark, corpus):
    deduped_df = queries.texts_without_repeated_lines(spark, corpus.dir)
    corpus.assert_matches(deduped_df, queries.TEXTS_WITHOUT_REPEATED_LINES_SQL)
    assert "Python" not in get_final_plan(deduped_df) and "Arrow" not in get_final_plan(
        deduped_df
    )


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    cases = [
        (1, "a\nb\nc\nd\ne", "a\nb\nc\nd\ne", []),
        (2, "x\nb\nc\nd\ne\ny", "x\ny", [1, 2, 3, 4]),
        (3, "a\nb\nz\nd\ne", "a\nb\nz\nd\ne", []),
        (4, "\na\r\n \nb\r\nc\r\n\nend", "\n\nend", [1, 2, 3, 4]),
        (5, "p\nq\nr\ns\np\nq\nr", "p\nq\nr\ns", [4, 5, 6]),
        (6, "ab\nc\nd", "ab\nc\nd", []),
        (7, "\n\n\n\n\n", "\n\n\n\n\n", []),
        (None, "c\nd\ne", "", [0, 1, 2]),
    ]
    deduped_df = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    expected = [(doc_id, text, removed) for doc_id, _, text, removed in cases]
    assert_rows_equal(deduped_df.select("doc_id", "text", "removed_lines"), expected)


def test_handles_edge_case_rows(spark):
    deduped_rows = remove_repeated_lines(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    ).collect()
    expected = [
        (doc_id, "" if doc_id == 2 else text)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal([row[:2] for row in deduped_rows], expected)
    assert_extra_columns_preserved(deduped_rows, "removed_lines")
    assert remove_repeated_lines(documents(spark, [])).collect() == []
