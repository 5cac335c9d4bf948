from collections import Counter

import numpy as np

import corpus_pipeline
from loadwright.llm.bpe import ByteTokenizer
from loadwright.llm.queries import TOKENIZER_FILE
from loadwright.storage.scratch import materialize
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    def make_common_text(seed, num_words, line_words=9):
        return generate_text(seed, num_words, "abcdefgh", line_words)

    clean_texts = {n: make_common_text(n, 45) for n in range(20)} | {
        20: make_common_text(20, 200, line_words=200)
    }
    dirty_texts = {
        21: "12 34 56",
        22: clean_texts[0],
        23: f"{make_common_text(23, 18)}\n{clean_texts[1]}",
        24: f"{clean_texts[20]} abc",
    }
    rare_texts = {n: generate_text(n, 45, "stuvwxyz") for n in (30, 31)}
    rows = [
        (n, text, "front", "common") for n, text in (clean_texts | dirty_texts).items()
    ]
    rows += [(n, text, "back", "rare") for n, text in rare_texts.items()]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer = ByteTokenizer.from_file(TOKENIZER_FILE)
    expected = clean_texts | rare_texts | {23: make_common_text(23, 18)}
    assert all(
        tokenizer.decode(np.array(row.token_ids)) == expected[row.doc_id]
        for row in actual
    )
    assert all(row.text == expected[row.doc_id] for row in actual)
    copies = Counter(row.doc_id for row in actual)
    assert [copies.pop(doc_id) for doc_id in rare_texts] == [3, 3]
    assert set(copies.values()) == {1} and len(copies) in (18, 19)


def test_stages_handle_edge_case_rows_and_preserve_columns(spark):
    edge_case_df = materialize(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    ids_by_stage = {}
    for name, stage in filters:
        output_df = stage(spark, edge_case_df, "")
        assert output_df.dtypes == edge_case_df.dtypes
        assert_extra_columns_preserved(rows := output_df.collect())
        ids_by_stage[name] = Counter(row.doc_id for row in rows)
    input_ids = Counter(row[0] for row in make_edge_case_rows())
    assert input_ids - ids_by_stage["language_id"] == Counter(
        [None, 3, 4, 5, 2**63 - 2]
    )
    assert input_ids - ids_by_stage["line_dedup"] == Counter([2])
    assert input_ids - ids_by_stage["near_dedup"] == Counter([1, 2])
    assert ids_by_stage["mix_sources"][6] == 3
    assert (
        Counter(row.doc_id for row in tokenize(spark, edge_case_df, "").collect())
        == input_ids
    )


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
