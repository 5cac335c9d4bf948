from collections import Counter

import numpy as np
import pyarrow as pa

from loadwright.llm.arrays import get_utf8_buffers
from loadwright.llm.queries import texts_without_repeated_passages
from loadwright.llm.substring_dedup import find_chunk_starts, remove_repeated_passages
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, group_by


def split_into_chunks(*texts):
    data, offsets = get_utf8_buffers(pa.array(texts))
    return [
        part.tobytes()
        for part in np.split(data, find_chunk_starts(data, offsets, 16))[1:]
    ]


def find_expected_duplicate_spans(texts):
    """Yield (doc_id, cleaned text, duplicate spans, removed bytes) from a sequential scan."""
    seen = set()
    for doc_id, text in sorted(texts.items()):
        spans, start = [], 0
        for chunk in split_into_chunks(text):
            if chunk in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] == start else start
                )
                spans.append((span_start, start + len(chunk)))
            seen.add(chunk)
            start += len(chunk)
        spans, data = [(a, b) for a, b in spans if b - a >= 100], bytearray(
            text.encode()
        )
        for start, end in reversed(spans):
            del data[start:end]
        yield doc_id, data.decode(), spans, sum(end - start for start, end in spans)


def test_query_matches_reference_and_finds_all_long_duplicates(spark, corpus):
    rows = texts_without_repeated_passages(spark, corpus.dir).collect()
    texts = corpus.column("text")
    assert_rows_equal([row[:4] for row in rows], find_expected_duplicate_spans(texts))

    tokens = {doc_id: text.split(" ") for doc_id, text in texts.items()}
    ngrams = {
        (hash(tuple(w[n : n + 51])), i)
        for i, w in tokens.items()
        for n in range(len(w) - 50)
    }
    doc_id_groups = [
        sorted(i for _, i in group)
        for group in group_by(ngrams, lambda ngram: ngram[0]).values()
    ]
    duplicate_doc_ids = {doc_id for ids in doc_id_groups for doc_id in ids[1:]}
    assert duplicate_doc_ids and duplicate_doc_ids <= {
        row.doc_id for row in rows if row.removed_bytes
    }


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2000, "abcdéñ漢😀")
    before = split_into_chunks(text)
    after = split_into_chunks(text[:5000] + "inserted" + text[5000:])
    assert "".join(chunk.decode() for chunk in before) == text
    assert 1 <= (Counter(after) - Counter(before)).total() <= 4


def test_chunking_is_independent_of_other_texts_in_batch():
    texts = [generate_text(n, n) for n in range(40)]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]


def test_repeated_word_produces_identical_chunks():
    assert (
        Counter(split_into_chunks(generate_text(1, 9) + " again" * 100))[b"again "] > 90
    )


def test_removes_shifted_passages_and_keeps_short_duplicates(spark):
    passages = [generate_text(-n, 51, line_words=99) for n in range(1, 41)]
    phrase = generate_text(999, 12)
    snippets = [*passages, *passages, *[phrase] * 40]
    rows = [
        (n, f"{generate_text(100 + n, n)} {snippet} {generate_text(500 + n, 30)}")
        for n, snippet in enumerate(snippets)
    ]
    cleaned = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id for row in cleaned if row.removed_bytes} == set(range(40, 80))
    assert {row.doc_id for row in cleaned if row.repeated_bytes} == set(range(80))
    assert all(
        row.text.endswith(generate_text(500 + row.doc_id, 30)) for row in cleaned
    )


def test_handles_edge_case_rows(spark):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    cleaned = remove_repeated_passages(edge_case_df).collect()
    expected = [
        (doc_id, "" if doc_id == 2 else text)
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal([row[:2] for row in cleaned], expected)
    assert_extra_columns_preserved(cleaned)
    assert remove_repeated_passages(documents(spark, [])).collect() == []
