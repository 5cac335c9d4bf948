import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loadwright.llm import queries
from loadwright.llm.minhash import MinHash
from loadwright.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def find_duplicates_brute_force(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return [
        (i, len(shingle_sets[i]), min(members), i == min(members))
        for i, members in components.items()
    ]


def test_query_matches_reference_sql(spark, corpus):
    components_df = queries.near_duplicate_components(spark, corpus.dir)
    corpus.assert_matches(components_df, queries.NEAR_DUPLICATE_COMPONENTS_SQL)


@pytest.mark.parametrize("words", [6, 60, 6000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(words):
    tokens = [f"w{n}" for n in range(words)]
    texts = pa.array([" ".join(tokens), " ".join(tokens[: words * 2 // 3])])
    hashers = [MinHash(shingle_words=1, seed=seed) for seed in range(40)]
    signatures = [hasher.signatures(hasher.shingle_sets(texts)) for hasher in hashers]
    assert np.mean([a == b for a, b in signatures]) == pytest.approx(2 / 3, abs=0.02)


def test_finds_duplicate_pairs_that_do_not_match_bucket_centre(spark, monkeypatch):
    monkeypatch.setattr("loadwright.llm.near_duplicates.CENTRES_PER_LANE", 2)
    rng = random.Random(1)
    base_words = generate_text(1, 300).split()
    passage = generate_text(2, 80)
    edited = [
        [w if rng.random() > 0.017 else f"e{n}" for w in base_words] for n in range(120)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_text(100 + n, rng.randint(5, 40))}" for n in range(120)
    ]
    sliding_windows = [
        generate_text(3, 500).split()[start : start + 100]
        for start in range(0, 400, 10)
    ]
    threshold_cases = [
        generate_text(4, 104).split()[:length] for length in (104, 84, 67)
    ]
    texts = shared_prefix_texts + [
        " ".join(words) for words in edited + sliding_windows + threshold_cases
    ]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é", "", " ", None, None]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)), find_duplicates_brute_force(rows)
    )


def test_handles_edge_case_rows(spark):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = [
        (i, len(shingles(text)), 1 if i == 2 else i, i != 2)
        for i, text, *_ in make_edge_case_rows()
    ]
    assert_rows_equal(find_near_duplicates(edge_case_df), expected)
    deduped_rows = drop_near_duplicates(edge_case_df).collect()
    assert_rows_equal(
        [row[:4] for row in deduped_rows],
        {row for row in make_edge_case_rows() if row[0] != 2},
    )
    assert_extra_columns_preserved(deduped_rows)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
