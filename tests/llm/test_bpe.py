import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from loadwright.llm.bpe import ByteTokenizer, decode, encode, round_trip
from loadwright.llm.queries import TOKENIZER_FILE, token_digests
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal

# Fragments that tokenize differently when concatenated.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    " ",
    "　",
    "'",
    "'s",
    "'ll",
    "!",
    "-",
    "a",
    "l",
    "s",
    "the",
    "0",
    "00",
    "é",
    "漢",
    "😀",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "\x00",
    "\x1c",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def get_reference_token_ids(reference_tokenizer, text):
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


def generate_edge_case_text(rng, num_fragments):
    fragments = rng.sample(EDGE_CASE_FRAGMENTS, rng.randint(1, 6))
    return "".join(
        rng.choice(fragments) * rng.choice([1, 1, 1, 2, 40])
        for _ in range(num_fragments)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_tokenizers_library(spark, corpus, library):
    encoded = {
        doc_id: get_reference_token_ids(library, text)
        for doc_id, text in corpus.column("text").items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert_rows_equal(token_digests(spark, corpus.dir), expected)


def test_concatenate_matches_reference_at_any_split_point(tokenizer, library):
    rng = random.Random(1)
    for _ in range(3000):
        text = generate_edge_case_text(rng, 60)
        offset = rng.randint(0, len(text))
        leaves = tokenizer.encode_leaf(text[:offset]), tokenizer.encode_leaf(
            text[offset:]
        )
        assert tokenizer.concatenate(*leaves).tolist() == get_reference_token_ids(
            library, text
        ), (text, offset)


def test_round_trips_deep_merge_trees_and_edge_case_rows(spark, tokenizer, library):
    rng = random.Random(2)
    texts = [
        "a" * 9001,
        "\n" * 9001 + "x",
        *(generate_edge_case_text(rng, 1500) for _ in range(12)),
    ]
    rows = [row[:2] for row in make_edge_case_rows()] + [
        (None, text) for text in texts
    ] * 2
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows)), tokenizer, leaf_bytes=3000
    )
    expected = [
        (doc_id, get_reference_token_ids(library, text), text or "")
        for doc_id, text in rows
    ]
    assert_rows_equal(decode(encoded_df, tokenizer), expected)
    assert_rows_equal(round_trip(documents(spark, rows), tokenizer), expected)


def test_encodes_a_million_consecutive_newlines(spark, tokenizer, library):
    text = "x" + "\n" * 1_100_001 + "x"
    (row,) = encode(
        documents(spark, [(1, text)]), tokenizer, leaf_bytes=2**19
    ).collect()
    assert row.token_ids == get_reference_token_ids(library, text)


def test_decode_handles_invalid_and_null_token_ids(spark, tokenizer, library):
    malformed_ids = [get_reference_token_ids(library, "😀")[0], 64, 99_999, 50256]
    rows = [(1, malformed_ids), (2, None), (3, [None, 64, -1])]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id BIGINT, token_ids ARRAY<INT>"), tokenizer
    )
    expected = [(1, library.decode(malformed_ids, False)), (2, ""), (3, "a")]
    assert_rows_equal(decoded_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark, tokenizer):
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.from_file("word_bpe_49k.json")
