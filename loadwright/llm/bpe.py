"""Byte-level BPE encoding and decoding. Long texts are split, encoded in parallel and merged."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import slice_batches_by_size, to_list_array, get_utf8_buffers
from loadwright.llm.columns import text_or_empty
from loadwright.operators.joins import union_all
from loadwright.storage.scratch import materialize

# Maximum size in bytes of a leaf, the chunk of text encoded in a single call.
LEAF_BYTES = 2**15

# Pre-tokenization regex that splits text before BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id BIGINT, token_ids ARRAY<INT>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text STRING"

# `node` is a zero-based index among a text's remaining `nodes`. `text_number` is a source row id.
_NODE_SCHEMA = "text_number BIGINT, doc_id BIGINT, node BIGINT, nodes BIGINT"


class ByteTokenizer:
    """A byte-level BPE tokenizer that produces the same ids as the `tokenizers` library.

    Special tokens are recognised in the input text but never added automatically.
    """

    def __init__(self, definition: str) -> None:
        """Initialize from `definition`, the contents of a `tokenizers` JSON file."""
        config = json.loads(definition)
        _validate_tokenizer_definition(config)
        self._definition = definition
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _unicode_to_bytes()
        self._ordinary = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._special
        }
        id_to_token = {token_id: token for token, token_id in self._ordinary.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 1)], pa.binary()
        )

    @classmethod
    def from_file(cls, filename: str, directory: str | None = None) -> ByteTokenizer:
        """Load a JSON file from `directory` (default: TOKENIZER_DIR). Only the driver reads it."""
        path = Path(
            os.environ["TOKENIZER_DIR"] if directory is None else directory, filename
        )
        return cls(path.read_text(encoding="utf-8"))

    def encode_leaf(self, text: str) -> np.ndarray:
        """Encode a leaf-sized text into token ids."""
        return self._leaf_encoder.encode_to_numpy(text, allowed_special="all").view(
            np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, _ = get_utf8_buffers(
            self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        )
        return data.tobytes().decode(errors="replace")

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the encoding of their concatenation.

        Re-encodes a window around the boundary. If the tokens at its edges are unchanged, tokens
        outside it are unaffected, because a token sequence is a valid encoding whenever every
        adjacent pair is. Otherwise the window doubles, in the worst case to cover both inputs.
        """
        ids = np.concatenate([left, right])
        boundary = len(left)
        margin = max([8, *(len(token.encode()) for token in self._special)])
        window_radius = 2 * margin
        while True:
            start = self._character_start(ids, max(boundary - window_radius, 0), -1)
            stop = self._character_start(
                ids, min(boundary + window_radius, len(ids)), +1
            )
            old_ids = ids[start:stop]
            new_ids = self._window_encoder.encode(
                self.decode(old_ids), add_special_tokens=False
            ).ids
            left_matches = start == 0 or new_ids[:margin] == old_ids[:margin].tolist()
            right_matches = (
                stop == len(ids) or new_ids[-margin:] == old_ids[-margin:].tolist()
            )
            if left_matches and right_matches:
                return np.concatenate(
                    [ids[:start], np.array(new_ids, np.int32), ids[stop:]]
                )
            window_radius *= 2

    def _character_start(self, ids: np.ndarray, index: int, step: int) -> int:
        """Scan from `index` by `step` to the nearest token boundary that splits no character."""
        while 0 < index < len(ids) and _is_continuation_byte(
            self._tokens[ids[index]].as_py()[0]
        ):
            index += step
        return index

    @cached_property
    def _leaf_encoder(self) -> tiktoken.Encoding:
        """Leaf encoder: 6x as fast as `_window_encoder`, but fails on a run of a million spaces."""
        return tiktoken.Encoding(
            "leaves",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ordinary,
            special_tokens=self._special,
        )

    @cached_property
    def _window_encoder(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_str(self._definition)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder


def encode(
    documents_df: DataFrame, tokenizer: ByteTokenizer, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Tokenize each row into (`doc_id`, `token_ids`), using a tree reduction for long texts.

    A text longer than `leaf_bytes` is repeatedly split at its midpoint until the chunks fit. These
    leaves are distributed across the cluster and encoded. Siblings are then merged level by level
    with `ByteTokenizer.concatenate`, which gives exactly the same ids as encoding the whole text.
    Shorter texts are encoded directly, without a shuffle.

    Null and empty texts produce no ids. Rows with a null or duplicate `doc_id` are encoded separately.
    """
    short_df, long_df = _split_by_length(documents_df, leaf_bytes)
    encoded_df = short_df.mapInArrow(partial(_encode_texts, tokenizer), _ENCODED_SCHEMA)
    return union_all([encoded_df, *_encode_as_trees(long_df, tokenizer, leaf_bytes)])


def decode(encoded_df: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Decode each row into (`doc_id`, `token_ids`, `text`), keeping special tokens in the text.

    Null and unknown token ids are skipped, and a null array decodes to an empty string.
    """
    encoded_df = encoded_df.selectExpr(
        "CAST(doc_id AS BIGINT)", "CAST(token_ids AS ARRAY<INT>)"
    )
    return encoded_df.mapInArrow(partial(_decode_ids, tokenizer), _DECODED_SCHEMA)


def round_trip(
    documents_df: DataFrame, tokenizer: ByteTokenizer, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Run `encode` then `decode`, fused to use one Python worker per task instead of two."""

    def encode_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_ids(tokenizer, _encode_texts(tokenizer, batches))

    short_df, long_df = _split_by_length(documents_df, leaf_bytes)
    decoded_dfs = [
        decode(df, tokenizer) for df in _encode_as_trees(long_df, tokenizer, leaf_bytes)
    ]
    return union_all(
        [short_df.mapInArrow(encode_and_decode, _DECODED_SCHEMA), *decoded_dfs]
    )


def _split_by_length(
    documents_df: DataFrame, leaf_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split (`doc_id`, `text`) rows into those that fit in one leaf and those that do not."""
    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    is_long = F.octet_length("text") > leaf_bytes
    return texts_df.filter(~is_long), texts_df.filter(is_long)


def _encode_as_trees(
    texts_df: DataFrame, tokenizer: ByteTokenizer, leaf_bytes: int
) -> Iterator[DataFrame]:
    """Encode texts by tree reduction, yielding the texts completed at each merge level."""
    texts_df = texts_df.select(F.monotonically_increasing_id().alias("number"), "*")
    leaves_df = materialize(
        texts_df.mapInArrow(
            partial(_split_into_leaves, leaf_bytes), f"{_NODE_SCHEMA}, text STRING"
        )
    )
    max_leaves = leaves_df.agg(F.max("nodes")).first()[0] or 1
    schema = f"{_NODE_SCHEMA}, token_ids ARRAY<INT>"
    leaves_df = leaves_df.repartition("text_number", "node")
    level_df = leaves_df.mapInArrow(partial(_encode_texts, tokenizer), schema)
    for _ in range(max_leaves.bit_length() - 1):
        siblings_df = level_df.filter("nodes > 1").repartition(
            "text_number", F.expr("node div 2")
        )
        siblings_df = siblings_df.sortWithinPartitions("text_number", "node")
        level_df = materialize(
            siblings_df.mapInArrow(partial(_merge_siblings, tokenizer), schema)
        )
        yield level_df.filter("nodes = 1").select("doc_id", "token_ids")


def _split_into_leaves(
    leaf_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        chunks = [row["text"][0].as_py().encode()]
        for _ in range(((len(chunks[0]) - 1) // leaf_bytes).bit_length()):
            chunks = [half for chunk in chunks for half in _split_in_half(chunk)]
        leaves = row.select(["number", "doc_id"]).take([0] * len(chunks))
        leaves = leaves.append_column("node", pa.array(range(len(chunks)), pa.int64()))
        leaves = leaves.append_column("nodes", pa.repeat(len(chunks), len(chunks)))
        yield leaves.append_column("text", pa.array(chunks, pa.string()))


def _split_in_half(text: bytes) -> tuple[bytes, bytes]:
    middle = len(text) // 2
    while middle and _is_continuation_byte(text[middle]):
        middle -= 1
    return text[:middle], text[middle:]


def _encode_texts(
    tokenizer: ByteTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        id_arrays = [tokenizer.encode_leaf(text) for text in batch["text"].to_pylist()]
        yield batch.drop_columns("text").append_column(
            "token_ids", _to_id_list_array(id_arrays)
        )


def _merge_siblings(
    tokenizer: ByteTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each pair of sibling nodes into its parent. Siblings must be adjacent and in order."""
    nodes = (
        (
            key | {"node": key["node"] // 2, "nodes": key["nodes"] // 2},
            ids.values.to_numpy(),
        )
        for batch in batches
        for key, ids in zip(
            batch.drop_columns("token_ids").to_pylist(), batch["token_ids"]
        )
    )
    for parent_key, children in groupby(nodes, itemgetter(0)):
        ids = reduce(tokenizer.concatenate, map(itemgetter(1), children))
        key_columns = {
            name: pa.array([value], pa.int64()) for name, value in parent_key.items()
        }
        yield pa.record_batch(key_columns | {"token_ids": _to_id_list_array([ids])})


def _decode_ids(
    tokenizer: ByteTokenizer, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=512):
            id_lists = chunk["token_ids"]
            end_offsets = np.cumsum(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
            id_arrays = np.split(
                id_lists.flatten().fill_null(-1).to_numpy(), end_offsets
            )[:-1]
            yield chunk.append_column(
                "text", pa.array(map(tokenizer.decode, id_arrays), pa.string())
            )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _to_id_list_array(id_arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(id_arrays), np.array([len(ids) for ids in id_arrays])
    )


def _is_continuation_byte(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _unicode_to_bytes() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (U+0100 onward) back to unprintable bytes."""
    unprintable = [*range(0x00, 0x21), *range(0x7F, 0xA1), 0xAD]
    return dict(enumerate(unprintable, start=0x100))


def _validate_tokenizer_definition(definition: dict) -> None:
    """Require a byte-level BPE that leaves its input unchanged and assigns ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    options = ("lstrip", "rstrip", "single_word")
    is_supported = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token[option] for token in definition["added_tokens"] for option in options
        )
    )
    if not is_supported:
        raise ValueError(
            "the tokenizer must be a byte-level BPE that leaves its text unchanged"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the tokenizer's ids must follow the order of its merges")
