"""Substring deduplication using content-defined chunking with a gear rolling hash.

Each chunk boundary depends only on the few bytes around it, so a passage produces the same chunks
at any offset, and an insertion changes only the chunks it touches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    slice_batches_by_size,
    hash_rows,
    hash_spans,
    is_space,
    mix64,
    get_utf8_buffers,
)
from loadwright.llm.columns import document_key, index_array, let, unpack_row, pack_row
from loadwright.operators.joins import skew_safe_lookup
from loadwright.session import SHUFFLE_CLEANUP_SETTINGS, settings
from loadwright.storage.scratch import materialize

# One random number per byte value. Each step shifts the 32-bit hash by 2, so it spans 16 bytes.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_GEAR_SHIFT = 2
_GEAR_BYTES = 32 // _GEAR_SHIFT

_MAX_HASH = np.uint32(2**32 - 1)
_CHUNK_SCHEMA = "digest BIGINT, start INT, end INT, seen_in_text BOOLEAN"


def chunk_documents(documents: DataFrame, radius: int = 16) -> DataFrame:
    """Return one row per chunk with its `document`, `digest`, byte range and `seen_in_text` flag.

    `seen_in_text` is true if the same chunk occurs earlier in the document.
    """
    texts = documents.select(document_key().alias("document"), "text")
    return texts.mapInArrow(
        partial(_chunk_batches, radius),
        f"{texts.drop('text').schema.toDDL()}, {_CHUNK_SCHEMA}",
    )


def remove_repeated_passages(
    documents: DataFrame, radius: int = 16, min_bytes: int = 100
) -> DataFrame:
    """Return the input rows with duplicate passages removed from `text`.

    A chunk is a duplicate if it occurs earlier in the same text or in a document with a smaller id.
    Adjacent duplicates totalling at least `min_bytes` form a passage; shorter matches are treated
    as coincidental. Chunks are about 2 * `radius` bytes long, and the chunk at either end of a
    copied passage is usually retained, so the defaults detect copies of 50 words or more.

    Adds `removed_spans` (`start` and `end` UTF-8 byte offsets in the original text), their total
    length `removed_bytes`, and `repeated_bytes`, which also counts a passage's first occurrence.

    Null and empty texts are unchanged. Null ids sort last. Rows that share an id, including
    duplicate rows, are not deduplicated against each other.
    """
    chunks = chunk_documents(documents, radius)
    duplicate_digests = (
        chunks.groupBy("digest")
        .agg(
            F.min("document.id").alias("first_id"),
            F.expr(
                "min(document.id) != max(document.id) OR any(seen_in_text) AS is_repeated"
            ),
        )
        .where("is_repeated")
    )
    is_duplicate = F.col("seen_in_text") | (F.col("document.id") > F.col("first_id"))
    span = F.struct("start", "end")
    passages = (
        skew_safe_lookup(chunks, duplicate_digests, "digest", "inner")
        .groupBy("document")
        .agg(
            _merge_adjacent_spans(
                F.collect_list(F.when(is_duplicate, span)), min_bytes
            ).alias("removed"),
            _total_length(_merge_adjacent_spans(F.collect_list(span), min_bytes)).alias(
                "repeated"
            ),
        )
    )
    with settings(documents.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        passages = materialize(passages.where("repeated > 0"))

    rows = documents.select(pack_row(), document_key().alias("document"))
    text = F.col("row.text")
    removed_spans = F.coalesce("removed", F.array())
    return unpack_row(
        rows.join(passages, "document", "left"),
        text=F.when(
            F.size(removed_spans) > 0, _remove_spans(text, removed_spans)
        ).otherwise(text),
        removed_spans=removed_spans,
        removed_bytes=_total_length(removed_spans),
        repeated_bytes=F.coalesce("repeated", F.lit(0)),
    )


def find_chunk_starts(data: np.ndarray, offsets: np.ndarray, radius: int) -> np.ndarray:
    """Return the byte offset of each chunk in a buffer of concatenated texts.

    A boundary is placed where the gear hash is the local minimum within `radius` bytes (Bjørner,
    Blass and Gurevich, 2010). Unlike a bitmask test, this needs no minimum or maximum chunk size,
    which would make each boundary depend on the previous one. Word starts take priority over other
    positions, and characters are never split. A run of one repeated word is split at every copy.
    """
    padding = max(radius, _GEAR_BYTES)
    padded = np.insert(data, np.repeat(offsets, padding), 0x20)
    hashes, window_size = _GEAR_TABLE[padded], 1
    while window_size < _GEAR_BYTES:
        hashes[window_size:] += hashes[:-window_size] << (_GEAR_SHIFT * window_size)
        window_size *= 2

    space_mask = is_space(padded)
    ranks = (hashes >> 1) | ((~np.roll(space_mask, 1)).astype(np.uint32) << 31)
    ranks[space_mask | (padded & 0xC0 == 0x80)] = _MAX_HASH
    minima = _sliding_minimum(ranks, radius)
    left_min = minima[: -radius - 1]
    current = ranks[radius:-radius]
    right_min = minima[radius + 1 :]
    is_tied_word = (current == left_min) & (current < 2**31)
    boundaries = (
        np.flatnonzero(((current < left_min) | is_tied_word) & (current <= right_min))
        + radius
    )

    pad_counts = np.searchsorted(
        offsets + padding * np.arange(len(offsets)), boundaries, side="right"
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[boundaries - padding * pad_counts] = is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of values[i : i + width] for every full window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _chunk_batches(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        data, offsets = get_utf8_buffers(batch["text"])
        starts = find_chunk_starts(data, offsets, radius)
        lengths = np.diff(starts, append=len(data))
        row_indices = np.searchsorted(offsets, starts, side="right") - 1
        digests = hash_spans(data, starts, lengths)
        relative_starts = (starts - offsets[row_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_indices),
                "digest": digests.view(np.int64),
                "start": relative_starts,
                "end": relative_starts + lengths.astype(np.int32),
                "seen_in_text": pd.Index(
                    hash_rows([row_indices, digests], len(row_indices))
                ).duplicated(),
            }
        )


def _merge_adjacent_spans(spans: Column, min_bytes: int) -> Column:
    """Merge adjacent spans and return those at least `min_bytes` long, sorted by offset."""
    starts = F.sort_array(F.array_except(spans["start"], spans["end"]))
    ends = F.sort_array(F.array_except(spans["end"], spans["start"]))
    merged = F.zip_with(
        starts, ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return F.filter(merged, lambda span: span["end"] - span["start"] >= min_bytes)


def _total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given sorted byte ranges from `text`."""

    def extract_segments(data: Column) -> Column:
        def get_segment_before(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, index)["start"], F.length(data))
            return F.substring(data, start + 1, end - start).cast("string")

        return F.transform(index_array(F.size(spans) + 1), get_segment_before)

    return F.array_join(let(text.cast("binary"), extract_segments), "")
