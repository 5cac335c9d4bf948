"""NumPy and Arrow helpers for batch slicing, byte access and hashing on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Target bytes of text per batch slice. A single row may exceed this.
SLICE_BYTES = 2**21

# Spans up to this length use vectorized hashing in 8-byte chunks; longer ones are hashed in a loop.
_SHORT_SPAN_BYTES = 96
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches_by_size(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose text `columns` total roughly `size` bytes."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        slice_ids = lengths_to_offsets(lengths)[:-1] // size
        for start, stop in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat `values` and the length of each list."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their offsets, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_rows(
    columns: Iterable[np.ndarray], row_count: int, seed: int = 0
) -> np.ndarray:
    """Hash each row of the given 64-bit columns. The hash depends on column order."""
    hashes = np.repeat(mix64(np.array([seed + 1], np.uint64)), row_count)
    for column in columns:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        hashes = mix64(
            hashes
            ^ (uint64_view[offsets] & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
        )
        active = np.flatnonzero((remaining > 8) & (remaining <= _SHORT_SPAN_BYTES))
        if active.size:
            hashes[active] = update_hashes(
                hashes[active], offsets[active] + 8, remaining[active] - 8
            )
        return hashes

    hashes = update_hashes(mix64(lengths.astype(np.uint64)), starts, lengths)
    for span in np.flatnonzero(lengths > _SHORT_SPAN_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    data = np.insert(data, offsets, 0x20)
    space_mask = is_space(data)
    boundaries = np.flatnonzero(space_mask[1:] != space_mask[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return hash_spans(data, starts, ends - starts), word_counts
