"""Pack narrow records of 64-bit columns into compressed BINARY blocks for shuffling.

A corpus has one n-gram per word. Shuffling them as rows would cost about 30 bytes each, and per-row
overhead would dominate the runtime. Instead, each task packs its records for a shard into one
block, at about 6 bytes per record, and Spark shuffles the blocks.

With thousands of shards, a task would have only a few records per shard. In that case each block
covers a range of `span` shards, and `route_blocks` repartitions it in further shuffle stages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import cycle, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from loadwright.llm.arrays import find_run_starts

Columns = Sequence[np.ndarray]

# Values in [0, limit) are stored inline. Others are dictionary-encoded, with codes starting here.
SMALL_VALUE_LIMIT = 2**22

RECORDS_PER_BATCH = 2**19

# Maximum number of blocks that a task partitions its records into.
FAN_OUT = 256

BLOCK_SCHEMA = "shard INT, span INT, block BINARY"

# Below this many values, compressing byte planes separately saves too little to be worth the time.
_SMALL_ARRAY_THRESHOLD = 512


def pack_block(
    columns: Columns, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Serialize equal-length INT64 columns into a compressed block.

    Each column is encoded as 32-bit codes plus a dictionary of large values. Each byte plane (all
    first bytes, all second bytes, etc.) is compressed separately because their entropy differs.
    """
    arrays = [array for column in columns for array in _encode_32bit(column)]
    header = np.array([len(arrays), *map(len, arrays)], "<u4")
    compressor = compressor or _create_compressor()
    stream = compressor.compressobj(
        header.nbytes + sum(array.nbytes for array in arrays)
    )
    chunks = [stream.compress(header)]
    for array in filter(len, arrays):
        planes = array.view(np.uint8).reshape(len(array), -1).T.copy()
        for plane in planes if len(array) >= _SMALL_ARRAY_THRESHOLD else [planes]:
            chunks += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def unpack_block(block: bytes) -> list[np.ndarray]:
    """Deserialize a block created by `pack_block` into its original columns."""
    data = np.frombuffer(zstandard.decompress(block), np.uint8)
    offset = 4 + 4 * int(data[:4].view("<u4")[0])
    arrays = []
    for length, width in zip(data[4:offset].view("<u4").tolist(), cycle([4, 8])):
        values = np.zeros((length, 8), np.uint8)
        for byte_index in range(width):
            values[:, byte_index], offset = (
                data[offset : offset + length],
                offset + length,
            )
        arrays.append(values.view("<i8").ravel())
    for column, dictionary in zip(arrays[0::2], arrays[1::2]):
        large_indices = np.flatnonzero(column >= SMALL_VALUE_LIMIT)
        column[large_indices] = dictionary[column[large_indices] - SMALL_VALUE_LIMIT]
    return arrays[0::2]


def partition_into_blocks(
    columns: Columns, shards: np.ndarray, shard_count: int, **labels: int
) -> pa.RecordBatch:
    """Partition records by shard range into BLOCK_SCHEMA rows, with `labels` as extra columns."""
    return _partition_by_span(columns, shards, _routing_spans(shard_count)[0], labels)


def route_blocks(blocks_df: DataFrame, shard_count: int) -> DataFrame:
    """Repartition the output of `partition_into_blocks` until each block covers a single shard."""
    keys = blocks_df.drop("block").columns
    for span in _routing_spans(shard_count)[1:]:
        shuffled_df = blocks_df.hint("rebalance", "shard").sortWithinPartitions(*keys)
        blocks_df = shuffled_df.mapInArrow(
            partial(_repartition_blocks, keys, span), blocks_df.schema
        )
    return blocks_df


def normalize_batch_schema(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebuild a task's input batches so their Arrow schema matches the batches it creates."""
    return (pa.record_batch(batch.columns, batch.column_names) for batch in batches)


def groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple[int, ...], Iterator[pa.RecordBatch]]]:
    """Yield (key, batch iterator) for each group. Rows must be sorted by the integer `keys`."""
    runs = (
        (tuple(batch[key][start].as_py() for key in keys), batch[start:stop])
        for batch in batches
        for start, stop in pairwise(
            [*find_run_starts(*(batch[k].to_numpy() for k in keys)), len(batch)]
        )
    )
    return (
        (key, map(itemgetter(1), group)) for key, group in groupby(runs, itemgetter(0))
    )


def records(
    batches: Iterable[pa.RecordBatch], batch_size: int = RECORDS_PER_BATCH
) -> Iterator[list[np.ndarray]]:
    """Unpack the `block` column, yielding column arrays of about `batch_size` records at a time."""
    blocks = (
        unpack_block(cell.as_py()) for batch in batches for cell in batch["block"]
    )
    for first_block in blocks:
        buffer, record_count = [first_block], len(first_block[0])
        while record_count < batch_size and (block := next(blocks, None)):
            buffer.append(block)
            record_count += len(block[0])
        buffer = [np.concatenate(chunks) for chunks in zip(*buffer)]
        yield buffer


def radix_argsort(columns: Columns) -> np.ndarray:
    """Return stable sort indices that make records with equal leading columns adjacent.

    Uses a radix sort because NumPy sorts 16-bit digits many times faster than full-width integers.
    """
    order = np.arange(len(columns[0]))
    for codes, _ in map(_encode_32bit, reversed(columns)):
        for digits in filter(np.any, codes.view("<u2").reshape(-1, 2).T.copy()):
            order = order.take(digits.take(order).argsort(kind="stable"))
    return order


def sum_by_key(keys: Columns, values: np.ndarray) -> list[np.ndarray]:
    """Sum `values` by `keys`. Return the key columns in `radix_argsort` order, then the sums."""
    order = radix_argsort(keys)
    keys = [key.take(order) for key in keys]
    starts = find_run_starts(*keys)
    return [
        *(key.take(starts) for key in keys),
        np.add.reduceat(values.take(order), starts),
    ]


def sum_blocks_by_key(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    """Apply `sum_by_key` incrementally to blocks. Only the distinct keys need to fit in memory."""
    totals = []
    for chunk in records(batches, 2 * RECORDS_PER_BATCH):
        *keys, values = map(np.concatenate, zip(totals, chunk)) if totals else chunk
        totals = sum_by_key(keys, values)
    return totals


def _routing_spans(shard_count: int) -> list[int]:
    """Return the number of shards that a block covers at each routing stage."""
    spans = [1]
    while spans[0] * FAN_OUT < shard_count:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _partition_by_span(
    columns: Columns, shards: np.ndarray, span: int, labels: dict
) -> pa.RecordBatch:
    """Pack one block per range of `span` shards. If `span` > 1, records include their shard id."""
    base_shards = shards if span == 1 else shards // span * span
    order = radix_argsort([base_shards])
    starts = find_run_starts(base_shards[order])
    table = np.stack(columns if span == 1 else [*columns, shards], axis=1)
    compressor = _create_compressor()
    partitions = np.split(order, starts)[1:]
    blocks = [
        pack_block(table.take(indices, axis=0).T.copy(), compressor)
        for indices in partitions
    ]
    make_constant_column = partial(np.full, len(starts), dtype=np.int32)
    return pa.record_batch(
        {
            "shard": base_shards[order[starts]].astype(np.int32),
            "span": make_constant_column(span),
            "block": pa.array(blocks, pa.binary()),
            **{name: make_constant_column(value) for name, value in labels.items()},
        }
    )


def _repartition_blocks(
    keys: list[str], span: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (_, input_span, *labels), group_batches in groups(batches, *keys):
        if input_span <= span:
            yield from normalize_batch_schema(group_batches)
        else:
            for *columns, shards in records(group_batches):
                yield _partition_by_span(
                    columns, shards, span, dict(zip(keys[2:], labels))
                )


def _encode_32bit(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode a column as 32-bit codes plus a dictionary for the codes >= SMALL_VALUE_LIMIT."""
    codes = column.astype("<u4")
    large_indices = np.flatnonzero(column.view(np.uint64) >= SMALL_VALUE_LIMIT)
    dict_indices, dictionary = (
        pd.factorize(column[large_indices])
        if large_indices.size
        else (large_indices, large_indices)
    )
    codes[large_indices] = SMALL_VALUE_LIMIT + dict_indices
    return codes, dictionary


def _create_compressor() -> zstandard.ZstdCompressor:
    """Create a compressor with limited match search: token id bytes are skewed but rarely repeat."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=7, hash_log=10)
    return zstandard.ZstdCompressor(compression_params=params)
