"""Fit a Katz backoff n-gram model (Katz, 1987) on a full corpus.

    P(token | context) = discounted count / total of the context       if that n-gram was seen
                       = backoff(context) * P(token | shorter context)   otherwise

Unigrams back off to a single unknown token. No n-grams are pruned. The tables are built from the
lowest order up, since backoff weights depend on the probabilities of the next lower order.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.arrays import slice_batches_by_size, to_list_array
from loadwright.llm.blocks import (
    BLOCK_SCHEMA,
    partition_into_blocks,
    groups,
    pack_block,
    records,
    route_blocks,
    sum_by_key,
    sum_blocks_by_key,
)
from loadwright.llm.ngram_tables import (
    MAX_DISCOUNTED,
    NgramTable,
    context_keys,
    factorize_contexts,
    good_turing_discounts,
    ngram_keys,
    normalise,
)
from loadwright.llm.vocabulary import (
    BOUNDARY_TOKEN,
    CHUNK_BYTES,
    Vocabulary,
    count_tokens,
)
from loadwright.session import SHUFFLE_CLEANUP_SETTINGS, settings
from loadwright.storage.folders import Folder

Batches = Iterable[pa.RecordBatch]

# A context is split when its count exceeds the tokens per shard divided by this value. This caps
# the split contexts per shard at the same value, which bounds the data collected to the driver.
_PARTS_PER_SHARD = 4

# Spark's Arrow batches are too small to partition into blocks individually, so concatenate them.
_BATCHES_PER_CHUNK = 50

# Written last. Holds all model state that is not stored in the tables.
_METADATA_FILE = "model.json"

_SHARD_SCHEMA = "shard INT, block BINARY"

STEP_SETTINGS = SHUFFLE_CLEANUP_SETTINGS | {
    # A task reads a whole shard to serve lookups, so it should get a shard's worth of requests.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    # Data beyond the current chunk would only be buffered, in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
}


@dataclass(frozen=True)
class KatzModel:
    """A vocabulary and one n-gram table per order, starting with unigrams."""

    vocabulary: Vocabulary
    tables: tuple[NgramTable, ...]


def fit_katz(
    documents: DataFrame,
    path: str,
    order: int = 3,
    shard_tokens: int = 1_250_000,
    ranked_tokens: int = 2**20,
) -> KatzModel:
    """Fit a model on the `text` column and save it to `path`, a new directory on shared storage.

    Null text is treated as empty and contributes only an end token. Duplicate rows are all counted.
    If the input is empty, every token is unknown. `shard_tokens` bounds task memory and
    `ranked_tokens` bounds the broadcast size; neither affects the probabilities.
    """
    if order < 1 or ranked_tokens < 1:
        raise ValueError("order and ranked_tokens must be at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    root = Folder(spark, path)
    with settings(spark, STEP_SETTINGS):
        count_tokens(texts).write.parquet(f"{root.path}/tokens")
        token_counts = spark.read.parquet(f"{root.path}/tokens")
        vocabulary = Vocabulary.of(token_counts, ranked_tokens)
        unigram_shards, ngram_shards = (
            max(-(-size // shard_tokens), spark.sparkContext.defaultParallelism)
            for size in (vocabulary.size, vocabulary.tokens)
        )
        part_tokens = vocabulary.tokens // (ngram_shards * _PARTS_PER_SHARD) + 1
        tables, frequent_counts = [], {}
        for n in range(1, order + 1):
            (start_context_key,) = context_keys([np.array([BOUNDARY_TOKEN])] * n)
            frequent_counts[start_context_key] = (
                vocabulary.texts if tables else vocabulary.tokens
            )
            split_contexts = pd.DataFrame(
                {"parts": pd.Series(frequent_counts) // part_tokens + 1}
            )
            table_path = f"{root.path}/order-{n}"
            table = NgramTable(
                n,
                table_path,
                ngram_shards if tables else unigram_shards,
                split_contexts,
            )
            source, count_fn = (
                (texts, _count_ngrams) if tables else (token_counts, _partition_tokens)
            )
            partial_counts = source.mapInArrow(
                partial(count_fn, vocabulary, table), BLOCK_SCHEMA
            )
            table, frequent_counts = _write_counts(table, partial_counts, part_tokens)
            tables.append(
                _write_backoff_weights(spark, table, tables[-1] if tables else None)
            )
    orders = [
        (t.shards, t.split.to_dict("split"), t.discounts.tolist()) for t in tables
    ]
    root.write_text(
        _METADATA_FILE, json.dumps({"ranked_tokens": ranked_tokens, "orders": orders})
    )
    return KatzModel(vocabulary, tuple(tables))


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that `fit_katz` saved to `path`."""
    root = Folder(spark, path)
    metadata = json.loads(root.read_text(_METADATA_FILE))
    tables = (
        NgramTable(
            n,
            f"{root.path}/order-{n}",
            shards,
            pd.DataFrame(**split),
            np.array(discounts),
        )
        for n, (shards, split, discounts) in enumerate(metadata["orders"], start=1)
    )
    token_counts = spark.read.parquet(f"{root.path}/tokens")
    return KatzModel(
        Vocabulary.of(token_counts, metadata["ranked_tokens"]), tuple(tables)
    )


def partition_lookup_requests(requests: DataFrame, table: NgramTable) -> DataFrame:
    """Shuffle request blocks by shard, splitting shards skewed by frequent n-grams across tasks."""
    return route_blocks(requests, table.shards).hint(
        "rebalance", 2 * table.shards, "shard"
    )


def _write_counts(
    table: NgramTable, partial_counts: DataFrame, part_tokens: int
) -> tuple[NgramTable, dict[int, int]]:
    """Merge and write the counts. Return the table with its discounts, and the frequent n-grams."""
    schema = f"{_SHARD_SCHEMA}, histogram ARRAY<BIGINT>, frequent ARRAY<STRUCT<key BIGINT, count BIGINT>>"
    merged = _repartition_by_shard(partial_counts, table).mapInArrow(
        partial(_merge_counts, part_tokens), schema
    )
    stored = _materialize_parquet(merged, f"{table.path}/counts")
    histogram = stored.agg(
        *(F.sum(F.col("histogram")[n]) for n in range(MAX_DISCOUNTED + 2))
    ).first()
    discounts = good_turing_discounts(np.array([count or 0 for count in histogram]))
    return replace(table, discounts=discounts), dict(
        stored.select(F.inline("frequent")).collect()
    )


def _write_backoff_weights(
    spark: SparkSession, table: NgramTable, lower: NgramTable | None
) -> NgramTable:
    """Compute and write the backoff weights. Return the table with its split contexts' weights.

    Each shard looks up the probabilities of its n-grams' suffixes in the lower-order table.
    """
    shards = spark.range(table.shards, numPartitions=table.shards)
    if lower is None:
        # At order 0, the unknown token has all the probability mass and seen tokens have none.
        empty_block = F.lit(pack_block([np.empty(0, np.int64)] * 2))
        responses = shards.select(
            F.col("id").cast("int").alias("shard"), empty_block.alias("block")
        )
    else:
        requests = shards.mapInArrow(
            partial(_emit_suffix_requests, table, lower), BLOCK_SCHEMA
        )
        requests = partition_lookup_requests(requests, lower).sortWithinPartitions(
            "shard"
        )
        responses = _repartition_by_shard(
            requests.mapInArrow(
                partial(_lookup_suffix_probabilities, table, lower), BLOCK_SCHEMA
            ),
            table,
        )
    sums_schema = "key BIGINT, count BIGINT, freed DOUBLE, lower DOUBLE"
    weights = responses.mapInArrow(
        partial(_compute_backoff_weights, table),
        f"{_SHARD_SCHEMA}, split ARRAY<STRUCT<{sums_schema}>>",
    )
    partial_sums = (
        _materialize_parquet(weights, f"{table.path}/weights")
        .select(F.inline("split"))
        .toArrow()
        .to_pandas()
    )
    context_totals = (
        partial_sums.groupby("key").sum().reindex(table.split.index, fill_value=0)
    )
    return replace(table, split=table.split.join(normalise(context_totals)))


def _repartition_by_shard(blocks: DataFrame, table: NgramTable) -> DataFrame:
    """Repartition blocks into exactly one partition per shard."""
    return route_blocks(blocks, table.shards).repartitionById(table.shards, "shard")


def _materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    options = {"compression": "none", "parquet.enable.dictionary": "false"}
    df.write.options(**options).partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _partition_tokens(
    vocabulary: Vocabulary, table: NgramTable, batches: Batches
) -> Batches:
    for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_CHUNK)):
        ids = vocabulary.ids(batch["hash"].to_numpy())
        yield partition_into_blocks(
            [ids, batch["count"].to_numpy()], table.shard_of([ids]), table.shards
        )


def _count_ngrams(
    vocabulary: Vocabulary, table: NgramTable, batches: Batches
) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns, lengths = vocabulary.ngrams(batch["text"], table.order)
        columns = sum_by_key(columns, np.ones(lengths.sum(), np.int64))
        return partition_into_blocks(
            columns, table.shard_of(columns[:-1]), table.shards
        )

    return map(count_batch, slice_batches_by_size(batches, "text", size=CHUNK_BYTES))


def _merge_counts(part_tokens: int, batches: Batches) -> Batches:
    for (shard,), shard_batches in groups(batches, "shard"):
        *ngrams, counts = merged = sum_blocks_by_key(shard_batches)
        histogram = np.bincount(
            counts[counts <= MAX_DISCOUNTED + 1], minlength=MAX_DISCOUNTED + 2
        )
        is_frequent = counts > part_tokens
        keys = ngram_keys([column[is_frequent] for column in ngrams])
        frequent = pd.DataFrame({"count": counts[is_frequent]}, keys)
        yield _shard_row(
            shard,
            pack_block(merged),
            histogram=[histogram],
            frequent=_to_struct_list(frequent),
        )


def _emit_suffix_requests(
    table: NgramTable, lower: NgramTable, batches: Batches
) -> Batches:
    for shard in _shard_numbers(batches):
        ngrams, counts = table.counts(shard)
        reply_to = [np.full(len(counts), shard), factorize_contexts(ngrams)[1]]
        yield partition_into_blocks(
            [*reply_to, *ngrams[1:]], lower.shard_of(ngrams[1:]), lower.shards
        )


def _lookup_suffix_probabilities(
    table: NgramTable, lower: NgramTable, batches: Batches
) -> Batches:
    for (shard,), shard_batches in groups(batches, "shard"):
        lookup = lower.reader(shard)
        for source_shards, context_indices, *suffixes in records(shard_batches):
            _, probabilities = lookup(suffixes)
            yield partition_into_blocks(
                [context_indices, probabilities.view(np.int64)],
                source_shards,
                table.shards,
            )


def _compute_backoff_weights(table: NgramTable, batches: Batches) -> Batches:
    for (shard,), shard_batches in groups(batches, "shard"):
        ngrams, counts = table.counts(shard)
        keys, context_indices = factorize_contexts(ngrams)
        sum_by_context = partial(np.bincount, minlength=len(keys))
        sums = {
            "count": sum_by_context(context_indices, counts).astype(np.int64),
            "freed": sum_by_context(
                context_indices, counts - table.discounted(counts)
            ).astype(np.float64),
            "lower": sum(
                (
                    sum_by_context(indices, bits.view(np.float64))
                    for indices, bits in records(shard_batches)
                ),
                0.0,
            ),
        }
        sums = pd.DataFrame(sums, keys)
        weights = normalise(sums)
        block = pack_block(
            [weights["total"].to_numpy(), weights["backoff"].to_numpy().view(np.int64)]
        )
        yield _shard_row(
            shard,
            block,
            split=_to_struct_list(sums[sums.index.isin(table.split.index)]),
        )


def _shard_numbers(batches: Batches) -> list[int]:
    return [shard for batch in batches for shard in batch["id"].to_pylist()]


def _shard_row(
    shard: int, block: bytes, **extra_columns: pa.Array | list
) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "block": [block], **extra_columns}
    )


def _to_struct_list(pdf: pd.DataFrame) -> pa.ListArray:
    """Pack all rows into a single list of structs, with the index as the `key` field."""
    structs = pa.RecordBatch.from_pandas(pdf.reset_index(names="key")).to_struct_array()
    return to_list_array(structs, np.array([len(pdf)]))
