"""Score texts with a Katz backoff model.

Each token's n-gram is routed to its shard of the highest-order table. If it is found, its log
probability is added to the text's score. Otherwise the log backoff weight is added, and the n-gram
is looked up in the next lower order without its first token. This takes one shuffle per order, each
smaller than the last. The model is never shuffled: each task reads the shards it needs directly.

A message is a block for one `shard` in one `step`. It holds either lookup requests (text id,
n-gram) or terms to be summed (text id, measure, value).
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import slice_batches_by_size, find_run_starts
from loadwright.llm.blocks import (
    BLOCK_SCHEMA,
    Columns,
    partition_into_blocks,
    groups,
    normalize_batch_schema,
    records,
    route_blocks,
    sum_blocks_by_key,
)
from loadwright.llm.katz import (
    STEP_SETTINGS,
    Batches,
    KatzModel,
    partition_lookup_requests,
)
from loadwright.llm.ngram_tables import ngram_keys
from loadwright.llm.vocabulary import CHUNK_BYTES
from loadwright.operators.joins import union_all
from loadwright.session import settings
from loadwright.storage.scratch import materialize

_MESSAGE_SCHEMA = f"{BLOCK_SCHEMA}, step INT"

# Probability lookups use their n-gram order as `step`. These mark count lookups and terms to sum.
_COUNT, _SUM = 0, -1

_MEASURES = ("doc_id", "n_tokens", "n_known", "log_counts", "log_probability")

# Logarithms are encoded as fixed-point integers so that their sum is independent of arrival order.
_FIXED_POINT_SCALE = 2**32

# Number of consecutive texts whose terms are routed to the same shard.
_TEXTS_PER_GROUP = 4096


def score_texts(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row's full text.

    `score` is the model's log10 probability of the text's words and end token. `base_score` is the
    same under an add-one smoothed unigram baseline, and `n_known` counts the tokens seen in
    training. Null text is treated as empty. Rows with null or duplicate ids are scored separately.
    """
    # Sort so that the generated ids are deterministic across task retries.
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    texts = texts.sortWithinPartitions("doc_id", "text")
    texts = texts.withColumn("number", F.monotonically_increasing_id())
    messages = texts.mapInArrow(partial(_emit_initial_requests, model), _MESSAGE_SCHEMA)
    terms = []
    with settings(documents.sparkSession, STEP_SETTINGS):
        for table in reversed(model.tables):
            messages = partition_lookup_requests(
                messages, model.tables[-1]
            ).sortWithinPartitions("step", "shard")
            run_step = partial(_run_lookup_step, model, table.order)
            step_output = materialize(messages.mapInArrow(run_step, _MESSAGE_SCHEMA))
            terms.append(step_output.where(F.col("step") == _SUM))
            messages = step_output.where(F.col("step") != _SUM)

    terms_by_shard = route_blocks(union_all(terms), model.tables[-1].shards)
    terms_by_shard = terms_by_shard.repartition("shard").sortWithinPartitions("shard")
    sums = terms_by_shard.mapInArrow(
        _sum_terms, "number BIGINT, measure BIGINT, value BIGINT"
    )
    sums = sums.groupBy("number").agg(
        *(
            F.expr(f"max(IF(measure = {n}, value, NULL)) AS {m}")
            for n, m in enumerate(_MEASURES)
        )
    )
    log_total = F.log10(F.lit(model.vocabulary.tokens + model.vocabulary.size + 1))
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (
            F.col("log_counts") / _FIXED_POINT_SCALE - F.col("n_tokens") * log_total
        ).alias("base_score"),
        (F.col("log_probability") / _FIXED_POINT_SCALE).alias("score"),
    )


def _emit_initial_requests(model: KatzModel, batches: Batches) -> Batches:
    for batch in slice_batches_by_size(batches, "text", size=CHUNK_BYTES):
        text_ids = batch["number"].to_numpy()
        rows_with_doc_id = batch.drop_columns("text").drop_null()
        ngrams, lengths = model.vocabulary.ngrams(batch["text"], len(model.tables))
        yield _build_terms(
            model,
            "doc_id",
            rows_with_doc_id["number"].to_numpy(),
            rows_with_doc_id["doc_id"].to_numpy(),
        )
        yield _build_terms(model, "n_tokens", text_ids, lengths)

        token_text_ids = np.repeat(text_ids, lengths)
        counts = model.vocabulary.frequent_counts(ngrams[-1])
        yield _build_lookup_requests(model, len(model.tables), token_text_ids, ngrams)
        yield _build_lookup_requests(
            model, _COUNT, token_text_ids[counts == 0], [ngrams[-1][counts == 0]]
        )
        yield from _emit_count_terms(model, token_text_ids, counts)


def _run_lookup_step(model: KatzModel, order: int, batches: Batches) -> Batches:
    """Process the lookup requests for the table of one order and pass other messages through."""
    for (step, shard), shard_batches in groups(batches, "step", "shard"):
        if step == order:
            yield from _lookup_with_backoff(model, order, shard, shard_batches)
        elif step == _COUNT and order == 1:
            yield from _lookup_token_counts(model, shard, shard_batches)
        else:
            yield from normalize_batch_schema(shard_batches)


def _lookup_with_backoff(
    model: KatzModel, order: int, shard: int, requests: Batches
) -> Batches:
    lookup = model.tables[order - 1].reader(shard)
    for text_ids, *ngrams in records(requests):
        found, factors = lookup(ngrams)
        yield _build_terms(
            model, "log_probability", text_ids, np.log10(factors) * _FIXED_POINT_SCALE
        )
        if order > 1:
            yield _build_lookup_requests(
                model, order - 1, text_ids[~found], [ids[~found] for ids in ngrams[1:]]
            )


def _lookup_token_counts(model: KatzModel, shard: int, requests: Batches) -> Batches:
    (known_token_ids,), counts = model.tables[0].counts(shard)
    counts = pd.Series(counts, known_token_ids)
    for text_ids, token_ids in records(requests):
        yield from _emit_count_terms(
            model, text_ids, counts.reindex(token_ids, fill_value=0).to_numpy()
        )


def _sum_terms(batches: Batches) -> Batches:
    for _, shard_batches in groups(batches, "shard"):
        yield pa.record_batch(
            sum_blocks_by_key(shard_batches), ["number", "measure", "value"]
        )


def _build_lookup_requests(
    model: KatzModel, step: int, text_ids: np.ndarray, ngrams: Columns
) -> pa.RecordBatch:
    table = model.tables[len(ngrams) - 1]
    return partition_into_blocks(
        [text_ids, *ngrams], table.shard_of(ngrams), table.shards, step=step
    )


def _emit_count_terms(
    model: KatzModel, text_ids: np.ndarray, counts: np.ndarray
) -> Batches:
    yield _build_terms(model, "n_known", text_ids, np.sign(counts))
    yield _build_terms(
        model, "log_counts", text_ids, np.log10(counts + 1) * _FIXED_POINT_SCALE
    )


def _build_terms(
    model: KatzModel, measure: str, text_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pre-aggregate `values` into one term (a rounded sum) per run of equal text ids."""
    starts = find_run_starts(text_ids)
    text_ids = text_ids[starts]
    measures = np.full(len(starts), _MEASURES.index(measure))
    sums = np.add.reduceat(values, starts).round().astype(np.int64)
    shard_count = model.tables[-1].shards
    shards = ngram_keys([text_ids // _TEXTS_PER_GROUP]) % shard_count
    return partition_into_blocks(
        [text_ids, measures, sums], shards, shard_count, step=_SUM
    )
