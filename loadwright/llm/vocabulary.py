"""N-gram model vocabulary: lowercased words, plus a boundary token before and after each text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.arrays import (
    slice_batches_by_size,
    lengths_to_offsets,
    concat_ranges,
    hash_words,
)

# Hash and ID of the token that marks the end of a text and pads the context at its start.
BOUNDARY_TOKEN = 0

# Bytes of text counted or partitioned per chunk. Larger chunks give fewer, better-compressed blocks.
CHUNK_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Token ID mapping. Frequent tokens use their rank, which encodes compactly; others their hash.

    Attributes:
        frequent: Broadcast Series of frequent token counts, indexed by hash and ordered by rank.
        size: Number of distinct tokens, including infrequent ones.
        tokens: Total number of token occurrences.
        texts: Number of texts.
    """

    frequent: Broadcast
    size: int
    tokens: int
    texts: int

    @classmethod
    def of(cls, token_counts: DataFrame, top_k: int) -> Vocabulary:
        """Build a vocabulary from the output of `count_tokens`.

        Collects the `top_k` most frequent tokens and a histogram of token counts to the driver.
        The histogram stays small: N tokens have fewer than sqrt(2 N) distinct counts.
        """
        histogram = (
            token_counts.groupBy("count")
            .agg(F.count("*").alias("size"))
            .toArrow()
            .to_pandas()
        )
        histogram = histogram.sort_values("count", ascending=False)
        histogram["room"] = top_k - histogram["size"].cumsum() + histogram["size"]
        is_frequent = F.lit(True)
        for count, size, free_slots in (
            histogram.query("room < size").head(1).itertuples(index=False)
        ):
            is_frequent = F.expr(
                f"count >= {count} + int(pmod(hash, {size}) >= {free_slots})"
            )

        top_tokens = token_counts.withColumn("is_word", F.col("hash") != BOUNDARY_TOKEN)
        top_tokens = top_tokens.where(is_frequent | ~F.col("is_word")).toArrow()
        sort_keys = [
            ("is_word", "ascending"),
            ("count", "descending"),
            ("hash", "ascending"),
        ]
        top_tokens = top_tokens.sort_by(sort_keys)[:top_k]
        frequent = pd.Series(
            top_tokens["count"].to_numpy(), top_tokens["hash"].to_numpy()
        )
        return cls(
            token_counts.sparkSession.sparkContext.broadcast(frequent),
            size=int(histogram["size"].sum()),
            tokens=int(histogram["size"] @ histogram["count"]),
            texts=int(frequent.iloc[:1].sum()),
        )

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        ranks = self.frequent.value.index.get_indexer(hashes)
        return np.where(ranks >= 0, ranks, hashes)

    def frequent_counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each token ID, or 0 for infrequent tokens."""
        counts = np.append(self.frequent.value.to_numpy(), 0)
        return counts[np.minimum(ids.view(np.uint64), len(counts) - 1).view(np.int64)]

    def ngrams(
        self, texts: pa.Array, order: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the n-grams ending at each token, as columns, and the token count per text."""
        hashes, word_counts = hash_words(texts)
        offsets = lengths_to_offsets(word_counts + order)
        word_starts = offsets[:-1] + order - 1
        padded = np.full(offsets[-1], BOUNDARY_TOKEN, np.int64)
        padded[concat_ranges(word_starts, word_counts)] = self.ids(
            hashes.view(np.int64)
        )
        ngram_starts = concat_ranges(offsets[:-1], word_counts + 1)
        return [padded[shift:][ngram_starts] for shift in range(order)], word_counts + 1


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return each distinct token's 64-bit `hash` and `count`, with one boundary token per text."""
    partial_counts = documents.select("text").mapInArrow(
        _count_batch_tokens, "hash BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))


def _count_batch_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text", size=CHUNK_BYTES):
        word_hashes, _ = hash_words(batch["text"])
        tokens = np.append(
            word_hashes.view(np.int64), np.full(len(batch), BOUNDARY_TOKEN)
        )
        yield pa.record_batch(
            list(np.unique(tokens, return_counts=True)), ["hash", "count"]
        )
