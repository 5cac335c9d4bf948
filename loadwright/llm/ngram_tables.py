"""Sharded n-gram storage and per-shard operations for one order of a Katz backoff model.

    <path>/counts/shard=<n>/    a block of n-grams and their counts, sorted by context
    <path>/weights/shard=<n>/   a block with the total and backoff weight of each context

An n-gram is a record of token ids. Its *context* is every token but the last and serves as the
shard key. A context too frequent for one shard is *split* across several by the last token, and
its total and weight are stored on the table instead of in a shard.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow.fs import FileType

from loadwright.llm.arrays import hash_rows, find_run_starts
from loadwright.llm.blocks import Columns, unpack_block
from loadwright.storage.task_files import resolve_file_system

# Counts above this value are considered reliable and are not discounted.
MAX_DISCOUNTED = 5


@dataclass(frozen=True)
class NgramTable:
    """Sharded table of the n-grams of a single order.

    Attributes:
        split: The `parts`, `total` and `backoff` of each split context, indexed by `context_keys`.
        discounts: Discount ratios indexed by count. The last entry applies to all higher counts.
    """

    order: int
    path: str
    shards: int
    split: pd.DataFrame
    discounts: np.ndarray | None = None

    def shard_of(self, ngrams: Columns) -> np.ndarray:
        contexts = context_keys(ngrams)
        shard_ids = contexts % self.shards
        indices = self.split.index.get_indexer(contexts)
        split_rows = np.flatnonzero(indices >= 0)
        salts = (
            ngram_keys([ngrams[-1][split_rows]])
            % self.split["parts"].to_numpy()[indices[split_rows]]
        )
        shard_ids[split_rows] = (shard_ids[split_rows] + salts) % self.shards
        return shard_ids

    def counts(self, shard: int) -> tuple[Columns, np.ndarray]:
        """Read a shard's n-grams and their counts."""
        *ngrams, counts = self._read("counts", shard, self.order + 1)
        return ngrams, counts

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts.take(counts, mode="clip")

    def reader(self, shard: int) -> Callable[[Columns], tuple[np.ndarray, np.ndarray]]:
        """Load a shard and return a lookup function giving a found flag and a factor per n-gram.

        For an observed n-gram, the factor is its probability. Otherwise it is the backoff weight
        of its context, to be multiplied by the n-gram's probability at the next lower order.
        """
        ngrams, counts = self.counts(shard)
        contexts, context_indices = factorize_contexts(ngrams)
        totals, backoffs = self._read("weights", shard, 2)
        totals = self._of_split("total", contexts, totals)
        probabilities = self.discounted(counts) / totals[context_indices]
        backoffs = pd.Series(backoffs.view(np.float64), contexts)
        ngram_index = pd.Index(ngram_keys(ngrams))

        def look_up(query_ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
            indices = ngram_index.get_indexer(ngram_keys(query_ngrams))
            found = indices >= 0
            factors = np.empty(len(indices))
            factors[found] = probabilities[indices[found]]
            backoff_contexts = context_keys([column[~found] for column in query_ngrams])
            shard_backoffs = backoffs.reindex(
                backoff_contexts, fill_value=1.0
            ).to_numpy()
            factors[~found] = self._of_split(
                "backoff", backoff_contexts, shard_backoffs
            )
            return found, factors

        return look_up

    def _of_split(
        self, column: str, contexts: np.ndarray, default: np.ndarray | int
    ) -> np.ndarray:
        """Look up `column` in `split`, falling back to `default` for unsplit contexts."""
        indices = self.split.index.get_indexer(contexts)
        return np.where(indices >= 0, self.split[column].to_numpy()[indices], default)

    def _read(self, dataset: str, shard: int, num_columns: int) -> list[np.ndarray]:
        fs, shard_dir = resolve_file_system(f"{self.path}/{dataset}/shard={shard}")
        if fs.get_file_info(shard_dir).type != FileType.NotFound:
            return unpack_block(
                pq.read_table(shard_dir, columns=["block"], filesystem=fs)[0][0].as_py()
            )
        if fs.get_file_info(shard_dir.rpartition("/")[0]).type == FileType.NotFound:
            raise FileNotFoundError(f"this executor cannot see {self.path}")
        return [np.empty(0, np.int64)] * num_columns


def ngram_keys(ngrams: Columns) -> np.ndarray:
    """Hash each n-gram to a 64-bit key."""
    return hash_rows(ngrams, len(ngrams[0])).view(np.int64)


def context_keys(ngrams: Columns) -> np.ndarray:
    """Hash each n-gram's context to a 64-bit key, using the same hash as `ngram_keys`."""
    return hash_rows(ngrams[:-1], len(ngrams[0])).view(np.int64)


def factorize_contexts(ngrams: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `context_keys` of sorted n-grams and each n-gram's index into them."""
    keys = context_keys(ngrams)
    starts = find_run_starts(keys)
    return keys[starts], np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute Katz discount ratios from the count of counts for 0 through MAX_DISCOUNTED + 1.

    The ratio for count r is (r*/r - c) / (1 - c), where r* = (r + 1) n[r + 1] / n[r] is the
    Good-Turing estimate and c makes the total mass removed equal that of the singleton n-grams.
    With sparse data the ratio may fall outside (0, 1), in which case the count is not discounted.
    """
    mass = count_of_counts * np.arange(MAX_DISCOUNTED + 2, dtype=np.float64)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = mass[-1] / mass[1]
        ratios = (mass[2:] / mass[1:-1] - correction) / (1 - correction)
    return np.concatenate(
        [[1.0], np.where((ratios > 0) & (ratios < 1), ratios, 1.0), [1.0]]
    )


def normalise(context_sums: pd.DataFrame) -> pd.DataFrame:
    """Compute the `total` and `backoff` weight that make each context's probabilities sum to 1.

    `context_sums` holds per-context sums of the n-gram `count`, the mass `freed` by discounting,
    and the `lower` order probability. A context with no freed mass gets a pseudocount of 1, since
    unseen tokens would otherwise have zero probability after it.
    """
    pseudocount = (context_sums["freed"] == 0).astype(np.int64)
    total = context_sums["count"] + pseudocount
    backoff = (
        (context_sums["freed"] + pseudocount) / total / (1 - context_sums["lower"])
    )
    return pd.DataFrame({"total": total, "backoff": backoff})
