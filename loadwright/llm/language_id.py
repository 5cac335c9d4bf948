"""Language identification with a byte-level bidirectional GRU."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.arrays import concat_ranges, get_utf8_buffers
from loadwright.llm.columns import unpack_row, pack_row
from loadwright.llm.gru import PADDING, BidirectionalGRU
from loadwright.operators.joins import materialize_join_side

UNDETERMINED = "und"

# Texts are split into consecutive fixed-size byte windows, which are batched for inference.
WINDOW_BYTES = 128
_WINDOWS_PER_BATCH = 1024

_EXCERPT_CHARACTERS = 512
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Attributes:
        examples_per_language: Maximum number of documents sampled per language.
        max_examples: Maximum number of documents sampled in total. Each contributes one excerpt of
            up to 512 characters, so this bounds training memory.
        hidden: Hidden state size per direction. Increase it for many or closely related languages.
        steps: Number of gradient steps, each over `batch_size` sequences of `unroll` bytes.
    """

    examples_per_language: int = 1000
    max_examples: int = 50_000
    hidden: int = 8
    steps: int = 300
    batch_size: int = 64
    unroll: int = 64
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label of each output class."""

    languages: tuple[str, ...]
    network: BidirectionalGRU | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language probabilities per text, averaged over its bytes."""
        data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
        sums = np.zeros((len(texts), len(self.languages)))
        if self.network is None:
            return sums
        window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            symbols = _to_padded_symbols(
                data,
                starts[batch_slice],
                offsets[text_indices[batch_slice] + 1],
                WINDOW_BYTES,
            )
            np.add.at(
                sums,
                text_indices[batch_slice],
                self.network.probabilities(symbols).sum(axis=1).T,
            )
        return sums / np.maximum(np.diff(offsets), 1)[:, None]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on a bounded, deterministic sample of the `text` and `lang` columns.

    Rows with a null language or no letters are skipped. If no rows remain, the model labels every
    text as undetermined. Languages are weighted equally, regardless of their row counts.
    """
    examples = _sample_excerpts(labelled_df, config).toArrow()
    if not examples.num_rows:
        return LanguageModel((UNDETERMINED,), None)
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = BidirectionalGRU.random(len(languages), config.hidden, rng)
    batches = _iter_training_batches(
        examples["excerpt"].combine_chunks(), labels, config, rng
    )
    network.train(
        batches, np.linspace(config.learning_rate, 0, config.steps, endpoint=False)
    )
    return LanguageModel(tuple(languages), network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` (`lang_pred`) and its probability (`score`).

    The network classifies every byte, and the probabilities are averaged per text, so a text split
    evenly between two languages scores about 0.5. Ties go to the language that sorts first. Text
    that is null or has no letters gets `und` with score 0. Uses only the `text` column and does not
    shuffle.
    """

    @F.arrow_udf("language STRING, score DOUBLE")
    def predict_language(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        languages = pa.array(model.languages).take(probabilities.argmax(axis=1))
        scores = probabilities.max(axis=1).round(4)
        return pa.StructArray.from_arrays(
            [languages, pa.array(scores)], ["language", "score"]
        )

    predictions = documents.select(pack_row(), predict_language("text").alias("best"))
    has_letter = F.col("row.text").rlike(_LETTER)
    return unpack_row(
        predictions,
        lang_pred=F.when(has_letter, F.col("best.language")).otherwise(UNDETERMINED),
        score=F.when(has_letter, F.col("best.score")).otherwise(0.0),
    )


def _sample_excerpts(labelled_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample distinct texts per language and return (`lang`, `excerpt`) at a random offset in each.

    Each language is first downsampled to about twice the target size, so that no task has to rank
    all of its rows.
    """
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
    )
    valid_df = valid_df.select(
        "lang", "text", F.xxhash64(F.lit(config.seed), "text").alias("draw")
    )
    text_counts = materialize_join_side(
        valid_df.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    )
    num_offsets = F.greatest(F.length("text") - _EXCERPT_CHARACTERS + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod(F.hash("draw"), num_offsets) + 1, _EXCERPT_CHARACTERS
    )
    return (
        valid_df.join(text_counts, "lang")
        .filter(F.pmod("draw", "texts") < 2 * config.examples_per_language)
        .select("lang", "draw", excerpt.alias("excerpt"))
        .distinct()
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("turn") <= config.examples_per_language)
        .orderBy("turn", "lang")
        .limit(config.max_examples)
        .select("lang", "excerpt")
    )


def _iter_training_batches(
    excerpts: pa.Array,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random excerpt slices and their labels, indefinitely."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(excerpts))
    sample_weights = 1 / np.bincount(labels)[labels]
    while True:
        indices = rng.choice(
            len(labels), config.batch_size, p=sample_weights / sample_weights.sum()
        )
        excerpt_starts = offsets[indices]
        ends = offsets[indices + 1]
        starts = rng.integers(
            excerpt_starts,
            np.maximum(ends - config.unroll, excerpt_starts),
            endpoint=True,
        )
        yield _to_padded_symbols(data, starts, ends, config.unroll), labels[indices]


def _to_padded_symbols(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of symbols per byte range, truncated or padded to `length`."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip").astype(np.intp), PADDING
    )
