"""Pipeline that turns raw documents into token ids for a deduplicated, weighted training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.bpe import ByteTokenizer, round_trip
from loadwright.llm.columns import WORD_PATTERN, unpack_row, pack_row
from loadwright.llm.language_id import (
    UNDETERMINED,
    fit_language_model,
    identify_language,
)
from loadwright.llm.line_dedup import remove_repeated_lines
from loadwright.llm.mixing import mix_sources, cyclic_weights
from loadwright.llm.near_duplicates import drop_near_duplicates
from loadwright.llm.queries import SOURCE_WEIGHTS, TOKENIZER_FILE
from loadwright.llm.tables import read_documents
from loadwright.storage.scratch import materialize

# Minimum probability of the predicted language for a document to be kept.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to rows whose text is mostly in one of the languages labeled in `lang`.

    Retained rows are unchanged. Rows whose text is null or has no letters are dropped, as are all
    rows if there are no `lang` labels to train on.
    """
    model = fit_language_model(docs)
    predictions_df = identify_language(docs.select(pack_row(), "text"), model)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return unpack_row(predictions_df.filter(is_known))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and update `n_chars`.

    A document is dropped if this removes all its words. Documents that lose no lines are unchanged.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned_df = remove_repeated_lines(docs.select(metadata, "doc_id", "text"))
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    filtered_df = cleaned_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return unpack_row(filtered_df, text=F.col("text"), n_chars=n_chars)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample rows so that each source, including null, has its target weight."""
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return `doc_id`, `token_ids`, the decoded `text` and `n_tokens`.

    Null text produces no tokens and decodes to an empty string.
    """
    encoded_df = round_trip(docs, ByteTokenizer.from_file(TOKENIZER_FILE))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)
