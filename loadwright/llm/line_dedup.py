"""Deduplicate spans of consecutive lines across a corpus, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import (
    WORD_PATTERN,
    document_key,
    index_array,
    let,
    unpack_row,
    pack_row,
)
from loadwright.operators.joins import skew_safe_lookup


def remove_repeated_lines(documents: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line spans from `text` and add their 0-based indices as `removed_lines`.

    Texts are compared using a sliding window of `window_lines` lines. A window is a duplicate if
    the same lines occur earlier in the text or in a document with a smaller id. Every line covered
    by a duplicate window is removed. Repeated lines outside such windows are kept.

    Lines end in LF or CRLF and are compared exactly. Blank lines are skipped when building windows
    and removed only if they fall inside a duplicate. Null, empty and too-short texts are unchanged;
    a fully duplicated text becomes empty, but its row is kept. Null ids sort last, and ties on id
    are broken by a hash of the text. Rows with the same id and text count as one document and all
    get the same result.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")
    lines = F.split("text", "\n")
    windows = documents.select(
        document_key().alias("document"),
        F.inline(_hash_line_windows(lines, window_lines)),
    )
    windows = windows.select(
        "hash", "check", F.struct("document", "first", "last").alias("place")
    )
    first_occurrences = (
        windows.groupBy("hash", "check")
        .agg(F.min("place").alias("original"), F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    duplicate_lines = (
        skew_safe_lookup(windows, first_occurrences, ["hash", "check"], "inner")
        .filter("place > original")
        .select(
            "place.document",
            F.explode(F.sequence("place.first", "place.last")).alias("line"),
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )

    packed_df = documents.select(pack_row(), document_key().alias("document"))
    text = F.col("row.text")
    removed_indices = F.col("removed")
    return unpack_row(
        skew_safe_lookup(packed_df, duplicate_lines, "document"),
        text=F.when(removed_indices.isNull(), text).otherwise(
            _remove_lines(F.split(text, "\n"), removed_indices)
        ),
        removed_lines=F.coalesce(removed_indices, F.array()),
    )


def _hash_line_windows(lines: Column, window_lines: int) -> Column:
    """Return each window's 128-bit digest (`hash`, `check`) and `first` and `last` line indices."""

    def index_line(line: Column, index: Column) -> Column:
        return F.struct(index.alias("number"), F.rtrim(line, F.lit("\r")).alias("line"))

    def hash_window(non_blank_lines: Column, start: Column) -> Column:
        window = [non_blank_lines[start + offset] for offset in range(window_lines)]
        texts = [entry["line"] for entry in window]
        return F.struct(
            F.xxhash64(F.lit(0), *texts).alias("hash"),
            F.xxhash64(F.lit(1), *texts).alias("check"),
            window[0]["number"].alias("first"),
            window[-1]["number"].alias("last"),
        )

    def hash_all_windows(non_blank_lines: Column) -> Column:
        return F.transform(
            index_array(F.size(non_blank_lines) - window_lines + 1),
            lambda i: hash_window(non_blank_lines, i),
        )

    return let(
        F.filter(
            F.transform(lines, index_line), lambda x: x["line"].rlike(WORD_PATTERN)
        ),
        hash_all_windows,
    )


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    """Drop the lines at `removed_indices` and join the rest with newlines."""

    def get_remaining_lines(all_lines: Column) -> Column:
        indices = F.array_except(index_array(F.size(all_lines)), removed_indices)
        return F.transform(indices, lambda i: all_lines[i])

    return F.array_join(let(lines, get_remaining_lines), "\n")
