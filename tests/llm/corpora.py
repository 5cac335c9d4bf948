"""Small synthetic corpora for the tests."""

import random
import re
import string

import pyarrow as pa

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Intermediate and output column names used by the operators, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "place",
    "key",
    "document",
    "rank",
    "size",
    "count",
    "node",
    "hash",
    "best",
    "Score",
    "shard",
    "slot",
    "copies",
    "target",
    "removed",
    "removed_lines",
    "fingerprint",
    "a.b",
    "c d",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_text(seed, num_words, letters=string.ascii_lowercase, line_words=9):
    """Generate random words, with `line_words` words per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, num_words, line_words)
    )


def make_edge_case_rows():
    """Return (doc_id, text, lang, source) rows covering nulls, duplicates and extreme texts."""
    return [
        (1, generate_text(1, 60), "en", "a"),
        (1, generate_text(1, 60), "en", "a"),
        (1, generate_text(2, 40), "en", "b"),
        (2, generate_text(1, 60), None, None),
        (None, generate_text(3, 50), "en", "a"),
        (None, None, None, None),
        (3, None, "en", "a"),
        (4, "", "en", "b"),
        (5, " \t\r\n\x0b\x0c", "en", None),
        (6, "Één woord 😀 漢字 \x00", "nl", "é"),
        (7, "x" * 70_000, "en", "a"),
        (-(2**63), generate_text(4, 30_000), "en", "a"),
        (2**63 - 2, "12 34", "en", "B"),
    ]


def documents(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) rows, with optional lang and source."""
    columns = ("doc_id", "text", "lang", "source")
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            **dict.fromkeys(columns[1:], pa.string()),
            "n_chars": pa.int64(),
        }
    )
    records = [dict(zip(columns, row), n_chars=len(row[1] or "")) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    return spark.createDataFrame(table, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df):
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return df.selectExpr("*", *extra_columns, "map('k', 1) AS mapping")


def assert_extra_columns_preserved(rows, *overwritten):
    """Assert that all conflicting columns are unchanged, except those in `overwritten`."""
    preserved = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in overwritten
    ]
    assert rows and all(row[name] == "extra" for row in rows for name in preserved)
