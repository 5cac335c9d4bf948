"""Queries that apply each operator to a full corpus, all with the signature (spark, data_dir).

Each constant ending in _SQL is the DuckDB reference implementation of the query of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.bpe import ByteTokenizer, round_trip
from loadwright.llm.columns import text_or_empty, word_count
from loadwright.llm.katz import fit_katz
from loadwright.llm.language_id import fit_language_model, identify_language
from loadwright.llm.line_dedup import remove_repeated_lines
from loadwright.llm.lm_scoring import score_texts
from loadwright.llm.minhash import MinHash
from loadwright.llm.mixing import plan_mix, cyclic_weights
from loadwright.llm.near_duplicates import find_near_duplicates
from loadwright.llm.sharding import assign_shards
from loadwright.llm.substring_dedup import remove_repeated_passages
from loadwright.llm.tables import read_documents, read_embeddings
from loadwright.llm.vector_search import is_finite, top_inner_products
from loadwright.storage.scratch import materialize, scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 5
"""

TEXTS_WITHOUT_REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first_line, max(number) OVER three AS last_line,
           list(rtrim(line, chr(13))) OVER three AS members
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT * FROM windows
    WHERE len(members) = 3
    QUALIFY row_number() OVER (PARTITION BY members ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS goes
    FROM repeats
), cleaned AS (
    SELECT doc_id, count(goes)::INT AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS list
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [concat_ws(' ', list[i], list[i + 1], list[i + 2], list[i + 3])
         FOR i IN range(1, greatest(len(list) - 2, 2))]) AS shingle
    FROM words
    WHERE len(list) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector id divisible by 50.

    Components are quantized to floor(256 x) first, which makes the scores exact integers.
    """
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    vectors = read_embeddings(spark, data_dir).filter(is_finite(F.col("embedding")))
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under a trigram model trained on six of seven folds."""
    documents = read_documents(spark, data_dir)
    model = fit_katz(documents.filter(~_is_held_out(7)), scratch_folder(spark, "katz"))
    return score_texts(documents, model).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component using four-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), 0.8, MinHash(shingle_words=4)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    documents = read_documents(spark, data_dir)
    model = fit_language_model(documents.filter(~_is_held_out(4)))
    predictions = identify_language(documents.select("doc_id", "text"), model)
    return predictions.select("doc_id", _is_held_out(4), "lang_pred", "score")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, with its size and checksum for verification.

    A record consists of the text and an 8-byte id. Shards are balanced by row count (`law` is
    'rows'), so adding a shard would move rows between all of them and `grown_shard` is always null.
    """
    records = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(records, 24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus and report the removed spans."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count `taken` from each document for a source mix the size of the corpus."""
    document_sizes = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    mix_plan = plan_mix(
        materialize(document_sizes), cyclic_weights(SOURCE_WEIGHTS), F.col("size")
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = ByteTokenizer.from_file(TOKENIZER_FILE)
    token_ids = F.col("token_ids")
    return round_trip(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line spans that occur earlier in the corpus and count the removed lines."""
    cleaned = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").alias("n_removed_lines")
    )


def _is_held_out(num_folds: int) -> Column:
    """Check whether a document is in the held-out fold. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
