from pyspark.sql import functions as F

from loadwright.llm.fingerprints import (
    CHAR_TOKEN_PATTERN,
    OrderMinHash,
    add_fingerprints,
    signature_to_hex,
    signature_similarity,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_final_plan, group_by


def compute_similarities(spark, original, candidates, hasher=OrderMinHash(slots=512)):
    signatures = [
        hasher.signature(text).alias(name)
        for name, text in _get_comparison_columns(original)
    ]
    pairs_df = documents(spark, list(enumerate(candidates))).select(
        "doc_id", *signatures
    )
    similarity_df = pairs_df.select(
        "doc_id", signature_similarity(F.col("left"), F.col("right"))
    )
    return [value for _, value in sorted(similarity_df.collect())]


def _get_comparison_columns(original):
    return ("left", F.lit(original)), ("right", F.col("text"))


def test_signature_uses_smallest_kmer_occurrence_hashes_in_text_order(spark):
    words = generate_text(1, 300, letters="ab").split() * 2
    kmers = list(zip(words, words[1:]))
    indexed_kmers = [(i, *kmer, kmers[:i].count(kmer)) for i, kmer in enumerate(kmers)]
    kmers_df = spark.createDataFrame(
        indexed_kmers, "at INT, a STRING, b STRING, occurrence INT"
    )
    hashes = kmers_df.selectExpr(
        "at", "hash(BIGINT(hash(0, a, b)), occurrence)"
    ).collect()
    tuples = []
    for slot in range(16):
        min_hashes = sorted(
            hashes, key=lambda x: (x[1] + 2**31 - slot * 2**28) % 2**32
        )[:3]
        tuples.append([value % 2**32 for _, value in sorted(min_hashes)])
    reference_df = spark.createDataFrame([(tuples,)], "tuples ARRAY<ARRAY<BIGINT>>")

    signature = OrderMinHash(tuple_length=3, slots=16).signature(F.lit(" ".join(words)))
    expected, actual = reference_df.select(
        F.transform("tuples", lambda x: F.hash(x)), signature
    ).first()
    assert actual == expected


def test_similarity_decreases_with_edit_distance(spark):
    words = generate_text(1, 3000).split()
    edited = [
        [w if n % interval else "edit" for n, w in enumerate(words)]
        for interval in (100, 20, 5)
    ]
    texts = [
        " ".join(tokens) for tokens in (words, *edited, generate_text(2, 3000).split())
    ]
    identical, few_edits, some_edits, many_edits, unrelated = compute_similarities(
        spark, texts[0], texts
    )
    assert 1 == identical > few_edits > some_edits > many_edits > unrelated == 0


def test_similarity_is_sensitive_to_token_order_and_repetition(spark):
    words = generate_text(1, 2000).split()
    texts = list(
        map(" ".join, (words, words[1000:] + words[:1000], words[::-1], words * 3))
    )
    hasher = OrderMinHash(kmer_length=1, slots=512)
    _, swapped, backwards, repeated = compute_similarities(
        spark, texts[0], texts, hasher
    )
    assert 0.4 < swapped < 0.6 and backwards < 0.05 and 0.05 < repeated < 0.2


def test_handles_texts_without_spaces(spark):
    chinese = "".join(
        generate_text(1, 200, [chr(0x4E00 + n) for n in range(500)]).split()
    )
    assert 0.9 < compute_similarities(spark, chinese, ["字" + chinese[3:]])[0]
    dna = "".join(generate_text(1, 200, "ACGT").split())
    assert (
        0.8
        < compute_similarities(
            spark, dna, [dna[3:]], OrderMinHash(CHAR_TOKEN_PATTERN, kmer_length=9)
        )[0]
    )


def test_handles_edge_case_rows(spark):
    fingerprinted_df = add_fingerprints(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    rows = fingerprinted_df.withColumn(
        "hex", signature_to_hex(F.col("fingerprint"))
    ).collect()
    rows_by_text = group_by(rows, lambda row: (row.text or "").strip())
    assert all(len({row.hex for row in group}) == 1 for group in rows_by_text.values())
    assert len({row.hex for row in rows}) == len(rows_by_text)
    assert all(
        row.hex == "".join(f"{x % 2**32:08x}" for x in row.fingerprint) for row in rows
    )
    assert_extra_columns_preserved(rows, "fingerprint")
    assert "Python" not in get_final_plan(fingerprinted_df)
    assert add_fingerprints(documents(spark, [])).collect() == []
