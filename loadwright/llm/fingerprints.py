"""Order MinHash fingerprints: texts with a small edit distance get similar signatures.

Standard MinHash treats a text as a set of k-mers, so it cannot detect reordering or repetition.
Order MinHash numbers duplicate k-mers by occurrence, and each signature slot hashes its few minimal
k-mers in the order they appear in the text (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019).

Fingerprinting uses only column expressions, so it needs no shuffle. An *entry* is a BIGINT with a
hash in the high 32 bits and a position in the low 32, so entries sort by hash, then by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.columns import index_array, let

# One token per word, or per character for East Asian scripts, which do not use spaces.
WORD_TOKEN_PATTERN = r"[^\s⺀-鿿]+|[⺀-鿿]"
CHAR_TOKEN_PATTERN = r"(?s)."


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash signature generator. Signatures are comparable only if their parameters match.

    Attributes:
        tokens: Regex matching one token, such as WORD_TOKEN_PATTERN or CHAR_TOKEN_PATTERN.
        kmer_length: Number of tokens per k-mer.
        tuple_length: Number of k-mers per slot. Higher values are more sensitive to order and edits.
        slots: Signature length.
    """

    tokens: str = WORD_TOKEN_PATTERN
    kmer_length: int = 2
    tuple_length: int = 2
    slots: int = 64
    seed: int = 0

    def signature(self, text: Column) -> Column:
        """Compute the signature of the full text as an array of `slots` integers.

        Null is treated as empty. A text with fewer than `kmer_length` tokens forms a single k-mer.
        """
        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.tokens), 0
        )
        return let(let(let(tokens, self._kmers), _hash_kmer_occurrences), self._slots)

    def _kmers(self, tokens: Column) -> Column:
        """Hash each k-mer and return the sorted (hash, position) entries."""

        def build_entry(position: Column) -> Column:
            kmer = [
                F.get(tokens, position + offset) for offset in range(self.kmer_length)
            ]
            return _pack_entry(F.hash(F.lit(self.seed), *kmer), position)

        kmer_count = F.greatest(F.size(tokens) - self.kmer_length + 1, F.lit(1))
        return F.sort_array(F.transform(index_array(kmer_count), build_entry))

    def _slots(self, ring: Column) -> Column:
        """Compute the signature slots from sorted entries, treated as a hash ring.

        Each slot's hash function is the shared hash minus the slot's origin, modulo 2^32. Its
        minimal k-mers therefore follow that origin on the ring, so all slots can share one sort.
        """

        def hash_tuple(start: Column) -> Column:
            min_entries = [
                ring[(start + offset) % F.size(ring)]
                for offset in range(self.tuple_length)
            ]
            by_position = F.array(
                *(
                    _pack_entry(_low_bits(entry), _high_bits(entry))
                    for entry in min_entries
                )
            )
            return F.hash(F.transform(F.sort_array(by_position), _low_bits))

        origins = [-(2**63) + 2**64 * slot // self.slots for slot in range(self.slots)]
        return F.transform(
            F.lit(origins), lambda x: let(_count_below(ring, x), hash_tuple)
        )


def add_fingerprints(
    documents_df: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add a deterministic `fingerprint` of the full `text`, treating null as empty."""
    return documents_df.withColumn("fingerprint", hasher.signature(F.col("text")))


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots: 1 for identical texts, near 0 for unrelated ones."""
    matches = F.zip_with(left, right, lambda a, b: a == b)
    return let(
        matches, lambda slots: F.size(F.array_remove(slots, False)) / F.size(slots)
    )


def signature_to_hex(signature: Column) -> Column:
    """Format a signature as a hex string with eight digits per slot."""
    hex_slots = F.transform(
        signature, lambda slot: F.lpad(F.hex(_low_bits(slot)), 8, "0")
    )
    return F.lower(F.array_join(hex_slots, ""))


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Rehash each k-mer with its zero-based occurrence number and return the sorted entries."""

    def is_run_start(index: Column) -> Column:
        return ~_high_bits(kmers[index]).eqNullSafe(_high_bits(F.get(kmers, index - 1)))

    def number_occurrences(starts: Column) -> Column:
        def enumerate_run(start: Column, run_index: Column) -> Column:
            end = F.coalesce(F.get(starts, run_index + 1), F.size(kmers))
            return F.sequence(F.lit(0), end - start - 1)

        return F.flatten(F.transform(starts, enumerate_run))

    def rehash_entry(kmer: Column, occurrence: Column) -> Column:
        return _pack_entry(F.hash(_high_bits(kmer), occurrence), kmer)

    occurrences = let(
        F.filter(index_array(F.size(kmers)), is_run_start), number_occurrences
    )
    return F.sort_array(F.zip_with(kmers, occurrences, rehash_entry))


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than `value`, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.get(sorted_array, next_count - 1) < value, next_count
        ).otherwise(count)

    exponents = F.sequence(
        F.ceil(F.log2(F.size(sorted_array))).cast("int"), F.lit(0), F.lit(-1)
    )
    return F.aggregate(exponents, F.lit(0), advance)


def _pack_entry(high: Column, low: Column) -> Column:
    return F.shiftleft(high.cast("long"), 32).bitwiseOR(_low_bits(low))


def _high_bits(entry: Column) -> Column:
    return F.shiftright(entry, 32)


def _low_bits(entry: Column) -> Column:
    return entry.cast("long").bitwiseAND(0xFFFFFFFF)
