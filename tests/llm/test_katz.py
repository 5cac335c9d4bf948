import math
import random
import shutil
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from loadwright.llm.blocks import pack_block, unpack_block
from loadwright.llm.katz import fit_katz, load_katz
from loadwright.llm.lm_scoring import score_texts
from loadwright.llm.queries import katz_scores
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal

START, END = object(), object()


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the textbook Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, token in (
            pair for text in texts for pair in self.predictions(text)
        ):
            for offset in range(order):
                self.after[context[offset:]][token] += 1
        self.seen = Counter(
            (len(c), n) for c, counts in self.after.items() for n in counts.values()
        )
        self.unigrams = self.after[()]
        self.smoothed_total = self.unigrams.total() + len(self.unigrams) + 1

    def predictions(self, text):
        tokens = (START,) * (self.order - 1) + (*split_words(text), END)
        ngrams = (
            tokens[i : i + self.order] for i in range(len(tokens) - self.order + 1)
        )
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def discount(self, length, count):
        singletons = self.seen[length, 1]
        cutoff_mass = 6 * self.seen[length, 6]
        if count > 5 or singletons in (0, cutoff_mass):
            return 1
        good_turing = (
            (count + 1)
            * self.seen[length, count + 1]
            / (count * self.seen[length, count])
        )
        factor = (good_turing - cutoff_mass / singletons) / (
            1 - cutoff_mass / singletons
        )
        return factor if 0 < factor < 1 else 1

    @cache
    def distribution(self, context):
        counts = self.after.get(context, Counter())
        discounted = {
            token: n * self.discount(len(context), n) for token, n in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        observed_probs = {token: n / total for token, n in discounted.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], token) for token in observed_probs)
            if context
            else 0
        )
        return observed_probs, (1 - sum(observed_probs.values())) / (
            1 - lower_order_mass
        )

    def probability(self, context, token):
        observed_probs, backoff = self.distribution(context)
        if token in observed_probs:
            return observed_probs[token]
        return backoff * (self.probability(context[1:], token) if context else 1)

    def scores(self, text):
        pairs = self.predictions(text)
        counts = [self.unigrams[token] for _, token in pairs]
        unigram_score = sum(
            math.log10((count + 1) / self.smoothed_total) for count in counts
        )
        katz_score = sum(math.log10(self.probability(*pair)) for pair in pairs)
        return len(pairs), sum(map(bool, counts)), unigram_score, katz_score


def generate_zipf_texts(seed, count, vocab_size=400):
    rng = random.Random(seed)
    words = [f"W{n}" for n in range(vocab_size)]
    weights = [(rank + 1) ** -1.4 for rank in range(vocab_size)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(count)
    ]


def test_query_scores_match_reference_model(spark, corpus):
    texts = corpus.column("text")
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 3
    )
    scores = {i: reference.scores(text) for i, text in texts.items()}
    total = reference.unigrams.total()
    expected = [
        (i, held_out[i], *metrics[:2], total, *metrics[2:])
        for i, metrics in scores.items()
    ]
    assert_rows_equal(katz_scores(spark, corpus.dir), expected)


@pytest.mark.parametrize("order", [1, 4])
def test_scores_are_unaffected_by_shard_splits_fan_out_and_unranked_tokens(
    spark, tmp_path, monkeypatch, order
):
    monkeypatch.setattr("loadwright.llm.blocks.FAN_OUT", 3)
    train_texts = generate_zipf_texts(1, 300)
    rows = list(enumerate(generate_zipf_texts(1, 30) + generate_zipf_texts(2, 100)))
    train_df = documents(spark, list(enumerate(train_texts)))
    model = fit_katz(
        train_df, str(tmp_path / "model"), order, shard_tokens=400, ranked_tokens=20
    )
    assert all(table.split["parts"].max() > 1 for table in model.tables)
    reference = ReferenceKatzModel(train_texts, order)
    scores_df = score_texts(documents(spark, rows), model)
    assert_rows_equal(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_stored_probabilities_sum_to_one_for_any_context(spark, tmp_path):
    train_df = documents(spark, list(enumerate(generate_zipf_texts(1, 300))))
    model = fit_katz(train_df, str(tmp_path / "model"), shard_tokens=600)
    token_ids = np.arange(model.vocabulary.size + 1)
    for context in [
        (0, 0),
        (0, 1),
        (1, 1),
        (2, 1),
        (7, 30),
        (90, 91),
        (-5, 2),
        (2, -5),
    ]:
        ngrams = [*(np.full_like(token_ids, token) for token in context), token_ids]
        probabilities = (token_ids == model.vocabulary.size).astype(float)
        for table in model.tables:
            shards = table.shard_of(ngrams[-table.order :])
            for shard in set(shards):
                mask = shards == shard
                found, factors = table.reader(shard)(
                    [c[mask] for c in ngrams[-table.order :]]
                )
                probabilities[mask] = factors * np.where(found, 1, probabilities[mask])
        assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(
            1, abs=1e-12
        )


def test_model_loads_from_copied_directory(spark, tmp_path):
    train_texts = generate_zipf_texts(1, 100)
    rows = list(enumerate(generate_zipf_texts(2, 30)))
    fit_katz(
        documents(spark, list(enumerate(train_texts))),
        str(tmp_path / "a"),
        2,
        ranked_tokens=60,
    )
    shutil.copytree(tmp_path / "a", tmp_path / "b c")
    scores_df = score_texts(
        documents(spark, rows), load_katz(spark, str(tmp_path / "b c"))
    )
    reference = ReferenceKatzModel(train_texts, 2)
    assert_rows_equal(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_handles_edge_case_rows(spark, tmp_path):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    reference = ReferenceKatzModel([text for _, text, *_ in make_edge_case_rows()], 3)
    scores_df = score_texts(
        edge_case_df, fit_katz(edge_case_df, str(tmp_path / "model"))
    )
    assert_rows_equal(
        scores_df,
        [
            (doc_id, *reference.scores(text))
            for doc_id, text, *_ in make_edge_case_rows()
        ],
    )


def test_handles_empty_training_and_scoring_input(spark, tmp_path):
    model = fit_katz(documents(spark, []), str(tmp_path / "model"), order=2)
    assert_rows_equal(
        score_texts(documents(spark, [(1, "two words")]), model), [(1, 3, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_block_pack_unpack_round_trip(count):
    randint = np.random.default_rng(1).integers
    columns = [
        randint(0, 9, count),
        randint(2**22 - 5, 2**22 + 5, count),
        randint(-(2**63), 2**63, count),
    ]
    assert np.array_equal(unpack_block(pack_block(columns)), columns)
