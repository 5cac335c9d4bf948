import zlib

import numpy as np
import pytest

from loadwright.llm.gru import PADDING, GRUCell, BidirectionalGRU
from loadwright.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from loadwright.llm.queries import predicted_languages
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ALPHABETS = {"front": "abcdefgh", "back": "stuvwxyz", "greek": "αβγδεζ"}
SHORT_TRAINING = TrainingConfig(steps=60)


def make_training_documents(num_partitions, spark):
    rows = [
        (n, generate_text(n, 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(9)
    ]
    return documents(spark, rows, num_partitions)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_training_documents(1, spark), SHORT_TRAINING)


def test_accuracy_on_held_out_documents(spark, corpus):
    rows = predicted_languages(spark, corpus.dir).collect()
    labels = corpus.column("lang")
    assert_rows_equal(
        [row[:2] for row in rows], [(i, zlib.crc32(b"%d" % i) % 4 == 2) for i in labels]
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    a, b, c, d, *rest = (
        w.astype(np.float64) for w in BidirectionalGRU.random(3, 4, rng).weights
    )
    network = BidirectionalGRU(GRUCell(a, b), GRUCell(c, d), *rest)
    symbols = rng.integers(0, 3, (7, 5))
    labels = rng.integers(0, 3, 5)
    symbols[4:, 0] = PADDING

    def compute_loss():
        true_class_probs = network.probabilities(symbols)[labels, :, np.arange(5)].T
        return -np.log(true_class_probs[symbols != PADDING]).mean()

    for weight, gradient in zip(network.weights, network.gradients(symbols, labels)):
        delta = rng.normal(0, 1e-6, weight.shape)
        weight += delta
        loss_plus = compute_loss()
        weight -= 2 * delta
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        weight += delta


def test_prediction_uses_entire_text(spark, model):
    text = (
        generate_text(1, 3000, ALPHABETS["front"])
        + " "
        + generate_text(2, 9000, ALPHABETS["back"])
    )
    (row,) = identify_language(documents(spark, [(1, text, "front")]), model).collect()
    assert row.lang_pred == "back" and row.score == pytest.approx(0.75, abs=0.03)


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = fit_language_model(
        make_training_documents(4, spark), SHORT_TRAINING
    )
    assert all(
        map(np.array_equal, retrained_model.network.weights, model.network.weights)
    )


def test_handles_edge_case_rows(spark):
    edge_case_df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = identify_language(
        edge_case_df, fit_language_model(edge_case_df, SHORT_TRAINING)
    ).collect()
    assert_rows_equal([row[:4] for row in rows], make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "nl") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_extra_columns_preserved(rows, "score")


def test_handles_empty_training_and_prediction_input(spark, model):
    untrained_model = fit_language_model(documents(spark, []), SHORT_TRAINING)
    (row,) = identify_language(
        documents(spark, [(1, "words")]), untrained_model
    ).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_language(documents(spark, []), model).collect() == []
