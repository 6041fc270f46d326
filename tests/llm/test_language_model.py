import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.language_model import LanguageModel, ModelSettings, score_documents
from ledgerloom.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    make_random_text,
    split_words,
)

# Small enough that the tests exercise multiple shards, multiple rounds and the rare-token join.
SMALL_MODEL_SETTINGS = ModelSettings(
    own_symbols=40,
    shared_symbols=8,
    batch=128,
    rounds_per_epoch=2,
    shard_tokens=4000,
    broadcast_tokens=60,
)


def make_bigram_sentences(seed):
    """Generate a synthetic word sequence in which each word has only two possible successors."""
    rng, word_id, words = random.Random(seed), 0, []
    for _ in range(60):
        word_id = (3 * word_id + rng.randint(1, 2)) % 29
        words.append(f"w{word_id}")
    return words


def make_random_model():
    rng = np.random.default_rng(0)
    state = rng.normal(0, 0.5, len(LogBilinear.first_state(7, 2, 3, 0)))
    return LogBilinear(rng.dirichlet(np.ones(7)), 2, 3, state)


def test_counts_and_unigram_scores_are_exact(spark):
    rows = [
        (n, make_random_text(n, 30).upper() if n % 2 else make_random_text(n, 50), "a")
        for n in range(40)
    ]
    rows += make_edge_case_rows()
    doc_tokens = [[*split_words(text, lower=True), None] for _, text, _ in rows]
    holdout_mask = [doc_id is not None and doc_id % 5 == 1 for doc_id, _, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(doc_tokens, holdout_mask)
        if not held_out
        for token in tokens
    )
    normalizer = counts.total() + 0.5 * (len(counts) + 1)
    expected = Counter(
        (
            *(
                row[0],
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            round(
                sum(math.log10((counts[token] + 0.5) / normalizer) for token in tokens),
                4,
            ),
        )
        for row, tokens, held_out in zip(rows, doc_tokens, holdout_mask)
    )
    scored = score_documents(
        documents(spark, rows), F.col("doc_id") % 5 == 1, SMALL_MODEL_SETTINGS
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 4)) for row in scored) == expected
    assert all(-math.inf < row.score < 0 for row in scored)


def test_model_learns_word_order_regardless_of_partitioning(spark):
    train_df = documents(
        spark, [(n, " ".join(make_bigram_sentences(n)), "a") for n in range(250)]
    )
    model = LanguageModel(train_df, SMALL_MODEL_SETTINGS)
    assert np.array_equal(
        model.state, LanguageModel(train_df.repartition(5), SMALL_MODEL_SETTINGS).state
    )
    unseen = make_bigram_sentences(999)
    shuffled = random.Random(0).sample(unseen, len(unseen))
    eval_df = documents(
        spark, [(0, " ".join(unseen), "a"), (1, " ".join(shuffled), "a")]
    )
    ordered_row, shuffled_row = model.score(eval_df).orderBy("doc_id").collect()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < ordered_row.base_score < 2 * ordered_row.score


@pytest.mark.parametrize("rows", [[], [(1, "a b", "a")]])
def test_scoring_handles_empty_training_set(spark, rows):
    scored_df = score_documents(
        documents(spark, rows), F.lit(True), SMALL_MODEL_SETTINGS
    )
    columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        F.round("base_score", 9),
        F.col("score") < 0,
    ]
    assert collect_multiset(scored_df, *columns) == Counter(
        (3, 0, 0, 0.0, True) for _ in rows
    )


def test_probabilities_sum_to_one_and_context_resets_between_documents():
    model = make_random_model()
    next_log_probs = [
        model.log_probabilities(np.array([3, 5, symbol]))[-1] for symbol in range(7)
    ]
    assert np.exp(next_log_probs).sum() == pytest.approx(1, abs=1e-5)
    second_doc_log_probs = model.log_probabilities(np.array([4, 2, 0, 3, 5, 0]))[3:]
    assert second_doc_log_probs == pytest.approx(
        model.log_probabilities(np.array([3, 5, 0])), abs=1e-5
    )


def test_contrastive_gradient_matches_finite_differences():
    model = make_random_model()
    contexts = np.array([[1, 2, 2], [0, 3, 1]])
    targets = np.array([4, 5, 4])
    negatives = [6, 1, 6]

    def loss(params):
        inputs, projections, outputs, biases = np.split(params, [21, 39, 60])
        inputs = inputs.reshape(7, 3)
        projections = projections.reshape(2, 3, 3)
        outputs = outputs.reshape(7, 3)
        predicted = (
            inputs[contexts[0]] @ projections[0] + inputs[contexts[1]] @ projections[1]
        )
        logits = predicted @ outputs.T + biases - np.log(len(negatives))
        target_logits = logits[np.arange(3), targets]
        return (
            np.logaddexp(0, -target_logits).sum()
            + np.logaddexp(0, logits[:, negatives]).sum()
        )

    params = model.state[:67].astype(float)
    expected = [
        (loss(params + step) - loss(params - step)) / 2e-5 for step in 1e-5 * np.eye(67)
    ]
    actual = model.contrast_gradient(contexts, targets, np.array([negatives]))
    assert actual == pytest.approx(expected, abs=1e-4)
