"""Tests for masked language model training and log-probability scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from lexmill.llm import queries
from lexmill.llm.scoring.likelihood import MaskedLanguageModel
from lexmill.llm.scoring.window_network import CELLS, WindowNetwork
from tests.llm import corpora
from tests.llm.corpora import documents, prose
from tests.llm.gradients import assert_gradients_match_finite_differences


def totals(model, docs):
    return [row.log_likelihood for row in sorted(model.score(docs).collect())]


def compute_unigram_log_likelihoods(texts):
    counts = Counter(word for text in texts for word in corpora.split_words(text))
    n_words = counts.total()
    return [
        sum(math.log(counts[w] / n_words) for w in corpora.split_words(text))
        for text in texts
    ]


def test_untrained_model_matches_unigram_frequencies(spark):
    texts = [f"{prose(i, 80)} rare{i} {prose(i, 20).title()}" for i in range(60)]
    docs = documents(spark, texts)
    expected = compute_unigram_log_likelihoods(texts)
    # Some probability mass is reserved for unseen words.
    smoothing_offset = 101 * math.log(6060 / (6060 + CELLS / 2))
    actual = totals(MaskedLanguageModel.fit(docs, epochs=0), docs)
    assert actual == pytest.approx(
        [total + smoothing_offset for total in expected], rel=1e-3
    )
    small_vocab_scores = totals(
        MaskedLanguageModel.fit(docs, epochs=0, listed_words=600), docs
    )
    assert small_vocab_scores == pytest.approx(actual, rel=1e-9)


def test_out_of_vocabulary_words_are_scored_by_their_counts(spark):
    common_text = " ".join(f"common{i}" for i in range(CELLS))
    # These words have the same word shape, so they share a cell and only their counts differ.
    corpus = documents(
        spark, [common_text] * 9 + ["rare1x rare4x rare4x rare4x rare4x"]
    )
    model = MaskedLanguageModel.fit(corpus, epochs=0, listed_words=1)
    assert len(model.vocabulary.hashes) == CELLS // 2
    docs = documents(spark, ["rare0x", "rare1x", "rare4x", "rare4x rare4x"])
    unseen, seen_once, seen_four_times, repeated = totals(model, docs)
    assert unseen == pytest.approx(seen_once)
    assert seen_four_times - seen_once == pytest.approx(math.log(4), rel=1e-5)
    assert repeated == pytest.approx(2 * seen_four_times, rel=1e-5)


def test_predicts_held_out_tokens_from_bidirectional_context(spark):
    def generate_sum_text(seed, error=0):
        pairs = [divmod(n, 4) for n in random.Random(seed).choices(range(16), k=30)]
        return " ".join(f"left{a} sum{(a + b + error) % 4} right{b}" for a, b in pairs)

    model = MaskedLanguageModel.fit(
        documents(spark, [*map(generate_sum_text, range(900))]), batch_size=50
    )
    correct_score, corrupted_score = totals(
        model,
        documents(spark, [generate_sum_text("new"), generate_sum_text("new", error=1)]),
    )
    assert math.exp(-correct_score / 90) < 1.2
    assert math.exp(-corrupted_score / 90) > 10


def test_outperforms_unigram_baseline_on_sample_documents(spark, large):
    texts = corpora.read_column_by_id(large, "documents", "text")
    rows = queries.pseudo_likelihoods(spark, large).collect()
    token_counts = {
        doc_id: len(corpora.split_words(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.n_tokens for row in rows} == token_counts
    gain = sum(row.log_likelihood for row in rows) - sum(
        compute_unigram_log_likelihoods(texts.values())
    )
    assert gain / sum(token_counts.values()) > 0.5


def test_handles_edge_case_rows(spark):
    docs = corpora.create_edge_case_documents(spark)
    rows = MaskedLanguageModel.fit(docs).score(docs).collect()
    assert len(rows) == len(corpora.EDGE_CASE_ROWS)
    assert corpora.get_preserved_columns(rows) == set(corpora.CONFLICTING_COLUMNS)
    for row in rows:
        assert row.n_tokens == len(corpora.split_words(row.text))
        if row.n_tokens:
            assert (
                1
                < row.perplexity
                == pytest.approx(math.exp(-row.log_likelihood / row.n_tokens))
            )
        else:
            assert (row.log_likelihood, row.perplexity) == (0, None)


def test_empty_corpus_yields_uniform_word_probabilities(spark):
    model = MaskedLanguageModel.fit(documents(spark, []))
    assert totals(model, documents(spark, [])) == []
    one_word_score, two_word_score = totals(
        model, documents(spark, ["word", "two others"])
    )
    assert two_word_score == pytest.approx(2 * one_word_score, rel=1e-5)


def test_probabilities_sum_to_one_and_context_stops_at_document_boundaries():
    rng = np.random.default_rng(0)
    network = WindowNetwork(rng.integers(9, size=CELLS), reach=2, seed=0)
    network.weights["output"] += rng.standard_normal(network.weights["output"].shape)
    cells = np.array([[3, middle, 7] for middle in range(CELLS)]).ravel()
    log_probs = network.log_probabilities(cells, np.full(CELLS, 3))
    assert np.exp(log_probs[1::3]).sum() == pytest.approx(1, rel=1e-4)
    assert log_probs[3:6] == pytest.approx(
        network.log_probabilities(cells[3:6], np.array([3])), 1e-4
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(rng.integers(9, size=CELLS), reach=2, seed=0)
    contexts = rng.integers(CELLS, size=(50, 4))
    targets = rng.integers(CELLS, size=50)
    assert_gradients_match_finite_differences(network, contexts, targets)
