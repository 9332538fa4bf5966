"""Test the attention model's numerical properties and check scores against a unigram reference."""

import math
import random
import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelmart.llm import queries
from fuelmart.llm.attention import Architecture, AttentionModel, Windows
from fuelmart.llm.bpe import resolve_tokenizer_path
from fuelmart.llm.lm_scoring import score_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

ARCHITECTURE = Architecture(width=4, stride=3, overlap=2)
N_TOKENS = 9


@pytest.fixture
def model() -> AttentionModel:
    untrained = AttentionModel.untrained(ARCHITECTURE, np.arange(N_TOKENS, 0, -1) ** 2)
    return untrained.with_state(
        np.random.default_rng(1).normal(0, 0.7, untrained.state.shape)
    )


def windows(*docs: list[int], shape: Architecture = ARCHITECTURE) -> Windows:
    return Windows.of(np.concatenate(docs), np.array(list(map(len, docs))), 0, shape)


def baseline(rows: list[tuple], is_train) -> dict:
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_train(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + len(counts) + 1
    return {
        doc_id: (
            not is_train(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                )
            ),
        )
        for doc_id, tokens in tokenized_docs
    }


@pytest.mark.parametrize("scale", [1, 1_000])
def test_next_token_probabilities_sum_to_one(model, scale):
    model = model.with_state(model.state * scale)
    log_probs = [
        model.log_probabilities(windows([3, 1, 4, 1, token]))[-1]
        for token in range(N_TOKENS)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_scores_each_token_once_using_only_preceding_tokens_in_document(model):
    doc = [3, 1, 4, 1, 5, 8, 2, 6]
    single_doc_scores = model.log_probabilities(windows(doc))
    assert len(single_doc_scores) == len(doc)
    assert model.log_probabilities(windows([7, 7], doc, [1]))[2:-1] == pytest.approx(
        single_doc_scores
    )
    assert model.log_probabilities(windows([*doc[:4], 7, 7]))[:4] == pytest.approx(
        single_doc_scores[:4]
    )
    changed_context_scores = model.log_probabilities(windows([3, 7, *doc[2:]]))
    assert changed_context_scores[4] != pytest.approx(single_doc_scores[4])


def test_gradients_match_finite_differences(model):
    batch = windows([3, 1, 4, 1, 5, 8, 2], [6, 7])
    analytic = model.with_state(np.zeros_like(model.state))
    for name, rows, gradient in model.run(model.view(0), batch, learn=True)[1]:
        getattr(analytic.view(0), name)[rows] += gradient
    numeric = []
    base_score = model.log_probabilities(batch).sum()
    for step in np.eye(model.state.shape[1]) * 1e-7:
        perturbed_score = (
            model.with_state(model.state + step).log_probabilities(batch).sum()
        )
        numeric.append((base_score - perturbed_score) / 1e-7)
    assert analytic.state[0] == pytest.approx(numeric, abs=1e-4)


def test_small_classes_are_batched_into_one_exp_call(monkeypatch):
    untrained = AttentionModel.untrained(ARCHITECTURE, np.ones(400))
    model = untrained.with_state(untrained.state.astype(np.float64))
    assert len(model.class_bounds) > 20
    monkeypatch.setattr(np, "exp", Mock(wraps=np.exp))
    model.run(model.view(0), windows(list(range(0, 400, 2))), learn=True)
    assert np.exp.call_count == 3


@pytest.mark.parametrize("width", [5, 16])
def test_batched_gradients_and_scores_match_per_document_results(width):
    rng = np.random.default_rng(2)
    architecture = Architecture(width=width)
    untrained = AttentionModel.untrained(architecture, 10_000 // np.arange(1, 901))
    model = untrained.with_state(rng.normal(0, 0.4, untrained.state.shape))
    docs = [
        rng.zipf(1.2, length) % 900 for length in (1, 16, 17, *rng.integers(1, 400, 40))
    ]

    def compute_gradient(batch: Windows) -> np.ndarray:
        total = model.with_state(np.zeros_like(model.state))
        for name, rows, gradient in model.run(model.view(0), batch, learn=True)[1]:
            getattr(total.view(0), name)[rows] += gradient
        return total.state[0]

    full_batch = windows(*docs, shape=architecture)
    per_doc_batches = [windows(doc, shape=architecture) for doc in docs]
    assert compute_gradient(full_batch) == pytest.approx(
        sum(map(compute_gradient, per_doc_batches))
    )
    scores = np.concatenate(
        [model.log_probabilities(batch) for batch in per_doc_batches]
    )
    assert model.log_probabilities(full_batch) == pytest.approx(scores)


@pytest.mark.parametrize("shift", [0, 200, -200])
def test_float32_scores_and_gradients_are_stable_for_extreme_logits(model, shift):
    batch = windows([3, 1, 4, 1, 5, 8, 2], [6, 7])
    float32_model = model.with_state(model.state.astype(np.float32))
    float32_model.view(0).class_output[:, -1] += shift
    float32_model.view(0).token_output[:, -1] += shift
    expected = model.log_probabilities(batch)
    assert float32_model.log_probabilities(batch) == pytest.approx(expected, abs=1e-4)
    gradients = (m.run(m.view(0), batch, learn=True)[1] for m in (float32_model, model))
    for (*_, actual), (*_, expected) in zip(*gradients, strict=True):
        assert actual == pytest.approx(expected, abs=1e-3)


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(0)
    architecture = Architecture()
    docs = [[first, 1, 6, first] for first in rng.integers(2, 6, 4_000)]
    model = AttentionModel.untrained(architecture, np.ones(7))
    model.train(windows(*docs, shape=architecture), batch_size=16, rate=0.3)
    assert (
        np.exp(model.log_probabilities(windows([4, 1, 6, 4], shape=architecture))[-1])
        > 0.9
    )


def test_scores_edge_cases_and_out_of_distribution_text(spark):
    in_domain_text = generate_text(99, 300)
    shuffled_text = "".join(
        random.Random(1).sample(in_domain_text, len(in_domain_text))
    )
    rows = [(n, generate_text(n, 400)) for n in range(40)] + [
        (0, generate_text(0, 400)),
        (41, generate_text(41, 200_000)),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 50), (None, "Ta")]
    rows += enumerate([in_domain_text, shuffled_text, *EDGE_CASE_TEXTS], 100)
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_LEVEL_VOCABULARY)
    actual = score_texts(
        documents(spark, rows), tokenizer_path, F.col("doc_id") < 100
    ).collect()
    assert len(actual) == len(rows) and all(-math.inf < row.score < 0 for row in actual)
    expected = baseline(rows, lambda doc_id: doc_id is not None and doc_id < 100)
    assert {row.doc_id: row[1:6] for row in actual} == expected
    score_by_id = {row.doc_id: row.score for row in actual}
    assert (
        score_by_id[100] > score_by_id[101] / 2 and score_by_id[50] == score_by_id[51]
    )


@pytest.mark.parametrize("rows", [[], [(1, "no training"), (2, None)]])
def test_handles_empty_training_set(spark, rows):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_LEVEL_VOCABULARY)
    actual = score_texts(documents(spark, rows), tokenizer_path, F.lit(False)).collect()
    assert {row.doc_id: row[1:6] for row in actual} == baseline(rows, lambda _: False)


def test_query_matches_baseline_and_has_low_held_out_perplexity(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(medium_dir)]
    actual = queries.text_probabilities(spark, medium_dir).collect()
    expected = baseline(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2)
    assert {row.doc_id: row[1:6] for row in actual} == expected
    held_out_rows = [row for row in actual if row.held_out]
    n_subwords = sum(row.n_subwords for row in held_out_rows)
    perplexity = 10 ** -(sum(row.score for row in held_out_rows) / n_subwords)
    assert perplexity < 70
