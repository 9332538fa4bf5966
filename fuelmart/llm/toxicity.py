"""Toxicity scoring of deobfuscated texts with a noisy-OR model over learned word features.

A text's features are its words and their stems. Each selected feature (cue) independently makes
the text toxic with its own probability, so an insult has the same weight regardless of text
length, and words that merely co-occur with insults are explained away during training.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from fuelmart.llm.deobfuscation import Deobfuscator, fit_deobfuscator, deobfuscate_texts
from fuelmart.llm.exchange import prepare_lookup_table, materialize
from fuelmart.llm.texts import (
    hash_spans,
    select_id_and_text,
    is_letter,
    slice_batches,
    mask_to_spans,
    to_byte_buffer,
)

STEM_BYTES = (4, 6)
EM_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted noisy-OR model.

    `cues` holds the selected feature hashes and `strengths` the probability that each makes a text
    toxic. `background` is the leak probability: that of a text with no selected features.
    """

    deobfuscator: Deobfuscator
    cues: pd.Index
    strengths: np.ndarray
    background: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Deobfuscate each text and return the probability that it is toxic."""
        rows, feature_ids = _match_features(self.deobfuscator.restore(texts), self.cues)
        return _noisy_or(rows, self.strengths[feature_ids], self.background, len(texts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 30_000,
    max_features: int = 5_000,
) -> ToxicityModel:
    """Fit the deobfuscator on all texts and the classifier on up to `max_labels` labelled documents.

    `labels` has `doc_id` and `toxic` (0 or 1). Null labels and null ids are ignored, and a document
    with several labels is toxic if any of them is. Examples are deduplicated by text and label. At
    most `max_features` features are kept. Without labels, every text scores 0.5.
    """
    deobfuscator = fit_deobfuscator(docs)
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = prepare_lookup_table(
        labels.orderBy(F.xxhash64("doc_id")).limit(max_labels), "toxicity-labels"
    )
    deobfuscated = deobfuscate_texts(
        select_id_and_text(docs).join(sampled_labels, "doc_id", "left_semi"),
        deobfuscator,
    )
    examples = (
        deobfuscated.join(sampled_labels, "doc_id").select("text", "toxic").distinct()
    )
    examples = materialize(examples, "toxicity-examples")
    vocabulary = _select_features(examples, max_features)
    strengths, background = _fit_noisy_or(
        _count_feature_patterns(examples, vocabulary), len(vocabulary)
    )
    return ToxicityModel(deobfuscator, vocabulary, strengths, background)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for the full text of each input row.

    A null or empty text matches no features, so it gets the background probability.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.set_column(
                1, "score", pa.array(model.probabilities(batch["text"]))
            )

    return select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word and of its shorter prefix stems."""
    data, offsets = to_byte_buffer(texts)
    words = mask_to_spans(is_letter(data), offsets)
    rows = [offsets_to_segment_ids(words.offsets)]
    hashes = [hash_spans(data, words.starts, words.lengths)]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > stem_length)
        rows.append(rows[0][long_words])
        hashes.append(
            ~hash_spans(
                data, words.starts[long_words], np.full(len(long_words), stem_length)
            )
        )
    return np.concatenate(rows), np.concatenate(hashes).view(np.int64)


def _distinct_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | codes)
    return np.divmod(pairs[run_start_mask(pairs)], 1 << 32)


def _match_features(
    texts: pa.Array, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, feature id) pairs for features found in `vocabulary`."""
    rows, features = _extract_features(texts)
    feature_ids = vocabulary.get_indexer(features)
    return _distinct_pairs(rows[feature_ids >= 0], feature_ids[feature_ids >= 0])


def _select_features(examples: DataFrame, max_features: int) -> pd.Index:
    """Select features positively associated with toxicity, correcting for multiple testing."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 4 << 20):
            rows, features = _extract_features(batch["text"])
            codes, distinct_features = pd.factorize(features)
            rows, codes = _distinct_pairs(rows, codes)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = {
                "n": np.bincount(codes),
                "k": np.bincount(codes[is_toxic], None, len(distinct_features)),
            }
            yield pa.record_batch({"feature": distinct_features, **counts})

    n_texts, n_toxic, n_bytes = examples.agg(
        F.count("*"), F.count_if("toxic"), F.sum(F.octet_length("text"))
    ).first()
    counts = examples.mapInArrow(count_features, "feature long, n long, k long")
    counts = counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
    n, k = F.col("n"), F.col("k")
    null_log_likelihood = _log_likelihood(F.lit(n_toxic), F.lit(n_texts))
    gain = (
        _log_likelihood(k, n)
        + _log_likelihood(n_toxic - k, n_texts - n)
        - null_log_likelihood
    )
    # Heaps' law: the number of recurring features grows roughly as the square root of corpus size.
    is_significant = (k * n_texts > n * n_toxic) & (
        gain > math.log(16 * math.sqrt(n_bytes or 1))
    )
    selected = (
        counts.where(is_significant).orderBy(gain.desc(), "feature").take(max_features)
    )
    return pd.Index([row.feature for row in selected], np.int64)


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the maximum Bernoulli log-likelihood of `successes` out of `trials`."""
    outcome_counts = (successes, trials - successes)
    return sum(
        F.when(count > 0, count * F.log(count / trials)).otherwise(0.0)
        for count in outcome_counts
    )


def _count_feature_patterns(examples: DataFrame, vocabulary: pd.Index) -> pa.Table:
    """Collect the `count` of each (`cues`, `toxic`) combination in the bounded training sample."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, feature_ids = _match_features(batch["text"], vocabulary)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            yield batch.set_column(
                0, "cues", list_array(feature_ids.astype(np.int32), offsets)
            )

    matches = examples.mapInArrow(match_batches, "cues array<int>, toxic boolean")
    return matches.groupBy("cues", "toxic").count().toArrow()


def _noisy_or(
    rows: np.ndarray, strengths: np.ndarray, background: float, n_rows: int
) -> np.ndarray:
    return 1 - (1 - background) * np.exp(
        np.bincount(rows, np.log1p(-strengths), n_rows)
    )


def _fit_noisy_or(patterns: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit the feature strengths and background probability by expectation-maximisation.

    Each step attributes every toxic text to its features, then re-estimates the parameters.
    """
    feature_lists = patterns["cues"].combine_chunks()
    rows = offsets_to_segment_ids(feature_lists.offsets.to_numpy())
    feature_ids = feature_lists.flatten().to_numpy()
    counts = patterns["count"].to_numpy()
    toxic_counts = counts * patterns["toxic"].to_numpy()
    occurrences = np.bincount(feature_ids, counts[rows], n_features)
    strengths = np.full(n_features, 0.1)
    background = 0.5
    for _ in range(EM_STEPS):
        weights = toxic_counts / _noisy_or(
            rows, strengths[feature_ids], background, len(counts)
        )
        strengths = (
            strengths
            * np.bincount(feature_ids, weights[rows], n_features)
            / (occurrences + 0.5)
        )
        background = (background * weights.sum() + 1) / (counts.sum() + 2)
    return strengths, background
