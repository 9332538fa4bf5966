"""Score text log probabilities with an attention model and a word unigram baseline.

The distinct-word table provides each word's training count and subword ids. The model is trained
for one epoch with federated averaging: in each of a few progressively larger stages, every task
trains a local copy on its partition of that stage's documents, and the copies are averaged. Only
model-sized arrays are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.llm.arrays import (
    downcast_unsigned,
    lengths_to_offsets,
    pack_arrays,
    sum_segments,
    unpack_arrays,
)
from fuelmart.llm.attention import Architecture, AttentionModel, Windows
from fuelmart.llm.bpe import load_tokenizer, make_space_prefixed_encoder
from fuelmart.llm.exchange import materialize, sum_partition_arrays
from fuelmart.llm.texts import from_byte_buffer, is_space, lower_ascii, mask_to_spans
from fuelmart.llm.word_table import EncodedTexts, WordTable

LEARNING_RATE = 0.3
BLOCK_BYTES = 18 << 20


class TrainingStage(NamedTuple):
    """A stage's subset of every 16 training documents, and its batch size in windows."""

    documents: range
    batch_size: int


TRAINING_STAGES = (
    TrainingStage(range(0, 1), 128),
    TrainingStage(range(1, 4), 512),
    TrainingStage(range(4, 16), 512),
)

_ENCODED_BATCH_SCHEMA = (
    "doc_ids array<long>, n_training_docs long, n_training_words long, packed binary"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, n_subwords long"
)


class _EncodedBatch(NamedTuple):
    """Per-document values for one batch, plus the concatenated subword ids of its documents."""

    trains: np.ndarray
    n_words: np.ndarray
    n_known: np.ndarray
    log_counts: np.ndarray
    n_ids: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """An attention model and the mapping from subword ids to its vocabulary indices."""

    network: AttentionModel
    numbers: np.ndarray

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> Windows:
        """Build context windows. The highest id ends each document and is also its start token."""
        return Windows.of(
            self.numbers.take(ids), lengths, self.numbers[-1], self.network.shape
        )

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's log10 probability. Each must contain at least the end token."""
        log_probs = self.network.log_probabilities(self.windows(ids, lengths))
        return np.add.reduceat(
            log_probs, lengths_to_offsets(lengths)[:-1], dtype=np.float64
        ) / math.log(10)


def score_texts(
    docs: DataFrame,
    tokenizer_path: str,
    trains: Column,
    architecture: Architecture = Architecture(),
) -> DataFrame:
    """Train on the rows where `trains` is true, then score the full text of every row.

    Words are split on ASCII whitespace with A-Z lowercased, and an end token is appended to each
    text; a null or empty text consists of that token alone. Returns one row per input row,
    including duplicates and rows with a null id:

    - `doc_id`, and `held_out`, which is true if `trains` is false or null;
    - `n_tokens`, of which `n_known` were seen in training, and the training total `train_tokens`;
    - `base_score`, the log10 probability of the tokens under add-one smoothed training counts;
    - `score`, the attention model's log10 probability of the text's `n_subwords` subwords.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    end_id = max(tokenizer.get_vocab().values()) + 1
    word_table = WordTable.of(
        docs, _split_lowercase_words, trains, block_bytes=BLOCK_BYTES
    )
    encoded_df = word_table.map_encoded(
        make_space_prefixed_encoder(docs.sparkSession, tokenizer),
        lambda _, text_batches: (
            _pack_encoded_batch(texts, end_id) for texts in text_batches
        ),
        _ENCODED_BATCH_SCHEMA,
    )
    encoded_df = materialize(encoded_df, "subword-ids")
    totals = encoded_df.agg(F.sum("n_training_docs"), F.sum("n_training_words")).first()
    n_end_tokens, n_words = (total or 0 for total in totals)
    denominator = (
        n_words + n_end_tokens + word_table.count_distinct() + (n_end_tokens > 0) + 1
    )
    model = _fit_subword_model(
        encoded_df.filter("n_training_docs > 0").select("packed"),
        end_id + 1,
        architecture,
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, encoded in zip(
                batch["doc_ids"], _unpack_encoded_batches([batch])
            ):
                n_tokens = encoded.n_words + 1
                log_numerators = encoded.log_counts + math.log10(n_end_tokens + 1)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "held_out": ~encoded.trains,
                        "n_tokens": n_tokens,
                        "n_known": encoded.n_known + (n_end_tokens > 0),
                        "train_tokens": np.full(len(n_tokens), n_words + n_end_tokens),
                        "base_score": log_numerators
                        - n_tokens * math.log10(denominator),
                        "score": model.log10_probabilities(encoded.ids, encoded.n_ids),
                        "n_subwords": encoded.n_ids,
                    }
                )

    return encoded_df.mapInArrow(score_batches, _SCORE_SCHEMA)


def _split_lowercase_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    word_mask = ~is_space(data)
    words = mask_to_spans(word_mask, offsets)
    byte_offsets = lengths_to_offsets(words.lengths)
    return (
        from_byte_buffer(lower_ascii(data).compress(word_mask), byte_offsets),
        words.offsets,
    )


def _pack_encoded_batch(texts: EncodedTexts, end_id: int) -> pa.RecordBatch:
    ids, n_ids = texts.ended_with(end_id)
    encoded = _EncodedBatch(
        trains=texts.counted,
        n_words=np.diff(texts.word_offsets),
        n_known=sum_segments(texts.word_counts > 0, texts.word_offsets).astype(
            np.int64
        ),
        log_counts=sum_segments(np.log10(texts.word_counts + 1.0), texts.word_offsets),
        n_ids=n_ids,
        ids=downcast_unsigned(ids),
    )
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(texts.doc_ids)], texts.doc_ids),
            "n_training_docs": [texts.counted.sum()],
            "n_training_words": [encoded.n_words[texts.counted].sum()],
            "packed": [pack_arrays(*encoded)],
        }
    )


def _unpack_encoded_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_EncodedBatch]:
    return (
        _EncodedBatch(*unpack_arrays(value.as_py()))
        for batch in batches
        for value in batch["packed"]
    )


def _fit_subword_model(
    encoded_df: DataFrame, vocab_size: int, architecture: Architecture
) -> SubwordModel:
    """Initialize the model from the training set's subword counts and train it for one epoch."""

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for encoded in _unpack_encoded_batches(batches):
            counts += np.bincount(
                encoded.ids[np.repeat(encoded.trains, encoded.n_ids)],
                minlength=vocab_size,
            )
        return counts

    counts = sum_partition_arrays(encoded_df, count_subwords, (vocab_size,))
    ids_by_frequency = np.argsort(-counts, kind="stable")
    network = AttentionModel.untrained(architecture, counts[ids_by_frequency])
    model = SubwordModel(network, downcast_unsigned(np.argsort(ids_by_frequency)))
    for stage in TRAINING_STAGES:
        model = _train_stage(encoded_df, model, stage)
    return model


def _train_stage(
    encoded_df: DataFrame, model: SubwordModel, stage: TrainingStage
) -> SubwordModel:
    """Run one round of federated averaging, weighting each task's update by its token count."""
    state = model.network.state

    def compute_weighted_update(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        update = np.append(state, np.float32(1))
        local_network = model.network.with_state(update[:-1].reshape(state.shape))
        n_tokens = 0
        for batch_index, encoded in enumerate(_unpack_encoded_batches(batches)):
            doc_slots = (
                np.cumsum(encoded.trains) + len(encoded.ids)
            ) % TRAINING_STAGES[-1].documents.stop
            in_stage = encoded.trains & np.isin(doc_slots, stage.documents)
            ids = encoded.ids[np.repeat(in_stage, encoded.n_ids)]
            windows = model.windows(ids, encoded.n_ids[in_stage])
            local_network.train(
                windows, stage.batch_size, LEARNING_RATE, seed=batch_index
            )
            n_tokens += len(ids)
        local_network.state -= state
        update *= n_tokens
        return update

    weighted_sums = sum_partition_arrays(
        encoded_df, compute_weighted_update, (state.size + 1,)
    )
    mean_update = (
        (weighted_sums[:-1] / max(weighted_sums[-1], 1))
        .reshape(state.shape)
        .astype(state.dtype)
    )
    return SubwordModel(model.network.with_state(state + mean_update), model.numbers)
