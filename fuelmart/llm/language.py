"""Language identification with a string kernel.

The kernel between two texts is the number of distinct byte n-grams (lengths 1 to 4) they share,
divided by the geometric mean of their distinct n-gram counts. The classifier is one-vs-rest kernel
ridge regression, using a Nystrom approximation with a few hundred landmark passages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.llm.arrays import offsets_to_segment_ids, run_start_mask
from fuelmart.llm.exchange import (
    prepare_lookup_table,
    materialize,
    sum_partition_arrays,
    hash_to_unit_interval,
)
from fuelmart.llm.texts import (
    sliding_uint64,
    select_id_and_text,
    slice_batches,
    to_byte_buffer,
)

UNDETERMINED = "und"
LONGEST_NGRAM = 4
LANDMARK_CHARACTERS = 1_000
MAX_LANGUAGES = 500
# Regression outputs are near 1 for the correct language and near 0 for the rest. This inverse
# temperature makes the softmax peaked for unambiguous texts and flat for out-of-distribution ones.
SOFTMAX_SCALE = 8.0

_TILE_LIMITS = {"max_bytes": 1 << 18, "max_rows": 128}
_PAD_BYTE = 0xFF


@dataclass(frozen=True)
class NgramMatrix:
    """An n-gram vocabulary and a matrix with one row per n-gram."""

    ngrams: pd.Index
    matrix: np.ndarray

    def product(self, texts: pa.Array) -> np.ndarray:
        """Multiply the L2-normalized binary n-gram vectors of `texts` by the matrix."""
        rows, ngrams = extract_distinct_ngrams(texts)
        norms = np.sqrt(np.bincount(rows, minlength=len(texts)).clip(1))
        columns = self.ngrams.get_indexer(ngrams)
        rows = rows[columns >= 0]
        columns = columns[columns >= 0]
        used_mask = np.zeros(len(self.ngrams), bool)
        used_mask[columns] = True
        presence = np.zeros((len(texts), used_mask.sum()), np.float32)
        presence[rows, (np.cumsum(used_mask) - 1)[columns]] = 1
        return presence @ self.matrix[used_mask] / norms[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and n-gram weights (landmark vectors times regression coefficients)."""

    languages: tuple[str, ...]
    weights: NgramMatrix

    def predict(self, text: Column) -> Column:
        """Return a struct of the most likely language, `lang_pred`, and its `score` in [0, 1].

        Texts that are null or contain no letters get `und` with score 0, as do all texts if the
        model has no languages. Ties go to the first language in alphabetical order.
        """

        @F.arrow_udf("lang_pred string, score double")
        def predict_batch(texts: pa.Array) -> pa.Array:
            chunks = slice_batches([pa.record_batch({"text": texts})], **_TILE_LIMITS)
            return pa.concat_arrays([self._predict(chunk["text"]) for chunk in chunks])

        return predict_batch(F.coalesce(F.make_valid_utf8(text), F.lit("")))

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            logits = self.weights.product(texts)[has_letters]
            exp_logits = np.exp(
                SOFTMAX_SCALE * (logits - logits.max(axis=1, keepdims=True))
            )
            labels[has_letters] = np.array(self.languages, object)[
                logits.argmax(axis=1)
            ]
            scores[has_letters] = np.round(1 / exp_logits.sum(axis=1), 9)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def extract_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct byte n-grams of each lowercased text as row indices and n-gram IDs.

    Only the longest n-grams need sorting; shorter ones are their prefixes, so they stay sorted.
    """
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    pad_width = LONGEST_NGRAM - 1
    data = np.insert(data, np.repeat(offsets[1:], pad_width), _PAD_BYTE)
    keys = (
        offsets_to_segment_ids(offsets + pad_width * np.arange(len(offsets)))
        << 8 * LONGEST_NGRAM
    )
    keys |= (sliding_uint64(data, ">u8") >> 64 - 8 * LONGEST_NGRAM).view(np.int64)
    keys = np.sort(keys[data != _PAD_BYTE])
    rows, ngrams = [], []
    for bits in range(8 * LONGEST_NGRAM, 0, -8):
        keys = keys.compress(run_start_mask(keys))
        unpadded_keys = keys[keys & 0xFF != _PAD_BYTE]
        rows.append(unpadded_keys >> bits)
        ngrams.append(unpadded_keys & (1 << bits) - 1 | 1 << bits)
        keys = keys >> 8
    return np.concatenate(rows), np.concatenate(ngrams)


def fit_language_model(
    train_df: DataFrame,
    rows_per_language: int = 2_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using up to `rows_per_language` full texts per language.

    Rows with a null language or no letters are ignored. The normal equations are accumulated on
    the executors, so only the landmarks and landmark-sized matrices are collected to the driver.
    """
    train_df = select_id_and_text(train_df, F.col("lang").cast("string"))
    train_df = train_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(
        train_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} values")
    if not counts:
        return LanguageModel((), NgramMatrix(pd.Index([]), np.zeros((0, 0))))

    languages = list(counts)
    sample = _sample_per_language(train_df, counts, rows_per_language)
    passages = _select_landmarks(sample, max(2, n_landmarks // len(languages)))
    rows, ngrams = extract_distinct_ngrams(passages)
    columns, vocabulary = pd.factorize(ngrams)
    presence = np.zeros((len(vocabulary), len(passages)), np.uint8)
    presence[columns, rows] = 1
    landmarks = NgramMatrix(pd.Index(vocabulary), presence)
    norms = np.sqrt(np.bincount(rows))

    gram, moments = _compute_normal_equations(sample, landmarks, norms, languages)
    penalty = ridge * landmarks.product(passages) / norms
    coefficients = (
        np.linalg.lstsq(gram + penalty, moments, rcond=1e-12)[0] / norms[:, None]
    )
    weights = [np.bincount(columns, lang_coefs[rows]) for lang_coefs in coefficients.T]
    return LanguageModel(
        tuple(languages), NgramMatrix(landmarks.ngrams, np.column_stack(weights))
    )


def _sample_per_language(
    train_df: DataFrame, counts: dict[str, int], per_language: int
) -> DataFrame:
    """Take the first rows of each language in hash order, downsampling before the shuffle."""
    fractions = {lang: 2 * per_language / count for lang, count in counts.items()}
    fraction = F.create_map(
        *(F.lit(item) for pair in fractions.items() for item in pair)
    )[F.col("lang")]
    sample_key = hash_to_unit_interval("doc_id", "text")
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    ranked = (
        train_df.where(sample_key < fraction).distinct().withColumn("place", row_number)
    )
    sample = ranked.where(F.col("place") <= per_language).select("lang", "text")
    return materialize(sample.hint("rebalance"), "language-sample")


def _select_landmarks(sample: DataFrame, per_language: int) -> pa.Array:
    """Split the texts into bounded-length passages and sample up to `per_language` per language."""
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(LANDMARK_CHARACTERS))
    passages = F.transform(
        starts, lambda start: F.substring("text", start, LANDMARK_CHARACTERS)
    )
    candidates = sample.select("lang", F.explode(passages).alias("text")).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"))
    )
    selected = candidates.withColumn("place", row_number).where(
        F.col("place") <= per_language
    )
    return pa.array(sorted(row.text for row in selected.collect()), pa.string())


def _compute_normal_equations(
    sample: DataFrame, landmarks: NgramMatrix, norms: np.ndarray, languages: list[str]
) -> list[np.ndarray]:
    """Compute K^T K and K^T Y for the text-landmark kernel matrix K and one-hot labels Y."""
    shape = (len(norms), len(norms) + len(languages))

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for chunk in slice_batches(batches, **_TILE_LIMITS):
            kernel = landmarks.product(chunk["text"]) / norms
            labels = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            sums += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        return sums

    return np.hsplit(
        sum_partition_arrays(sample, compute_partial_sums, shape), [len(norms)]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text."""
    predictions = docs.select(
        "doc_id", model.predict(F.col("text")).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows with an identified language scoring at least `min_score`, preserving all columns.

    Only the text column is sent to Python workers. The keys of rejected rows are materialized and
    then removed with an anti join.
    """
    join_key = F.struct(
        docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text_hash")
    )
    low_confidence = docs.where(
        model.predict(F.col("text"))["score"] < max(min_score, 1e-9)
    )
    rejected_keys = prepare_lookup_table(
        low_confidence.select(join_key.alias("key")).distinct(), "unidentified"
    )
    return docs.join(rejected_keys, join_key == rejected_keys["key"], "left_anti")
