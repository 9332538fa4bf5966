"""Detect benchmark items in documents using SimHash windows and exact verification.

Texts are lower-cased and split into alphanumeric words. A shingle is a word n-gram, weighted by
its length because long words are more distinctive. For each distinct item size, a document's
windows of that size get a 64-bit SimHash. A multi-index over blocks of those bits finds every
candidate item within a Hamming radius, and candidates are verified by the weighted Jaccard
similarity of their shingles.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from fuelmart.llm.exchange import prepare_lookup_table
from fuelmart.llm.simhash import HammingIndex, compute_window_fingerprints
from fuelmart.llm.texts import (
    hash_shingles,
    hash_spans,
    select_id_and_text,
    is_digit,
    is_letter,
    slice_batches,
    mask_to_spans,
    to_byte_buffer,
)

WINDOWS_PER_LOOKUP = 8_192
# Approximate per-item overhead of the Hamming index, in equivalent bytes of text.
_BYTES_PER_ITEM = 256
_MATCH_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "similarity": pa.float64()}
)


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for treating a window as a copy of a benchmark item.

    A verbatim copy is always within `radius` bits. A window with a similarity of exactly 0.75 is
    11 bits away on average, and within 17 bits about 98% of the time.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 17
    n_blocks: int = 6


class Words(NamedTuple):
    """Hashed words for a batch of texts. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into lower-cased alphanumeric words and hash them."""
        data, offsets = to_byte_buffer(pc.utf8_lower(texts))
        spans = mask_to_spans(is_letter(data) | is_digit(data), offsets)
        return cls(
            hash_spans(data, spans.starts, spans.lengths), spans.lengths, spans.offsets
        )


class Shingles(NamedTuple):
    """Ordered shingles for a batch of texts, with the same layout as `Words`."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, rows: np.ndarray, width: int) -> "Shingles":
        """Build shingles of `width` words for the texts at `rows`."""
        n_words = np.diff(words.offsets)[rows]
        word_indices = concat_ranges(words.offsets[rows], n_words)
        n_shingles = (n_words - width + 1).clip(0)
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_shingles)
        byte_offsets = lengths_to_offsets(words.lengths[word_indices])
        hashes = hash_shingles(words.hashes[word_indices], width)[starts]
        return cls(
            hashes,
            byte_offsets[starts + width] - byte_offsets[starts],
            lengths_to_offsets(n_shingles),
        )

    def bag(self, start: int, size: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag = Counter()
        window = slice(start, start + size)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag


class BenchmarkIndex:
    """Benchmark items with the same shingle width, indexed by size and fingerprint."""

    def __init__(
        self, item_ids: list[int], items: Shingles, width: int, rule: MatchRule
    ):
        self.item_ids = item_ids
        self.items = items
        self.width = width
        self.rule = rule
        sizes = np.diff(items.offsets)
        fingerprints = compute_window_fingerprints(
            items.hashes, items.weights, items.offsets[:-1], sizes
        )
        self.index = HammingIndex(sizes, fingerprints, rule.radius, rule.n_blocks)
        self.sizes = np.unique(sizes)
        self.known = pd.Index(np.unique(items.hashes))

    def matches(self, words: Words) -> dict[tuple[int, int], float]:
        """Return the highest window similarity for each matching (text row, item id) pair."""
        hits = np.flatnonzero(
            self.known.get_indexer(hash_shingles(words.hashes, self.width)) >= 0
        )
        candidate_rows = np.unique(np.searchsorted(words.offsets, hits, "right") - 1)
        shingles = Shingles.of(words, candidate_rows, self.width)
        shingle_rows = candidate_rows[offsets_to_segment_ids(shingles.offsets)]
        best_scores = {}
        for starts, sizes in self._windows(shingles, shingle_rows):
            fingerprints = compute_window_fingerprints(
                shingles.hashes, shingles.weights, starts, sizes
            )
            for window, item in self.index.within_radius(sizes, fingerprints):
                start, size = starts[window], sizes[window]
                pair = (int(shingle_rows[start]), self.item_ids[item])
                if best_scores.get(pair, 0) < 1:
                    window_bag = shingles.bag(start, size)
                    item_bag = self.items.bag(self.items.offsets[item], size)
                    similarity = (window_bag & item_bag).total() / (
                        window_bag | item_bag
                    ).total()
                    best_scores[pair] = max(best_scores.get(pair, 0), similarity)
        return {
            pair: score
            for pair, score in best_scores.items()
            if score >= self.rule.min_similarity
        }

    def _windows(
        self, shingles: Shingles, shingle_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starts and sizes of all item-sized windows that could reach the threshold.

        The fraction of a window's weight found anywhere in the benchmark is an upper bound on its
        similarity, so windows where it is too low are pruned without losing matches.
        """
        in_benchmark = self.known.get_indexer(shingles.hashes) >= 0
        cum_weight = lengths_to_offsets(shingles.weights)
        cum_overlap = lengths_to_offsets(shingles.weights * in_benchmark)
        sizes = self.sizes
        step = max(1, 16 * WINDOWS_PER_LOOKUP // len(sizes))
        for chunk_start in range(0, len(in_benchmark), step):
            starts = np.arange(chunk_start, min(chunk_start + step, len(in_benchmark)))[
                :, None
            ]
            ends = np.minimum(starts + sizes, len(in_benchmark))
            overlap_ratio = (cum_overlap[ends] - cum_overlap[starts]) / (
                cum_weight[ends] - cum_weight[starts]
            )
            fits_in_text = (ends - starts == sizes) & (
                shingle_rows[ends - 1] == shingle_rows[starts]
            )
            start_indices, size_indices = np.nonzero(
                fits_in_text & (overlap_ratio >= self.rule.min_similarity)
            )
            for batch_start in range(0, len(start_indices), WINDOWS_PER_LOOKUP):
                batch = slice(batch_start, batch_start + WINDOWS_PER_LOOKUP)
                yield chunk_start + start_indices[batch], sizes[size_indices[batch]]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return `doc_id`, `item_id` and `similarity` for each benchmark item found in a document.

    `benchmark` has `item_id` and `text` columns. An item shorter than one shingle must occur in
    full. Texts that are null or have no words match nothing, and duplicate documents produce
    duplicate rows. The benchmark is sent to the tasks in blocks of about `block_bytes`, with one
    scan of the documents per block; the documents are never shuffled.
    """
    docs = select_id_and_text(docs)
    items = select_id_and_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    blocks = (items.where(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (
            _search_indexes(docs, _build_benchmark_indexes(block, rule))
            for block in blocks
        ),
    )


def _build_benchmark_indexes(items: pa.Table, rule: MatchRule) -> list[BenchmarkIndex]:
    words = Words.of(items["text"].combine_chunks())
    widths = np.minimum(np.diff(words.offsets), rule.shingle_words)
    indexes = []
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        item_ids = items["doc_id"].take(rows).to_pylist()
        indexes.append(
            BenchmarkIndex(item_ids, Shingles.of(words, rows, width), width, rule)
        )
    return indexes


def _search_indexes(docs: DataFrame, indexes: list[BenchmarkIndex]) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            matches = [
                {
                    "doc_id": batch["doc_id"][row].as_py(),
                    "item_id": item_id,
                    "similarity": score,
                }
                for index in indexes
                for (row, item_id), score in index.matches(words).items()
            ]
            yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)

    return docs.mapInArrow(
        search_partition, "doc_id long, item_id long, similarity double"
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the highest `similarity` per input row.

    Rows with the same id, including a null id, are flagged together. Clean rows score 0.
    """
    match_stats = matches.groupBy(F.col("doc_id").alias("matched_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("similarity").alias("similarity"),
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("matched_id"))
    joined = docs.select("doc_id").join(
        prepare_lookup_table(match_stats, "contaminated"), join_condition, "left"
    )
    is_contaminated = F.col("n_items").isNotNull().alias("contaminated")
    metric_cols = ["n_items", "similarity"]
    return joined.select("doc_id", is_contaminated, *metric_cols).fillna(0, metric_cols)


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows whose `doc_id` appears in `matches`, keeping all columns."""
    matched_ids = prepare_lookup_table(
        matches.select("doc_id").distinct(), "contaminated"
    )
    return docs.join(
        matched_ids, docs["doc_id"].eqNullSafe(matched_ids["doc_id"]), "left_anti"
    )
