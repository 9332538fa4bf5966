"""Restore words obfuscated by leetspeak, spacing or repeated letters.

Uses a noisy channel model: a writer may replace letters with homoglyphs, insert separators between
them or repeat them. Each ambiguous character therefore has several candidates, which form a
lattice, and Viterbi decoding finds the most likely path under a character 4-gram model combined
with the channel model. The 4-gram history resets at each word, and three unambiguous letters
determine its state, so the lattice splits into short, recurring segments that are decoded once
and cached.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fuelmart.llm.arrays import lengths_to_offsets
from fuelmart.llm.exchange import sum_partition_arrays
from fuelmart.llm.texts import (
    from_byte_buffer,
    select_id_and_text,
    is_ascii_letter,
    is_letter,
    slice_batches,
    mask_to_spans,
    to_byte_buffer,
)

# Characters substituted for letters, and characters inserted between letters.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
SEPARATORS = ".-_*~/"

# Channel model: the natural log probability of each obfuscation, relative to plain text.
HOMOGLYPH_COST = -2.5
MASKED_VOWEL_COST = -5.0
SEPARATOR_COST = -1.5
ELONGATION_COST = -1.0
DOUBLING_COST = -6.0

NGRAM_ORDER = 4
MAX_CACHED_SEGMENTS = 300_000

# Model symbols: 0 is a word boundary, 1-26 are a-z, 27 and 28 are the bytes of non-ASCII letters.
_SYMBOL_BITS = 5
_N_SYMBOLS = 1 << _SYMBOL_BITS
_HISTORY_MASK = (1 << _SYMBOL_BITS * (NGRAM_ORDER - 1)) - 1
_BYTE_TO_SYMBOL = (
    bytes(97) + bytes(range(1, 27)) + bytes(5) + bytes([28] * 64) + bytes([27] * 64)
)
_DROPPED = 0xFF
_PADDING = 3

# (output byte, model symbol or None, channel log probability)
LatticeArc = tuple[int, int | None, float]


@dataclass(frozen=True)
class Deobfuscator:
    """A Viterbi decoder backed by a flat array of character n-gram log probabilities."""

    log_probabilities: np.ndarray
    _decoded: dict[bytes, bytes] = field(default_factory=dict, repr=False)

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return the most likely original form of each text, in lower case."""
        data, offsets = _lowercase_and_pad(texts)
        in_segment = _segment_mask(data)
        segments = mask_to_spans(in_segment, offsets)
        dict_encoded = from_byte_buffer(
            data[in_segment], lengths_to_offsets(segments.lengths)
        ).dictionary_encode()
        decoded = pa.array(
            map(self._decode_once, dict_encoded.dictionary.to_pylist()),
            pa.large_binary(),
        )
        data[in_segment] = to_byte_buffer(decoded.take(dict_encoded.indices))[0]
        data[offsets[1:, None] - np.arange(1, _PADDING + 1)] = _DROPPED
        is_dropped = data == _DROPPED
        offsets = offsets - np.searchsorted(np.flatnonzero(is_dropped), offsets)
        return from_byte_buffer(data[~is_dropped], offsets).cast(pa.string())

    def decode(self, segment: bytes) -> bytes:
        """Return the Viterbi path for a segment: one output byte, or `_DROPPED`, per input byte."""
        paths = {0: (0.0, None)}
        for arcs in [*build_lattice(segment), [(_DROPPED, 0, 0.0)]]:
            next_paths = {}
            for history, (score, path) in paths.items():
                for output_byte, symbol, cost in arcs:
                    next_history, next_score = history, score + cost
                    if symbol is not None:
                        ngram = history << _SYMBOL_BITS | symbol
                        next_history = ngram & _HISTORY_MASK if symbol else 0
                        next_score += self.log_probabilities.item(ngram)
                    if (
                        next_history not in next_paths
                        or next_score > next_paths[next_history][0]
                    ):
                        next_paths[next_history] = (next_score, (output_byte, path))
            paths = next_paths
        backtrace, path = bytearray(), paths[0][1]
        while path := path[1]:
            backtrace.append(path[0])
        return bytes(reversed(backtrace))

    def _decode_once(self, segment: bytes) -> bytes:
        if segment not in self._decoded:
            if len(self._decoded) >= MAX_CACHED_SEGMENTS:
                self._decoded.clear()
            self._decoded[segment] = self.decode(segment)
        return self._decoded[segment]


def build_lattice(segment: bytes) -> list[list[LatticeArc]]:
    """Return each byte's arcs, literal first. Segments with no ASCII letter get only literals."""
    has_letter, lattice = segment.islower(), []
    for i, byte in enumerate(segment):
        arcs = [(byte, _BYTE_TO_SYMBOL[byte], 0.0)]
        character = chr(byte)
        if has_letter and byte < 0x80:
            cost = MASKED_VOWEL_COST if character == "*" else HOMOGLYPH_COST
            letters = HOMOGLYPHS.get(character, "").encode()
            arcs += [(letter, _BYTE_TO_SYMBOL[letter], cost) for letter in letters]
            if character in SEPARATORS + " " and 0 < i < len(segment) - 1:
                arcs.append((_DROPPED, None, SEPARATOR_COST))
            elif i and segment[i - 1] == byte:
                is_elongated = bytes([byte] * 3) in segment[max(i - 2, 0) : i + 2]
                arcs.append(
                    (_DROPPED, None, ELONGATION_COST if is_elongated else DOUBLING_COST)
                )
        lattice.append(arcs)
    return lattice


def _lowercase_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased bytes and offsets, padded with newlines so no pattern spans two texts."""
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts), "", "\n" * _PADDING)
    data, offsets = to_byte_buffer(padded)
    return data.copy(), offsets


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.logical_or.reduce([data == byte for byte in characters.encode()])


def _segment_mask(data: np.ndarray) -> np.ndarray:
    """Mark the ambiguous characters and the surrounding letters within their n-gram context.

    A space is ambiguous only inside a run of three or more single characters.
    """
    is_alpha = is_letter(data)
    is_homoglyph = _character_mask(data, "".join(HOMOGLYPHS))
    is_word_char = is_alpha | is_homoglyph
    is_isolated = is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
    is_gap = (data == ord(" ")) & np.roll(is_isolated, 1) & np.roll(is_isolated, -1)
    mask = is_homoglyph | is_gap & (np.roll(is_gap, 2) | np.roll(is_gap, -2))
    mask |= (
        _character_mask(data, SEPARATORS)
        & np.roll(is_word_char, 1)
        & np.roll(is_word_char, -1)
    )
    mask |= is_ascii_letter(data) & (data == np.roll(data, 1))
    for _ in range(NGRAM_ORDER - 1):
        mask |= is_alpha & (np.roll(mask, 1) | np.roll(mask, -1))
    return mask


def fit_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Fit the model by counting the character 4-grams of every full text in a fixed-size table."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(_N_SYMBOLS**NGRAM_ORDER, np.int64)
        for batch in slice_batches(batches):
            data, _ = _lowercase_and_pad(batch["text"])
            symbols = np.frombuffer(data.tobytes().translate(_BYTE_TO_SYMBOL), np.uint8)
            symbols = symbols * is_letter(data)
            ngrams = np.zeros(len(data), np.int32)
            for lag in reversed(range(NGRAM_ORDER)):
                ngrams <<= _SYMBOL_BITS
                ngrams |= np.roll(symbols, lag)
            np.add.at(counts, ngrams, 1)
        return counts

    counts = sum_partition_arrays(
        select_id_and_text(docs).select("text"),
        count_ngrams,
        (_N_SYMBOLS,) * NGRAM_ORDER,
    )
    return Deobfuscator(_smooth_witten_bell(counts))


def _smooth_witten_bell(counts: np.ndarray) -> np.ndarray:
    """Apply Witten-Bell interpolation across all orders, truncating histories at word starts."""
    for axis in range(1, NGRAM_ORDER - 1):
        boundary_index = (slice(None),) * axis + (0,)
        marginal_counts = counts[boundary_index].sum(axis=tuple(range(axis)))
        counts[boundary_index] = 0
        counts[(0,) * (axis + 1)] = marginal_counts
    between_words = (0,) * NGRAM_ORDER
    counts[between_words] = 0
    probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        n_distinct = np.count_nonzero(order_counts, axis=-1, keepdims=True).clip(1)
        probabilities = (order_counts + n_distinct * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    probabilities[between_words] = 1
    return np.log(probabilities).astype(np.float32).ravel()


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return `doc_id` and the restored, lower-cased `text` per row. Null texts become empty."""

    def restore_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.set_column(1, "text", deobfuscator.restore(batch["text"]))

    return select_id_and_text(docs).mapInArrow(
        restore_partition, "doc_id long, text string"
    )
