"""Executor-side text utilities: Arrow batch slicing, byte buffers, word spans and shingle hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.llm.arrays import mix64, lengths_to_offsets, concat_ranges

SLICE_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Spans(NamedTuple):
    """Byte ranges in a buffer. Spans `offsets[i]` to `offsets[i + 1]` belong to text `i`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` as a long and `text` as valid UTF-8, replacing null text with ""."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes` of text, or a single oversized text.

    Python workers are reused across tasks, so unused Arrow pool memory is released first.
    """
    for batch in batches:
        pa.default_memory_pool().release_unused()
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        begin = 0
        while begin < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[begin] + max_bytes, "right")
                - 1
                - begin
            )
            n_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(begin, n_rows)
            begin += n_rows


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the zero-copy inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Convert the bytes A-Z to lowercase."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def is_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of the digits 0-9."""
    return data - np.uint8(ord("0")) < 10


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the letters A-Z and a-z."""
    return (data | 32) - np.uint8(ord("a")) < 26


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to letters in valid UTF-8.

    All non-ASCII characters count as letters except the punctuation and symbols at U+0080-U+00BF
    and U+2000-U+2FFF.
    """
    mask = is_ascii_letter(data) | (data >= 0x80)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in `mask`, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    return Spans(starts, ends - starts, np.searchsorted(starts, offsets))


def sliding_uint64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the 8-byte window at each position as an integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    windows = sliding_uint64(data)
    prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes + lengths.astype(np.uint64) * _ODD_MULTIPLIER)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        chunk_lengths = np.minimum(
            np.repeat(lengths[long_spans], chunk_counts) - chunk_offsets, 8
        )
        chunks = (
            windows[np.repeat(starts[long_spans], chunk_counts) + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_lengths]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks ^ mix64(chunk_offsets)), lengths_to_offsets(chunk_counts)[:-1]
        )
    return hashes


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of `width` consecutive words, indexed by the position of its first word."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + n_shingles]
    return mix64(hashes)
