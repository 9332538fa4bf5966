"""Build each document's set of word shingles, ordered by ascending corpus frequency.

Shingles are 64-bit hashes, shuffled to buckets as packed arrays and counted across the corpus.
Most occur only once and cannot contribute to an intersection, so only the rest are shuffled back
to their documents. Each set is then represented by its size and its shared shingles.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fuelmart.llm.arrays import (
    list_array,
    mix64,
    downcast_unsigned,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_arrays,
    group_indices_by_key,
    concat_ranges,
    run_offsets,
    run_start_mask,
    unpack_column,
)
from fuelmart.llm.exchange import (
    bucket_count,
    find_hot_keys,
    hot_key_sample_fraction,
    materialize,
    hash_to_unit_interval,
)
from fuelmart.llm.texts import (
    hash_shingles,
    hash_spans,
    select_id_and_text,
    is_space,
    lower_ascii,
    slice_batches,
    mask_to_spans,
    to_byte_buffer,
)

BUCKET_TEXT_BYTES = 8 << 20
SLICES_PER_SHUFFLE_BATCH = 5

# A shared shingle is encoded as a token: its frequency level in the top bits, then its truncated hash.
_LEVEL_SHIFT = 57
_HOT_LEVEL = 63
_SHUFFLE_BLOCK_SCHEMA = "bucket long, parcel binary"
_SHINGLE_SET_SCHEMA = "doc_id long, size long, set_key binary, group_key binary, n_prefix int, shared array<long>"


def build_ordered_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, max_group: int
) -> DataFrame:
    """Return a materialized DataFrame with one row per `doc_id` and the `size` of its shingle set.

    For prefix filtering, a set's prefix is the leading part that any set with a Jaccard similarity
    of at least `threshold` must overlap. If no other document contains a prefix shingle, the other
    columns are null, zero or empty. Otherwise `shared` lists the tokens not unique to the document,
    the first `n_prefix` of which are in the prefix. Sets with the same size and prefix have the
    same `group_key`, and identical sets have the same `set_key`.

    Hot shingles, which occur in more than `max_group` documents, are not counted and sort last.
    """
    docs = select_id_and_text(docs).filter("doc_id is not null")
    n_buckets = bucket_count(docs, BUCKET_TEXT_BYTES)
    hot = _find_hot_shingles(docs, width, max_group)
    sets_df = (
        docs.mapInArrow(
            partial(_partition_shingles, width=width, hot=hot, n_buckets=n_buckets),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _emit_shared_shingles(bucket, hot, n_buckets),
            _SHUFFLE_BLOCK_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _assemble_shingle_sets(bucket, threshold),
            _SHINGLE_SET_SCHEMA,
        )
    )
    return materialize(sets_df, "shingle-sets")


def extract_distinct_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text as parallel arrays of row indices and hashes.

    A text with fewer than `width` words produces one padded shingle, or none if it has no words.
    """
    data, offsets = to_byte_buffer(texts)
    words = mask_to_spans(~is_space(data), offsets)
    n_words = np.diff(words.offsets)
    n_padding = np.where(n_words > 0, width - n_words, 0).clip(0)
    word_hashes = hash_spans(lower_ascii(data), words.starts, words.lengths)
    word_hashes = np.insert(word_hashes, np.repeat(words.offsets[1:], n_padding), 0)
    n_shingles = (n_words + n_padding - width + 1).clip(0)
    shingles = hash_shingles(word_hashes, width)[
        concat_ranges(lengths_to_offsets(n_words + n_padding)[:-1], n_shingles)
    ]
    shingle_offsets = lengths_to_offsets(n_shingles)
    for begin, end in zip(shingle_offsets, shingle_offsets[1:]):
        shingles[begin:end].sort()
    rows = offsets_to_segment_ids(shingle_offsets)
    distinct_mask = run_start_mask(rows, shingles)
    return rows[distinct_mask], shingles[distinct_mask]


def _find_hot_shingles(docs: DataFrame, width: int, max_group: int) -> np.ndarray:
    """Sample the documents to find shingles frequent enough to skew a bucket."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            _, shingles = extract_distinct_shingles(batch["text"], width)
            yield pa.record_batch({"key": shingles.view(np.int64)})

    sample_fraction = hot_key_sample_fraction(max_group)
    sample_df = docs.filter(
        hash_to_unit_interval("doc_id") < sample_fraction
    ).mapInArrow(extract_keys, "key long")
    return np.array(
        find_hot_keys(sample_df, max_group * sample_fraction), np.int64
    ).view(np.uint64)


def _pack_shuffle_blocks(
    buckets: np.ndarray,
    doc_ids: np.ndarray,
    values: np.ndarray,
    size_doc_ids: np.ndarray,
    sizes: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pack one block per bucket: its values with their doc ids, and its own documents' set sizes."""
    value_groups = dict(group_indices_by_key(buckets))
    size_groups = dict(
        group_indices_by_key(_assign_doc_buckets(size_doc_ids, n_buckets))
    )
    bucket_ids = sorted(value_groups.keys() | size_groups.keys())
    blocks = []
    empty = np.zeros(0, int)
    for bucket_id in bucket_ids:
        value_idx = value_groups.get(bucket_id, empty)
        size_idx = size_groups.get(bucket_id, empty)
        doc_offsets = run_offsets(doc_ids[value_idx])
        rle_doc_ids = (
            doc_ids[value_idx[doc_offsets[:-1]]],
            downcast_unsigned(np.diff(doc_offsets)),
        )
        blocks.append(
            pack_arrays(
                *rle_doc_ids,
                values[value_idx],
                size_doc_ids[size_idx],
                downcast_unsigned(sizes[size_idx]),
            )
        )
    return pa.record_batch(
        {
            "bucket": pa.array(bucket_ids, pa.int64()),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def _unpack_shuffle_blocks(
    bucket: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, run_lengths, values, size_doc_ids, sizes = unpack_column(bucket["parcel"])
    return np.repeat(doc_ids, run_lengths), values, size_doc_ids, sizes


def _assign_doc_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return mix64(doc_ids) % np.uint64(n_buckets)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    if not len(value_set):
        return np.zeros(len(values), bool)
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], width: int, hot: np.ndarray, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash, except hot shingles, which are partitioned by document."""
    for batch_group in batched(slice_batches(batches), SLICES_PER_SHUFFLE_BATCH):
        batch_results = []
        for batch in batch_group:
            ids = batch["doc_id"].to_numpy()
            rows, shingles = extract_distinct_shingles(batch["text"], width)
            batch_results.append(
                (ids[rows], shingles, ids, np.bincount(rows, minlength=len(ids)))
            )
        doc_ids, shingles, size_doc_ids, sizes = map(
            np.concatenate, zip(*batch_results)
        )
        buckets = shingles % np.uint64(n_buckets)
        is_hot = _is_in(shingles, hot)
        buckets[is_hot] = _assign_doc_buckets(doc_ids[is_hot], n_buckets)
        yield _pack_shuffle_blocks(
            buckets, doc_ids, shingles, size_doc_ids, sizes, n_buckets
        )


def _emit_shared_shingles(
    bucket: pa.Table, hot: np.ndarray, n_buckets: int
) -> pa.Table:
    """Count a bucket's shingles and emit repeated or hot ones as tokens, partitioned by document."""
    doc_ids, shingles, size_doc_ids, sizes = _unpack_shuffle_blocks(bucket)
    order = np.argsort(shingles)
    run_lengths = np.diff(run_offsets(shingles[order]))
    counts = np.empty(len(order), np.int32)
    counts[order] = np.repeat(run_lengths, run_lengths)
    is_hot = _is_in(shingles, hot)
    shared_idx = np.flatnonzero(is_hot | (counts > 1))
    levels = np.where(
        is_hot[shared_idx], _HOT_LEVEL, 2 * np.log2(counts[shared_idx])
    ).astype(np.uint64)
    tokens = levels << _LEVEL_SHIFT | shingles[shared_idx] >> 64 - _LEVEL_SHIFT
    token_doc_ids = doc_ids[shared_idx]
    blocks = _pack_shuffle_blocks(
        _assign_doc_buckets(token_doc_ids, n_buckets),
        token_doc_ids,
        tokens,
        size_doc_ids,
        sizes,
        n_buckets,
    )
    return pa.Table.from_batches([blocks])


def _assemble_shingle_sets(bucket: pa.Table, threshold: Fraction) -> pa.Table:
    """Sort each document's tokens and compute its set size, prefix length and keys."""
    token_doc_ids, tokens, size_doc_ids, row_sizes = _unpack_shuffle_blocks(bucket)
    doc_ids, row_doc_idx = np.unique(size_doc_ids, return_inverse=True)
    sizes = np.bincount(row_doc_idx, row_sizes).astype(np.int64)
    set_keys = [None] * len(doc_ids)
    group_keys = [None] * len(doc_ids)
    n_prefix, n_shared = np.zeros((2, len(doc_ids)), np.int32)
    token_arrays = [np.zeros(0, np.uint64)]
    for doc_idx, token_idx in group_indices_by_key(
        np.searchsorted(doc_ids, token_doc_ids)
    ):
        shared_tokens = np.sort(tokens[token_idx])
        shared_tokens = shared_tokens[run_start_mask(shared_tokens)]
        # Correct for shingles counted more than once by rows with the same doc_id.
        sizes[doc_idx] -= len(token_idx) - len(shared_tokens)
        size = int(sizes[doc_idx])
        prefix_length = len(shared_tokens) - math.ceil(threshold * size) + 1
        if prefix_length > 0:
            salt = "" if len(shared_tokens) == size else doc_ids[doc_idx]
            set_keys[doc_idx] = _digest(f"{salt}:", shared_tokens)
            group_keys[doc_idx] = _digest(f"{size}:", shared_tokens[:prefix_length])
            n_prefix[doc_idx], n_shared[doc_idx] = prefix_length, len(shared_tokens)
            token_arrays.append(shared_tokens)
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "set_key": pa.array(set_keys, pa.binary()),
            "group_key": pa.array(group_keys, pa.binary()),
            "n_prefix": n_prefix,
            "shared": list_array(
                np.concatenate(token_arrays).view(np.int64),
                lengths_to_offsets(n_shared),
            ),
        }
    )


def _digest(salt: str, tokens: np.ndarray) -> bytes:
    return hashlib.blake2b(salt.encode() + tokens.tobytes(), digest_size=16).digest()
