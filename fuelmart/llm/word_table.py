"""Distinct-word table: each word in a corpus is encoded once and joined back by position.

Documents are grouped into blocks of bounded size. Each block is dictionary-encoded, storing its
documents as indices (slots) into its own vocabulary. Only that vocabulary is shuffled to hash
buckets, where the corpus's distinct words are counted and encoded, and the results are joined
back. A word therefore costs one entry per block regardless of its frequency, which avoids hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from fuelmart.llm.arrays import (
    decode_varint_planes,
    downcast_unsigned,
    lengths_to_offsets,
    pack_arrays,
    group_indices_by_key,
    unpack_arrays,
    unpack_column,
    encode_varint_planes,
)
from fuelmart.llm.exchange import bucket_count, materialize
from fuelmart.llm.texts import (
    SLICE_BYTES,
    from_byte_buffer,
    hash_spans,
    select_id_and_text,
    slice_batches,
    to_byte_buffer,
)

BLOCK_BYTES = 36 << 20

# Maps (text bytes, text offsets) to (words, word offsets per text).
Splitter = Callable[[np.ndarray, np.ndarray], tuple[pa.Array, np.ndarray]]
# Maps words to (concatenated token ids, id offsets per word).
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_BLOCK_DDL = "block long, part long, doc_ids array<long>, slots binary, bucket long, words binary"
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "part": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "slots": pa.binary(),
        "bucket": pa.int64(),
        "words": pa.binary(),
    }
)
_VOCABULARY_PART = -1
# Per-document overhead added to the block size, so that empty documents cannot grow it unboundedly.
_BYTES_PER_DOCUMENT = 16


class EncodedTexts(NamedTuple):
    """Consecutive documents from a block, with their token ids and corpus-wide word counts."""

    doc_ids: pa.Array
    counted: np.ndarray
    word_counts: np.ndarray
    word_offsets: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray

    def ended_with(self, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids with `eos_id` appended to each document, and the new document lengths."""
        return (
            np.insert(self.ids, self.id_offsets[1:], eos_id),
            np.diff(self.id_offsets) + 1,
        )


@dataclass(frozen=True)
class WordTable:
    """A corpus split into words and materialized in shared storage."""

    rows: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        split: Splitter,
        count_filter: Column | None = None,
        in_id_order: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> "WordTable":
        """Split `docs` into words. Only documents matching `count_filter` add to word counts.

        With `in_id_order`, both the blocks and the documents within them are ordered by `doc_id`.
        """
        count_filter = (
            F.lit(False)
            if count_filter is None
            else F.coalesce(count_filter, F.lit(False))
        )
        docs = select_id_and_text(docs, count_filter.alias("counted"))
        n_buckets = bucket_count(docs, block_bytes)
        if in_id_order:
            docs = docs.repartitionByRange(n_buckets, "doc_id")
            docs = docs.sortWithinPartitions("doc_id", "text")
        to_blocks = partial(
            _build_blocks, split=split, n_buckets=n_buckets, block_bytes=block_bytes
        )
        return cls(materialize(docs.mapInArrow(to_blocks, _BLOCK_DDL), "word-blocks"))

    def count_distinct(self) -> int:
        """Return the number of distinct words in the documents that matched the count filter."""

        def count_bucket_words(bucket: pa.Table) -> pa.Table:
            return pa.table(
                {"n": [np.count_nonzero(_aggregate_bucket_words(bucket)[1])]}
            )

        bucket_counts = self._buckets().applyInArrow(count_bucket_words, "n long")
        return bucket_counts.agg(F.sum("n")).first()[0] or 0

    def map_encoded(
        self,
        encode: Encoder,
        block_fn: Callable[[int, Iterator[EncodedTexts]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Encode each distinct word, join the ids to the blocks and apply `block_fn` to each block.

        The join is implemented as a union and groupBy, because a cogroup cannot stream its result.
        """

        def join_block(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            rows = [row for batch in batches for row in batch.to_pylist()]
            yield from block_fn(key[0].as_py(), _assemble_encoded_texts(rows))

        encodings = self._buckets().applyInArrow(
            lambda bucket: _encode_bucket(bucket, encode),
            "block long, bucket long, answers binary",
        )
        documents = self.rows.filter("part is not null").select(
            "block", "part", "doc_ids", "slots"
        )
        combined = documents.unionByName(encodings, allowMissingColumns=True)
        return combined.groupBy("block").applyInArrow(join_block, schema)

    def _buckets(self) -> GroupedData:
        words = self.rows.filter("bucket is not null").select(
            "block", "bucket", "words"
        )
        return words.groupBy("bucket")


class _DocumentSlice(NamedTuple):
    """A slice of documents, dictionary-encoded against its own distinct words."""

    doc_ids: list[int | None]
    counted: np.ndarray
    n_words: np.ndarray
    words: pa.Array
    positions: np.ndarray


def _build_blocks(
    batches: Iterator[pa.RecordBatch], split: Splitter, n_buckets: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block_id = TaskContext.get().partitionId() << 24
    doc_slices = []
    n_bytes = 0
    for batch in slice_batches(batches, min(SLICE_BYTES, block_bytes)):
        data, offsets = to_byte_buffer(batch["text"])
        is_counted = batch["counted"].to_numpy(zero_copy_only=False)
        words, word_offsets = split(data, offsets)
        distinct_words, (positions,) = _dictionary_encode([words])
        doc_ids = batch["doc_id"].to_pylist()
        n_words = np.diff(word_offsets)
        doc_slices.append(
            _DocumentSlice(
                doc_ids,
                is_counted,
                n_words,
                distinct_words,
                downcast_unsigned(positions),
            )
        )
        n_bytes += len(data) + _BYTES_PER_DOCUMENT * len(batch)
        if n_bytes >= block_bytes:
            yield _serialize_block(block_id, doc_slices, n_buckets)
            block_id = block_id + 1
            doc_slices = []
            n_bytes = 0
    if doc_slices:
        yield _serialize_block(block_id, doc_slices, n_buckets)


def _serialize_block(
    block_id: int, doc_slices: list[_DocumentSlice], n_buckets: int
) -> pa.RecordBatch:
    """Serialize a block as one row per document slice, one per bucket and one slot-to-bucket map.

    Frequent words are assigned the lowest slots, so that the slots compress well.
    """
    vocabulary, indices = _dictionary_encode(
        [doc_slice.words for doc_slice in doc_slices]
    )
    frequency, counts = np.zeros((2, len(vocabulary)), np.int64)
    for doc_slice, index in zip(doc_slices, indices):
        counted_positions = doc_slice.positions[
            np.repeat(doc_slice.counted, doc_slice.n_words)
        ]
        frequency[index] += np.bincount(doc_slice.positions)
        counts[index] += np.bincount(counted_positions, minlength=len(index))
    frequency_order = np.argsort(-frequency, kind="stable")
    word_to_slot = downcast_unsigned(np.argsort(frequency_order))
    vocabulary = vocabulary.take(frequency_order)
    counts = counts[frequency_order]
    buckets = _assign_buckets(vocabulary, n_buckets)

    rows = [{"part": _VOCABULARY_PART, "slots": pack_arrays(buckets)}]
    for part, (doc_slice, index) in enumerate(zip(doc_slices, indices)):
        planes = encode_varint_planes(word_to_slot[index][doc_slice.positions])
        slots = pack_arrays(
            doc_slice.counted, downcast_unsigned(doc_slice.n_words), *planes
        )
        rows.append({"part": part, "doc_ids": doc_slice.doc_ids, "slots": slots})
    for bucket, slots in group_indices_by_key(buckets):
        data, offsets = to_byte_buffer(vocabulary.take(slots))
        words = pack_arrays(
            data, downcast_unsigned(np.diff(offsets)), downcast_unsigned(counts[slots])
        )
        rows.append({"bucket": bucket, "words": words})
    return pa.RecordBatch.from_pylist(
        [row | {"block": block_id} for row in rows], _BLOCK_SCHEMA
    )


def _assign_buckets(words: pa.Array, n_buckets: int) -> np.ndarray:
    data, offsets = to_byte_buffer(words)
    return downcast_unsigned(
        hash_spans(data, offsets[:-1], np.diff(offsets)) % np.uint64(n_buckets)
    )


def _dictionary_encode(word_lists: list[pa.Array]) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of distinct words, and each list as indices into it."""
    non_empty = [words for words in word_lists if len(words)]
    chunks = pa.chunked_array(non_empty, pa.large_binary()).dictionary_encode().chunks
    dictionary = chunks[-1].dictionary if chunks else pa.array([], pa.large_binary())
    indices = (chunk.indices.to_numpy() for chunk in chunks)
    return dictionary, [
        next(indices) if len(words) else np.zeros(0, int) for words in word_lists
    ]


def _aggregate_bucket_words(
    bucket: pa.Table,
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return a bucket's distinct words, their corpus counts, and each block's indices into them."""
    block_entries = [unpack_arrays(packed.as_py()) for packed in bucket["words"]]
    word_lists = [
        from_byte_buffer(data, lengths_to_offsets(lengths))
        for data, lengths, _ in block_entries
    ]
    words, indices = _dictionary_encode(word_lists)
    block_counts = np.concatenate([counts for _, _, counts in block_entries])
    return (
        words,
        np.bincount(np.concatenate(indices), block_counts).astype(np.int64),
        indices,
    )


def _encode_bucket(bucket: pa.Table, encode: Encoder) -> pa.Table:
    """Encode a bucket's distinct words and return each block's ids and counts in its word order."""
    words, counts, indices = _aggregate_bucket_words(bucket)
    ids_by_word = id_bytes(*encode(words))
    encodings = []
    for index in indices:
        ids, offsets = _take_ids(ids_by_word, index)
        encodings.append(
            pack_arrays(
                downcast_unsigned(ids),
                downcast_unsigned(np.diff(offsets)),
                downcast_unsigned(counts[index]),
            )
        )
    return bucket.select(["block", "bucket"]).append_column(
        "answers", pa.array(encodings)
    )


def _assemble_encoded_texts(rows: list[dict]) -> Iterator[EncodedTexts]:
    """Map the word encodings from all buckets back to the word positions in a block's documents."""
    bucket_rows, (vocabulary_row, *parts) = (
        sorted((row for row in rows if row[column] is not None), key=itemgetter(column))
        for column in ("bucket", "part")
    )
    slot_to_encoding = np.argsort(
        np.argsort(unpack_arrays(vocabulary_row["slots"])[0], kind="stable")
    )
    packed = pa.array([row["answers"] for row in bucket_rows], pa.binary())
    ids, lengths, counts = (
        unpack_column(packed) if bucket_rows else np.zeros((3, 0), int)
    )
    ids_by_slot = id_bytes(ids, lengths_to_offsets(lengths)).take(slot_to_encoding)
    counts = counts[slot_to_encoding]
    for part in parts:
        is_counted, n_words, *planes = unpack_arrays(part["slots"])
        slots = decode_varint_planes(planes)
        word_offsets = lengths_to_offsets(n_words)
        ids, offsets = _take_ids(ids_by_slot, slots)
        doc_ids = pa.array(part["doc_ids"], pa.int64())
        yield EncodedTexts(
            doc_ids, is_counted, counts[slots], word_offsets, ids, offsets[word_offsets]
        )


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack id lists as little-endian 32-bit byte strings, which transfer much faster than lists."""
    return from_byte_buffer(ids.astype("<u4").view(np.uint8), offsets * 4)


def _take_ids(
    id_lists: pa.Array, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(id_lists.take(positions))
    return data.view("<i4"), offsets >> 2
