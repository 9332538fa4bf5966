"""Exact substring deduplication of long passages, using a distributed sparse suffix array.

Each window of `min_length` bytes selects a content-defined anchor (a minimizer): the position,
among its first few hundred, whose eight bytes have the lowest hash. Identical windows select the
same anchor, so sorting only the suffixes that start at anchors still finds every repeat. Adjacent
windows usually share an anchor, so there are about 170 times fewer suffixes than bytes.

Each task sorts its suffixes into front-coded runs, which are shuffled to buckets by prefix hash.
Each bucket merges its runs with a loser tree and derives the repeated windows from the longest
common prefix (LCP) lengths.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fuelmart.llm.arrays import pack_arrays, run_start_mask, unpack_arrays
from fuelmart.llm.exchange import (
    bucket_count,
    find_hot_keys,
    hot_key_sample_fraction,
    materialize,
    hash_to_unit_interval,
)
from fuelmart.llm.suffix_runs import (
    Entry,
    flatten,
    front_encode,
    front_decode,
    merge_runs,
    compute_lcp_array,
    unflatten,
)
from fuelmart.llm.texts import sliding_uint64, slice_batches, to_byte_buffer

BUCKET_TEXT_BYTES = 8 << 20
SUFFIXES_PER_SORT = 60_000
SUFFIXES_PER_COMPARISON = 20_000
WINDOWS_PER_STEP = 1 << 15

# Join key: rows that match on both columns have the same result, even with null or duplicate ids.
_DOC_KEY = ("owner_id", "text_hash")
_SPAN_COLUMNS = (*_DOC_KEY, "start", "end")
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_bytes binary"


@dataclass(frozen=True)
class AnchorSelector:
    """Selects the anchor (minimizer) of each window of `length` bytes."""

    length: int

    @property
    def key_bytes(self) -> int:
        """The minimum number of bytes from an anchor to the end of its window."""
        return max(8, self.length // 6)

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.length - self.key_bytes + 1

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return (row, position, first window start, last window start) for each anchor."""
        n_windows = len(data) - self.length + 1
        if n_windows <= 0:
            return iter(())
        change_points, minimizers = self._choices(sliding_uint64(data), n_windows)
        start_limits = offsets[1:] - self.length + 1
        boundaries = np.unique(
            np.concatenate([change_points, offsets, start_limits]).clip(0, n_windows)
        )
        first_starts = boundaries[:-1]
        last_starts = boundaries[1:] - 1
        rows = np.searchsorted(offsets, first_starts, "right") - 1
        anchors = minimizers[np.searchsorted(change_points, first_starts, "right") - 1]
        in_bounds = first_starts < start_limits[rows]
        return zip(
            *(
                column[in_bounds].tolist()
                for column in (rows, anchors, first_starts, last_starts)
            )
        )

    def _choices(
        self, byte_ngrams: np.ndarray, n_windows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts at which the anchor changes, and the new anchor positions."""
        change_points, minimizers = [], []
        for begin in range(0, n_windows, WINDOWS_PER_STEP):
            end = min(begin + WINDOWS_PER_STEP, n_windows) + self.reach - 1
            rolling_min = (
                byte_ngrams[begin:end] * np.uint64(0x9E3779B97F4A7C15) >> 32 << 32
            )
            rolling_min |= np.arange(begin, end, dtype=np.uint64)
            width = 1
            while width < self.reach:
                step = min(width, self.reach - width)
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                width += step
            run_starts = np.flatnonzero(run_start_mask(rolling_min))
            change_points.append(run_starts + begin)
            minimizers.append((rolling_min[run_starts] & 0xFFFFFFFF).astype(np.int64))
        change_points = np.concatenate(change_points)
        minimizers = np.concatenate(minimizers)
        is_new = run_start_mask(minimizers)
        return change_points[is_new], minimizers[is_new]


def remove_repeated_passages(
    docs: DataFrame, min_length: int = 400, max_group: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Texts are compared as UTF-8 bytes, with null treated as empty. Occurrences may be in the same
    document and may overlap, but never cross document boundaries. All occurrences are removed, so
    a duplicated row of at least `min_length` bytes loses all its text. Returns one row per input
    row, including those with a null id: `doc_id`, `n_bytes`, `removed` (the maximal byte ranges,
    end exclusive) and `kept_bytes`.

    To handle skew, when more than `max_group` distinct suffixes share a prefix, each of their
    windows is sorted as a separate suffix. This spreads the group across all buckets without
    changing the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    anchoring = AnchorSelector(min_length)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_id = F.col("doc_id").cast("long")
    docs = docs.select(
        F.coalesce(doc_id, F.lit(0)).alias("owner_id"),
        F.xxhash64(text).alias("text_hash"),
        doc_id.alias("doc_id"),
        text.alias("text"),
    )
    build_runs = partial(
        _build_sorted_runs,
        anchoring=anchoring,
        hot=_find_hot_prefixes(docs, anchoring, max_group),
        n_buckets=bucket_count(docs, BUCKET_TEXT_BYTES),
    )
    # Sort for a deterministic row order, so a retried task writes exactly the same runs.
    spans_df = (
        docs.sortWithinPartitions(*_DOC_KEY)
        .mapInArrow(build_runs, "bucket long, run binary, settled binary")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_repeated_spans(bucket, anchoring),
            ", ".join(f"{name} long" for name in _SPAN_COLUMNS),
        )
        .groupBy(*_DOC_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )
    spans_df = materialize(spans_df, "repeated-spans").hint("shuffle_hash")
    return docs.join(spans_df, list(_DOC_KEY), "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _find_hot_prefixes(
    docs: DataFrame, anchoring: AnchorSelector, max_group: int
) -> frozenset[int]:
    """Sample the texts to find the hashes of prefixes shared by too many distinct suffixes."""

    def extract_key_variants(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            _iter_anchor_suffixes(batches, anchoring, frozenset()), SUFFIXES_PER_SORT
        ):
            pairs = {
                (key, _hash_key(left_context + suffix))
                for key, suffix, left_context, _ in chunk
            }
            yield pa.record_batch(list(np.array(list(pairs)).T), ["key", "variant"])

    sample_fraction = hot_key_sample_fraction(max_group)
    sample_df = docs.filter(hash_to_unit_interval("text_hash") < sample_fraction)
    variants_df = sample_df.mapInArrow(
        extract_key_variants, "key long, variant long"
    ).distinct()
    return frozenset(find_hot_keys(variants_df, max_group * sample_fraction))


def _hash_key(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1


def _iter_anchor_suffixes(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorSelector, hot: frozenset[int]
) -> Iterator[tuple[int, bytes, bytes, tuple[int, int, int]]]:
    """Yield (key, suffix, left context, location) per anchor, or per window if the key is hot.

    The suffix and left context are the bytes that the anchor's windows cover after and before it.
    """
    length = anchoring.length
    key_bytes = anchoring.key_bytes
    for batch in slice_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        buffer = data.tobytes()
        doc_metadata = list(
            zip(*(batch[name].to_pylist() for name in _DOC_KEY), offsets.tolist())
        )
        for row, anchor, first_start, last_start in anchoring.anchors(data, offsets):
            owner_id, text_hash, doc_offset = doc_metadata[row]
            key = _hash_key(buffer[anchor : anchor + key_bytes])
            if key in hot:
                for start in range(first_start, last_start + 1):
                    window = buffer[start : start + length]
                    yield _hash_key(window), window, b"", (
                        owner_id,
                        text_hash,
                        start - doc_offset,
                    )
            else:
                location = (owner_id, text_hash, anchor - doc_offset)
                yield key, buffer[anchor : last_start + length], buffer[
                    first_start:anchor
                ], location


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    anchoring: AnchorSelector,
    hot: frozenset[int],
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Sort suffixes in bounded chunks, producing one front-coded run per chunk and bucket.

    Suffixes with identical bytes and left context are known repeats. Their spans go directly to
    the `settled` column and only one copy is shuffled, so many duplicates do not skew a bucket.
    """
    for chunk in batched(
        _iter_anchor_suffixes(batches, anchoring, hot), SUFFIXES_PER_SORT
    ):
        locations_by_suffix = defaultdict(list)
        for key, suffix, left_context, location in chunk:
            locations_by_suffix[key % n_buckets, suffix, left_context].append(location)
        runs, duplicate_spans = defaultdict(list), defaultdict(list)
        for (bucket, suffix, left_context), locations in locations_by_suffix.items():
            runs[bucket].append((suffix, left_context, locations[0]))
            for owner_id, text_hash, anchor in (
                set(locations) if len(locations) > 1 else ()
            ):
                span = (
                    owner_id,
                    text_hash,
                    anchor - len(left_context),
                    anchor + len(suffix),
                )
                duplicate_spans[hash((owner_id, text_hash)) % n_buckets].append(span)
        for buckets in batched(runs.keys() | duplicate_spans.keys(), 64):
            packed_runs = [_pack_run(runs[bucket]) for bucket in buckets]
            packed_spans = [
                pack_arrays(np.array(duplicate_spans[bucket], np.int64).ravel())
                for bucket in buckets
            ]
            yield pa.record_batch(
                {"bucket": buckets, "run": packed_runs, "settled": packed_spans}
            )


def _pack_run(entries: list[tuple[bytes, bytes, tuple]]) -> bytes:
    entries.sort()
    suffixes, left_contexts, locations = (
        [entry[field] for entry in entries] for field in range(3)
    )
    locations = np.array(locations, np.int64).reshape(-1, 3)
    return pack_arrays(*front_encode(suffixes), *flatten(left_contexts), *locations.T)


def _unpack_run(packed: bytes) -> Iterator[Entry]:
    lcps, lengths, tails, context_lengths, left_contexts, *location_columns = (
        unpack_arrays(packed)
    )
    payloads = zip(
        unflatten(context_lengths, left_contexts),
        *(column.tolist() for column in location_columns),
    )
    return front_decode(lcps, lengths, tails, payloads)


def _find_repeated_spans(bucket: pa.Table, anchoring: AnchorSelector) -> pa.Table:
    """Merge a bucket's runs and return the byte ranges covered by repeated windows."""
    spans = [
        unpack_arrays(packed.as_py())[0].reshape(-1, 4) for packed in bucket["settled"]
    ]
    merged = merge_runs([_unpack_run(packed.as_py()) for packed in bucket["run"]])
    spans += [
        _compare_windows(candidates, anchoring)
        for candidates in _group_by_shared_prefix(merged, anchoring)
    ]
    return pa.table(list(np.concatenate(spans).T), names=_SPAN_COLUMNS)


def _group_by_shared_prefix(
    merged: Iterator[Entry], anchoring: AnchorSelector
) -> Iterator[list[Entry]]:
    """Yield chunks of suffixes that share a key prefix with a neighbour, never splitting a group."""
    key_bytes = anchoring.key_bytes
    candidates = []
    group_head = None
    for entry in merged:
        if entry[0] < key_bytes:
            group_head = entry
            if len(candidates) >= SUFFIXES_PER_COMPARISON:
                yield candidates
                candidates = []
        else:
            candidates += [group_head, entry] if group_head else [entry]
            group_head = None
    if candidates:
        yield candidates


def _compare_windows(entries: list[Entry], anchoring: AnchorSelector) -> np.ndarray:
    """Return the byte range covered by repeated windows for each sorted suffix that has any.

    Two windows that start `n_before` bytes before their anchors are equal if their suffixes share
    the first `length - n_before` bytes and their left contexts share the last `n_before`. Each
    condition partitions a sorted order into equivalence classes, so a window is repeated if
    another has the same pair of classes.
    """
    suffix_lcps = np.array([lcp for lcp, _, _ in entries])
    locations = np.array([payload[1:] for _, _, payload in entries], np.int64)
    reversed_contexts = [payload[0][::-1] for _, _, payload in entries]
    context_order = sorted(range(len(entries)), key=reversed_contexts.__getitem__)
    context_lcps = np.array(
        compute_lcp_array([reversed_contexts[i] for i in context_order])
    )
    context_rank = np.argsort(context_order)
    max_suffix_lcps = np.maximum(suffix_lcps, np.append(suffix_lcps[1:], 0))
    max_context_lcps = np.maximum(context_lcps, np.append(context_lcps[1:], 0))[
        context_rank
    ]

    min_before = np.full(len(entries), anchoring.reach)
    max_before = np.full(len(entries), -1)
    for n_before in range(anchoring.reach):
        n_after = anchoring.length - n_before
        candidates = np.flatnonzero(
            (max_suffix_lcps >= n_after) & (max_context_lcps >= n_before)
        )
        class_ids = np.cumsum(suffix_lcps < n_after)[candidates] << 32
        class_ids |= np.cumsum(context_lcps < n_before)[context_rank[candidates]]
        class_order = np.argsort(class_ids, kind="stable")
        is_class_start = run_start_mask(class_ids[class_order])
        repeated = candidates[
            class_order[~(is_class_start & np.roll(is_class_start, -1))]
        ]
        min_before[repeated] = np.minimum(min_before[repeated], n_before)
        max_before[repeated] = n_before
    anchors = locations[:, 2]
    bounds = (anchors - max_before, anchors - min_before + anchoring.length)
    return np.column_stack([locations[:, :2], *bounds])[max_before >= 0]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's sorted spans where they overlap or touch, and remove them from its text."""
    for batch in slice_batches(batches):
        text_lengths = []
        removed_spans = []
        kept_texts = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            merged_spans = []
            for span in spans or ():
                if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                    merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
                else:
                    merged_spans.append(span)
            boundaries = [
                0,
                *(offset for span in merged_spans for offset in span.values()),
                len(text),
            ]
            kept_texts.append(
                b"".join(text[begin:end] for begin, end in batched(boundaries, 2))
            )
            text_lengths.append(len(text))
            removed_spans.append(merged_spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text_lengths,
                "removed": pa.array(removed_spans, batch["spans"].type),
                "kept_bytes": kept_texts,
            }
        )
