"""SimHash fingerprints of shingle windows, and an index for exact Hamming radius search."""

import numpy as np

from fuelmart.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

BITS = 64
SHINGLES_PER_STEP = 1 << 15


def compute_window_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each window of weighted shingles; `starts` must be sorted ascending.

    A bit is set if the shingles with that bit set have more total weight than those without.
    Each window's votes are a difference of prefix sums, so overlapping windows share the work.
    """
    fingerprints = np.empty(len(starts), np.uint64)
    chunk_offsets = run_offsets(starts // SHINGLES_PER_STEP)
    for chunk in map(slice, chunk_offsets, chunk_offsets[1:]):
        base_offset = starts[chunk][0]
        begins = starts[chunk] - base_offset
        ends = begins + sizes[chunk]
        coverage = np.cumsum(
            np.bincount(begins, minlength=ends.max() + 1) - np.bincount(ends)
        )
        covered_idx = base_offset + np.flatnonzero(coverage)
        vote_offsets = lengths_to_offsets(coverage > 0)
        bits = np.unpackbits(
            hashes[covered_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, BITS)
        votes = np.zeros((len(covered_idx) + 1, BITS), np.int32)
        votes[1:] = (2 * bits.view(np.int8) - 1) * weights[covered_idx, None].astype(
            np.int32
        )
        np.cumsum(votes, axis=0, out=votes)
        fingerprint_bits = votes[vote_offsets[ends]] - votes[vote_offsets[begins]] > 0
        fingerprints[chunk] = np.packbits(fingerprint_bits, bitorder="little").view(
            np.uint64
        )
    return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) of fingerprints, partitioned by class.

    Two fingerprints within Hamming distance `radius` differ by at most `radius // n_blocks` bits
    in at least one block. Each fingerprint is indexed under every block value within that distance
    of its own, so one exact lookup per block finds all matches.
    """

    def __init__(
        self, classes: np.ndarray, fingerprints: np.ndarray, radius: int, n_blocks: int
    ):
        if not 4 <= n_blocks <= BITS:
            raise ValueError(f"n_blocks must be from 4 to {BITS}")
        self.fingerprints = fingerprints
        self.radius = radius
        self.edges = [BITS * block // n_blocks for block in range(n_blocks + 1)]
        keys, members = [], []
        for block, block_keys in enumerate(self._keys(classes, fingerprints)):
            block_values = np.arange(1 << self.edges[block + 1] - self.edges[block])
            flip_masks = block_values[
                np.bitwise_count(block_values) <= radius // n_blocks
            ]
            keys.append((block_keys[:, None] ^ flip_masks).ravel())
            members.append(
                np.repeat(np.arange(len(fingerprints), dtype=np.int32), len(flip_masks))
            )
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.offsets = run_offsets(keys[order])
        self.keys = keys[order[self.offsets[:-1]]]
        self.members = np.concatenate(members)[order]

    def within_radius(
        self, classes: np.ndarray, queries: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return same-class (query, fingerprint) index pairs within the radius, nearest first."""
        pairs = []
        for keys in self._keys(classes, queries):
            key_idx = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            counts = (self.offsets[key_idx + 1] - self.offsets[key_idx]) * (
                self.keys[key_idx] == keys
            )
            query_idx = np.repeat(np.arange(len(queries)), counts)
            candidate_idx = self.members[concat_ranges(self.offsets[key_idx], counts)]
            distances = np.bitwise_count(
                queries[query_idx] ^ self.fingerprints[candidate_idx]
            )
            is_match = distances <= self.radius
            pairs += zip(
                distances[is_match].tolist(),
                query_idx[is_match].tolist(),
                candidate_idx[is_match].tolist(),
            )
        return [(query, member) for _, query, member in sorted(set(pairs))]

    def _keys(self, classes: np.ndarray, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Return each block's lookup keys, which pack the class, block index and block bits."""
        keys = []
        for block, (low, high) in enumerate(zip(self.edges, self.edges[1:])):
            bits = (fingerprints >> low) & ((1 << (high - low)) - 1)
            keys.append(classes << 24 | block << 16 | bits.view(np.int64))
        return keys
