"""A wavelet matrix: an id sequence stored as bit planes that support access, rank and select.

See "The wavelet matrix", Information Systems 47 (2015). Plane 0 holds the most significant bit of
every id. Each later plane holds the next bit, with the ids stably partitioned so that those whose
previous bit was 0 come first. Equal ids therefore end up adjacent, and the planes compress well.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fuelmart.llm.arrays import downcast_unsigned, lengths_to_offsets

_BITS_PER_STEP = 1 << 16


class BitPlane:
    """A bit vector packed into 64-bit words, with a cumulative popcount before each word."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed = packed
        self.length = length
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = downcast_unsigned(
            lengths_to_offsets(np.bitwise_count(self._words))
        )
        self.zeros = length - int(self._ones_before[-1])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        rank_in_word = np.bitwise_count(self._words[word_indices] & low_mask)
        return self._ones_before[word_indices].astype(np.int64) + rank_in_word

    def select(self, bit: int, ordinals: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ordinals`."""
        cumulative_counts = self._ones_before.astype(np.int64)
        if not bit:
            cumulative_counts = (
                64 * np.arange(len(cumulative_counts)) - cumulative_counts
            )
        word_indices = np.searchsorted(cumulative_counts, ordinals, "right") - 1
        words = self._words[word_indices] if bit else ~self._words[word_indices]
        positions = 64 * word_indices
        remaining = ordinals - cumulative_counts[word_indices]
        for width in (32, 16, 8, 4, 2, 1):
            low_half_count = np.bitwise_count(words & np.uint64((1 << width) - 1))
            in_high_half = remaining >= low_half_count
            words = np.where(in_high_half, words >> width, words)
            positions += in_high_half * width
            remaining -= in_high_half * low_half_count
        return positions

    def follow(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bits to the corresponding positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)

    def steps(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start position, boolean bits) in chunks that fit in the CPU cache."""
        for begin in range(0, self.length, _BITS_PER_STEP):
            count = min(_BITS_PER_STEP, self.length - begin)
            packed = self.packed[begin // 8 : (begin + _BITS_PER_STEP) // 8]
            yield begin, np.unpackbits(packed, count=count, bitorder="little").view(
                bool
            )


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of non-negative ids, with one plane per bit of the largest id."""

    planes: tuple[BitPlane, ...]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a non-empty sequence."""
        ids, planes = downcast_unsigned(ids), []
        for shift in reversed(range(max(1, int(ids.max()).bit_length()))):
            packed, zeros, ones = [], [], []
            for begin in range(0, len(ids), _BITS_PER_STEP):
                chunk = ids[begin : begin + _BITS_PER_STEP]
                bits = chunk & (1 << shift) != 0
                packed.append(np.packbits(bits, bitorder="little"))
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            planes.append(BitPlane(np.concatenate(packed), len(ids)))
            ids = np.concatenate(zeros + ones)
        return cls(tuple(planes))

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            ids = ids << 1 | bits
            positions = plane.follow(bits, positions)
        return ids

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """Count the occurrences of `token` in `[begin, end)`."""
        lower, upper = self._descend(token, begin, len(self) if end is None else end)
        return int(upper - lower)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of `token` in ascending order."""
        positions = np.arange(*self._descend(token, 0, len(self)))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def to_array(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, from last to first."""
        ids = np.zeros(len(self), np.min_scalar_type((1 << len(self.planes)) - 1))
        buffer = np.empty_like(ids)
        for shift, plane in enumerate(reversed(self.planes)):
            ids[plane.zeros :] |= 1 << shift
            cursors = [0, plane.zeros]
            for begin, bits in plane.steps():
                for bit, indices in enumerate(
                    (np.flatnonzero(~bits), np.flatnonzero(bits))
                ):
                    buffer[begin:][indices] = ids[
                        cursors[bit] : cursors[bit] + len(indices)
                    ]
                    cursors[bit] += len(indices)
            ids, buffer = buffer, ids
        return ids

    def _descend(self, token: int, begin: int, end: int) -> np.ndarray:
        """Map the occurrences of `token` in `[begin, end)` to their range after the last plane."""
        bounds = np.array([begin, end if 0 <= token < 1 << len(self.planes) else begin])
        for level, plane in enumerate(self.planes, 1):
            bounds = plane.follow(token >> (len(self.planes) - level) & 1, bounds)
        return bounds
