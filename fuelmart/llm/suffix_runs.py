"""Sorted runs of byte strings: front coding for the shuffle, and k-way merging with a loser tree.

Both use longest common prefix (LCP) lengths and follow Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np

from fuelmart.llm.arrays import lengths_to_offsets

# (LCP length with the previous string, string, payload)
Entry = tuple[int, bytes, Any]

_EXHAUSTED = (-1, b"", None)


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP length. The first `known` bytes are assumed equal and are not compared."""
    end = min(len(left), len(right))
    for i in range(known, min(known + 4, end)):
        if left[i] != right[i]:
            return i
    diff_bits = int.from_bytes(left[known + 4 : end]) ^ int.from_bytes(
        right[known + 4 : end]
    )
    return end - (diff_bits.bit_length() + 7) // 8


def compute_lcp_array(strings: Sequence[bytes]) -> list[int]:
    """Return the LCP length of each string with the previous one."""
    return list(map(common_prefix, [b"", *strings], strings))


def flatten(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths of the strings and their concatenated bytes."""
    return np.fromiter(map(len, strings), np.uint32), np.frombuffer(
        b"".join(strings), np.uint8
    )


def unflatten(lengths: np.ndarray, data: np.ndarray) -> Iterator[bytes]:
    """Split concatenated bytes back into strings; the inverse of `flatten`."""
    buffer = data.tobytes()
    offsets = lengths_to_offsets(lengths).tolist()
    return (buffer[begin:end] for begin, end in zip(offsets, offsets[1:]))


def front_encode(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Front-code sorted strings as their LCP lengths and flattened remaining bytes."""
    lcps = compute_lcp_array(strings)
    tails = [string[lcp:] for string, lcp in zip(strings, lcps)]
    return np.array(lcps, np.uint32), *flatten(tails)


def front_decode(
    shared: np.ndarray, lengths: np.ndarray, tails: np.ndarray, payloads: Iterable
) -> Iterator[Entry]:
    """Lazily decode the entries of a front-coded run."""
    string = b""
    for lcp, tail, payload in zip(shared.tolist(), unflatten(lengths, tails), payloads):
        string = string[:lcp] + tail
        yield lcp, string, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into one, yielding each entry with its LCP length to the previous string.

    The head of each run stores its LCP length with the string it last lost to. When two heads are
    measured against the same string, the one with the longer LCP sorts first, so bytes are only
    compared when the LCP lengths tie, and only from that offset onward.
    """
    n_runs = len(runs)
    if not n_runs:
        return
    lcps, strings, payloads = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))
    losers = [0] * n_runs

    def compare_at_node(node: int, contender: int) -> int:
        defender = losers[node]
        known = lcps[contender]
        if lcps[defender] > known:
            contender, defender = defender, contender
        elif lcps[defender] == known >= 0:
            lcp = common_prefix(strings[contender], strings[defender], known)
            if strings[defender][lcp : lcp + 1] < strings[contender][lcp : lcp + 1]:
                contender, defender = defender, contender
            lcps[defender] = lcp
        losers[node] = defender
        return contender

    winners = [0] * n_runs + list(range(n_runs))
    for node in range(n_runs - 1, 0, -1):
        losers[node] = winners[2 * node + 1]
        winners[node] = compare_at_node(node, winners[2 * node])
    winner = winners[1]
    while lcps[winner] >= 0:
        yield lcps[winner], strings[winner], payloads[winner]
        lcps[winner], strings[winner], payloads[winner] = next(runs[winner], _EXHAUSTED)
        node = n_runs + winner
        while node := node >> 1:
            winner = compare_at_node(node, winner)
