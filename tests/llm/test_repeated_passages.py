"""Test repeated passage removal against brute force, and sorted-run merging against a plain sort."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, repeat

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fuelmart.llm import queries, suffix_runs
from fuelmart.llm.repeated_passages import remove_repeated_passages
from fuelmart.llm.suffix_runs import front_encode, front_decode, merge_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows_equal_unordered,
    read_table_rows,
)


def brute_force_repeated_passages(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        removal_mask = bytearray(len(text))
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            removal_mask[start : start + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes)
        )
    return results


def removed(spark, rows: list[tuple], length: int, **options) -> list[tuple]:
    result_rows = remove_repeated_passages(
        documents(spark, rows), length, **options
    ).collect()
    return [
        (*row[:2], list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_rows
    ]


def make_sorted_runs(string_lists: list[list[bytes]]) -> list:
    return [
        front_decode(*front_encode(sorted(strings)), repeat(None))
        for strings in string_lists
    ]


@given(
    st.lists(
        st.lists(st.text("ab", max_size=12).map(str.encode), max_size=8), max_size=7
    )
)
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(string_lists):
    expected = sorted(string for strings in string_lists for string in strings)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert [entry[:2] for entry in merge_runs(make_sorted_runs(string_lists))] == list(
        zip(prefix_lengths, expected)
    )


def test_merge_runs_scans_common_prefix_once_per_run(monkeypatch):
    runs = make_sorted_runs(
        [[b"p" * 1000 + bytes([n, run]) for n in range(50)] for run in range(8)]
    )
    original_common_prefix = suffix_runs.common_prefix
    bytes_compared = []

    def spy_common_prefix(left, right, known_length):
        bytes_compared.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + bytes_compared[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", spy_common_prefix)
    assert len(list(merge_runs(runs))) == 400
    assert sum(bytes_compared) <= 7 * 1000 + 400


def test_handles_edge_cases_at_production_passage_length(spark):
    shared_passage = generate_text(1, 200)[:400]
    short_passage = generate_text(2, 200)[:399]
    split_passage = generate_text(3, 200)[:600]
    rows = [
        (1, f"<{shared_passage}>"),
        (2, f"[{shared_passage}]"),
        (3, f"<{short_passage}>"),
        (4, f"[{short_passage}]"),
        (5, split_passage[:300]),
        (6, split_passage[300:]),
        (7, split_passage),
        (8, "ab" * 201),
        (9, "é" * 150 + generate_text(4, 90) + "#" + generate_text(4, 90)),
        (10, generate_text(5, 100)),
        (10, generate_text(5, 100)),
        (10, generate_text(6, 100)),
        (None, generate_text(7, 200_000) + shared_passage),
        *enumerate(EDGE_CASE_TEXTS, 20),
    ]
    actual = removed(spark, rows, 400)
    assert rows_equal_unordered(actual, brute_force_repeated_passages(rows, 400))
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert (spans_by_id[1], spans_by_id[3], spans_by_id[7], spans_by_id[8]) == (
        [(1, 401)],
        [],
        [],
        [(0, 402)],
    )


@pytest.mark.parametrize(("length", "max_group"), [(8, 1000), (19, 1000), (60, 2)])
def test_texts_with_many_partial_repeats_match_brute_force(spark, length, max_group):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("abcdef", k=rng.randint(1, length))) for _ in range(25)
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 9)))) for n in range(120)
    ]
    assert rows_equal_unordered(
        removed(spark, rows, length, max_group=max_group),
        brute_force_repeated_passages(rows, length),
    )


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, [], 400) == []


def test_query_matches_brute_force(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(small_dir)]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeated_passages(rows, 400)
    ]
    assert rows_equal_unordered(
        queries.repeated_passages(spark, small_dir).collect(), expected
    )
