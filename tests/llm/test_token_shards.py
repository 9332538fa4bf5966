"""Test the wavelet matrix against NumPy arrays, and token shards against the tokenizers library."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fuelmart.llm import queries
from fuelmart.llm.bpe import resolve_tokenizer_path
from fuelmart.llm.token_shards import TokenShards
from fuelmart.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows_equal_unordered,
    read_table_rows,
)


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.WORD_LEVEL_VOCABULARY)


def compute_expected_layout(
    tokenizer_path: str, sorted_rows: list[tuple]
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [text or "" for _, text in sorted_rows]
    token_lists = [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    starts = accumulate(map(len, token_lists), initial=0)
    return [
        (doc_id, start, ids)
        for (doc_id, _), start, ids in zip(sorted_rows, starts, token_lists)
    ]


def assert_matrix_matches_ids(ids: np.ndarray, tokens: list[int]) -> None:
    matrix = WaveletMatrix.of(ids)
    midpoint = len(ids) // 2
    assert np.array_equal(matrix.to_array(), ids)
    assert np.array_equal(matrix.access(np.arange(len(ids))), ids)
    for token in tokens:
        assert np.array_equal(matrix.occurrences(token), np.flatnonzero(ids == token))
        assert matrix.count(token, midpoint) == np.count_nonzero(
            ids[midpoint:] == token
        )


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=200))
def test_access_rank_and_select_on_arbitrary_sequences(ids):
    assert_matrix_matches_ids(np.array(ids), [-1, 0, 3, ids[0], 2**20])


@pytest.mark.parametrize("length", [64, 1 << 16, 150_001])
def test_sequence_lengths_at_word_and_block_boundaries(length):
    assert_matrix_matches_ids(
        np.random.default_rng(length).zipf(1.3, length) % 256, [1, 2, 255]
    )


def test_read_count_and_search_across_multiple_shards(spark, path, tmp_path):
    rows = [
        (None, "no id"),
        (-7, generate_text(1, 50_000)),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a"),
        (20, "a"),
    ]
    rows += [(20, "b"), *[(10**n, generate_text(n, 300)) for n in range(2, 18)]]
    output_dir = str(tmp_path / "shards")
    docs_df = documents(spark, rows[::-1])
    shards = TokenShards.write(docs_df, output_dir, path, 1, shard_text_bytes=20_000)
    expected = compute_expected_layout(path, rows)
    assert rows_equal_unordered(shards.documents().collect(), expected)
    assert shards.manifest.count() == len(list((tmp_path / "shards").glob("*.wmx"))) > 3

    tokens = [token for _, _, ids in expected for token in ids]
    range_start = len(tokens) - 3_000
    common_token = tokens[-2]
    last_tokens = shards.tokens_between(range_start, 10**9).collect()
    assert rows_equal_unordered(
        last_tokens, enumerate(tokens[range_start:], range_start)
    )
    expected_counts = [
        (token, tokens.count(token)) for token in (1, common_token, 99_999)
    ]
    assert rows_equal_unordered(
        shards.counts([1, common_token, 99_999]).collect(), expected_counts
    )
    expected_occurrences = [
        (doc_id, offset, start + offset)
        for doc_id, start, ids in expected
        for offset, token in enumerate(ids)
        if token == common_token
    ]
    assert rows_equal_unordered(
        shards.occurrences(common_token).collect(), expected_occurrences
    )
    with pytest.raises(FileExistsError):
        TokenShards.write(documents(spark, rows), output_dir, path, 1)


def test_empty_input_produces_no_shards(spark, path, tmp_path):
    shards = TokenShards.write(documents(spark, []), str(tmp_path / "shards"), path, 1)
    assert shards.documents().collect() == []


def test_query_matches_reference_tokenizer(spark, small_dir, path):
    rows = sorted((row["doc_id"], row["text"]) for row in read_table_rows(small_dir))
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in compute_expected_layout(path, rows)
    ]
    assert rows_equal_unordered(
        queries.token_shards(spark, small_dir).collect(), expected
    )
