"""Test SimHash, the Hamming index and benchmark matching against brute-force references."""

import re
from collections import Counter

import numpy as np
import pytest

from fuelmart.llm import queries
from fuelmart.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from fuelmart.llm.simhash import HammingIndex, compute_window_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
    rows_equal_unordered,
    read_table_rows,
)

BENCHMARK_ITEMS = [(n, generate_text(500 + n, 15 + 12 * n)) for n in range(8)]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def bag(words: list[str]) -> Counter:
    width, weights = min(5, len(words)), Counter()
    for shingle in zip(*(words[offset:] for offset in range(width))):
        weights[shingle] += len("".join(shingle).encode())
    return weights


def brute_force_matches(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    matches = []
    for doc_id, words in ((doc_id, tokenize_words(text)) for doc_id, text in rows):
        for item_id, item in (
            (item_id, tokenize_words(text)) for item_id, text in items
        ):
            item_bag = bag(item)
            windows = (
                bag(words[i : i + len(item)]) for i in range(len(words) - len(item) + 1)
            )
            max_similarity = max(
                ((w & item_bag).total() / (w | item_bag).total() for w in windows),
                default=0,
            )
            if max_similarity >= 0.75:
                matches.append((doc_id, item_id, max_similarity))
    return matches


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def test_window_fingerprints_match_weighted_majority_vote():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, 80_000, np.uint64)
    weights = rng.integers(1, 40, 80_000)
    starts = np.sort(rng.integers(0, 79_000, 300))
    sizes = rng.integers(1, 900, 300)
    signs = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) * 2 - 1
    fingerprints = compute_window_fingerprints(hashes, weights, starts, sizes)
    for start, size, fingerprint in zip(starts, sizes, fingerprints):
        votes = weights[start : start + size] @ signs[start : start + size]
        assert int(fingerprint) == sum(1 << bit for bit in range(64) if votes[bit] > 0)


@pytest.mark.parametrize(("radius", "n_blocks"), [(3, 4), (17, 6), (20, 5)])
def test_hamming_index_finds_all_fingerprints_within_radius(radius, n_blocks):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 400, np.uint64)
    classes = rng.integers(1, 3, 400)
    distances = rng.integers(radius - 1, radius + 2, 400)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[:distance])
        for distance in distances
    ]
    probes = indexed ^ np.array(flip_masks, np.uint64)
    is_match = (np.bitwise_count(probes[:, None] ^ indexed) <= radius) & (
        classes[:, None] == classes
    )
    actual = HammingIndex(classes, indexed, radius, n_blocks).within_radius(
        classes, probes
    )
    assert sorted(actual) == list(map(tuple, np.argwhere(is_match).tolist()))


def test_search_for_edited_items_matches_brute_force(spark):
    rows = [
        (
            10 * n + n_edits,
            f"{generate_text(n, 20)} {replace_random_words(item, n, n_edits)} {generate_text(n_edits, 20)}",
        )
        for n, item in BENCHMARK_ITEMS
        for n_edits in range(4)
    ]
    expected = brute_force_matches(rows, BENCHMARK_ITEMS)
    assert 8 < len(expected) < len(rows)
    for options in (
        {},
        {"rule": MatchRule(radius=64, n_blocks=16), "block_bytes": 2_000},
    ):
        matches_df = find_benchmark_matches(
            documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), **options
        )
        assert rows_equal_unordered(matches_df.collect(), expected)


def test_handles_edge_case_documents_and_items(spark):
    item = BENCHMARK_ITEMS[0][1]
    words = item.split()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "“" + "!!\n".join(words).upper() + "”"),
        (21, " ".join(words[:8])),
        (22, " ".join(words[8:])),
        (23, f"{generate_text(1, 300_000)} {item}"),
        (24, "so: Three short words."),
        (24, "so: Three short words."),
        (25, "three short ones"),
        (None, item),
    ]
    items = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0],
        (None, "three short words"),
        (7, None),
        (8, " ?! "),
    ]
    docs_df = documents(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    matches_df = find_benchmark_matches(docs_df, benchmark(spark, items))
    flagged_rows = flag_contaminated(docs_df, matches_df).collect()
    contaminated_ids = {20, 23, 24, None}
    expected = [
        (n, True, 1, 1.0) if n in contaminated_ids else (n, False, 0, 0.0)
        for n, _ in rows
    ]
    assert rows_equal_unordered(flagged_rows, expected)
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        n for n, _ in rows
    } - contaminated_ids


def test_empty_inputs_return_no_matches(spark):
    assert (
        find_benchmark_matches(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_benchmark_matches(
            documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
        ).collect()
        == []
    )


def test_query_flags_documents_containing_benchmark_items(spark, medium_dir):
    items = [
        " ".join(tokenize_words(row["text"]))
        for row in read_table_rows(medium_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(tokenize_words(row["text"]))
        for row in read_table_rows(medium_dir)
    }
    actual = queries.benchmark_overlap(spark, medium_dir).collect()
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert len(actual) == len(texts) and exact_match_ids
    assert {row.doc_id for row in actual if row.similarity == 1} == exact_match_ids
