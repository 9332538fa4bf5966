"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

from fuelmart.llm import jaccard_join, queries
from fuelmart.llm.components import connected_components
from fuelmart.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    replace_random_words,
    rows_equal_unordered,
    read_table_rows,
)


def find_connected_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in component_by_node.items()}


def brute_force_clusters(
    rows: list[tuple], threshold=Fraction(3, 4), width: int = 5
) -> list[tuple]:
    shingle_sets = {doc_id: set() for doc_id, _ in rows if doc_id is not None}
    for doc_id, text in rows:
        if doc_id is not None and (words := (text or "").encode().lower().split()):
            starts = range(max(len(words) - width + 1, 1))
            shingle_sets[doc_id] |= {tuple(words[i : i + width]) for i in starts}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if (overlap := len(x & y))
        and overlap >= threshold * (len(x) + len(y) - overlap)
    ]
    component_by_doc = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingles), component_by_doc[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def test_handles_near_duplicate_edge_cases(spark):
    long_text = generate_text(1, 250_000)
    rows = [
        (1, make_numbered_words(0, 16)),
        (2, make_numbered_words(0, 20)),
        (3, make_numbered_words(100, 115)),
        (4, make_numbered_words(100, 119)),
        *[
            (20 - step, make_numbered_words(200 + 4 * step, 240 + 4 * step))
            for step in range(8)
        ],
        (30, "Two Words"),
        (31, " two\twords\n"),
        (32, "two words more"),
        (33, "É"),
        (34, "é"),
        (-5, long_text),
        (2**40, replace_random_words(long_text, 1, 500)),
        (40, make_numbered_words(300, 320)),
        (40, make_numbered_words(300, 320)),
        (40, make_numbered_words(310, 330)),
        (None, make_numbered_words(0, 16)),
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS, 50),
    ]
    docs_df = documents(spark, rows)
    components_df = near_duplicate_components(docs_df)
    expected = brute_force_clusters(rows)
    assert rows_equal_unordered(components_df.collect(), expected)
    component_by_doc = {doc_id: component for doc_id, _, component in expected}
    assert [component_by_doc[n] for n in (2, 4, 20, 31, 34, 2**40, 58)] == [
        1,
        4,
        13,
        30,
        34,
        -5,
        58,
    ]
    deduped_df = drop_near_duplicates(docs_df, components_df)
    assert deduped_df.columns == docs_df.columns
    assert {row.doc_id for row in deduped_df.collect()} == {
        None,
        *component_by_doc.values(),
    }


def test_clusters_near_threshold_with_skewed_shingles(spark):
    rng = random.Random(5)
    shared_passage = generate_text(0, 30)
    rows = []
    for seed in range(1, 6):
        texts = [f"{generate_text(seed, 90)} {shared_passage}"]
        for _ in range(60):
            texts.append(
                replace_random_words(
                    rng.choice(texts), rng.randrange(40), rng.randint(0, 5)
                )
            )
        rows += enumerate(texts, len(rows))
    components_df = near_duplicate_components(documents(spark, rows), max_group=50)
    assert rows_equal_unordered(components_df.collect(), brute_force_clusters(rows))


def test_small_vocabulary_needs_extra_pivots_and_all_unresolved_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "OPEN_PAIRS_PER_POSTING", 40)
    rng = random.Random(2)
    rows = [
        (n, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(4, 9))))
        for n in range(400)
    ]
    components_df = near_duplicate_components(
        documents(spark, rows), threshold=0.7, shingle_words=1
    )
    assert rows_equal_unordered(
        components_df.collect(), brute_force_clusters(rows, Fraction(7, 10), 1)
    )


def test_contraction_finds_components_when_graph_exceeds_one_task(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(60)] + [(500, n) for n in range(100, 160)]
    edges += [(rng.randrange(200, 400), rng.randrange(400, 480)) for _ in range(80)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=90
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows_equal_unordered(components_df.collect(), expected.items())


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(medium_dir)]
    assert rows_equal_unordered(
        queries.near_duplicates(spark, medium_dir).collect(), brute_force_clusters(rows)
    )
