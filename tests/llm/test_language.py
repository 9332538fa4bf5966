"""Test language identification, including n-gram extraction and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fuelmart.llm import queries
from fuelmart.llm.language import (
    extract_distinct_ngrams,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_table_rows

SYLLABLES = {"aa": "ta ko ri mu ne", "bb": "sch ung ver ü ei", "cc": "да не го ли ру"}


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 10
    rows = [
        (n, generate_text(n, 60, SYLLABLES[lang])) for n, lang in enumerate(languages)
    ]
    rows += [(100, None), (101, "123"), (102, generate_text(0, 60, SYLLABLES["cc"]))]
    return fit_language_model(
        documents(spark, rows, lang=[*languages, "dd", "dd", None])
    )


def test_distinct_ngrams_match_brute_force():
    texts = ["", "a", "Abab", "ÉÉ é\x00", "abcabc d"]
    row_indices, ngrams = extract_distinct_ngrams(pa.array(texts))
    for row_index, text in enumerate(texts):
        encoded = text.lower().encode()
        expected = {
            encoded[i : i + n] for n in range(1, 5) for i in range(len(encoded) - n + 1)
        }
        assert sorted(ngrams[row_indices == row_index]) == sorted(
            int.from_bytes(b"\1" + ngram) for ngram in expected
        )


def test_predicts_from_full_text_and_marks_edge_cases_undetermined(spark, model):
    mixed_text = (
        generate_text(1, 3, SYLLABLES["aa"])
        + " "
        + generate_text(2, 100_000, SYLLABLES["bb"])
    )
    short_text = generate_text(3, 8, SYLLABLES["cc"]).upper()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, mixed_text),
        (50, short_text),
        (50, short_text),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    by_id = {row.doc_id: row for row in predictions}
    assert model.languages == ("aa", "bb", "cc") and len(predictions) == len(rows)
    assert [by_id[n][1:] for n in (0, 1, 2, 4)] == [("und", 0.0)] * 4
    assert (by_id[None].lang_pred, by_id[50].lang_pred) == ("bb", "cc")
    assert by_id[3].lang_pred in model.languages and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_filter_preserves_columns_and_drops_unknown_scripts(spark, model):
    docs_df = documents(
        spark,
        [(1, generate_text(9, 30, SYLLABLES["aa"])), (2, "字漢語文" * 9), (3, None)],
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]


def test_untrained_model_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=pa.array([], pa.string()))
    untrained_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    assert identify_languages(
        documents(spark, [(1, "text")]), untrained_model
    ).first() == (1, "und", 0.0)


def test_query_held_out_accuracy(spark, medium_dir):
    true_labels = {row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir)}
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert len(predictions) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.95
    )
