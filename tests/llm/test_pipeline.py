"""Test the corpus pipeline on a small dataset with rows for every filter stage to drop."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from fuelmart.llm.bpe import resolve_tokenizer_path
from fuelmart.llm.exchange import materialize
from fuelmart.llm.queries import BYTE_LEVEL_VOCABULARY, read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    replace_random_words,
    rows_equal_unordered,
    make_documents_table,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(10, 30)]
CLEAN_DOCS += [(30, generate_text(30, 200_000)), (None, generate_text(31, 50))]
DROPPED_DOCS_BY_STAGE = {
    "language_id": [(1, None), (2, ""), (3, "12 34 !!")],
    "exact_dedup": [(4, CLEAN_DOCS[0][1]), CLEAN_DOCS[1]],
    "near_dedup": [(50, replace_random_words(CLEAN_DOCS[2][1], 1, 2))],
    "decontamination": [
        (51, f"{generate_text(51, 80)} {BENCHMARK_ITEM} {generate_text(52, 80)}")
    ],
}


def write_input_dataset(data_dir, rows: list[tuple]) -> str:
    languages = pa.array(
        [None if n % 5 == 0 else "xx" for n in range(len(rows))], pa.string()
    )
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, languages)
    pq.write_table(
        make_documents_table(rows, lang=languages, **extra_columns),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    remaining_rows = CLEAN_DOCS + [
        row for rows in DROPPED_DOCS_BY_STAGE.values() for row in rows
    ]
    data_dir = write_input_dataset(tmp_path, remaining_rows)
    docs_df = read_table(spark, data_dir)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs_df, data_dir), name)
        for row in DROPPED_DOCS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert filtered_df.dtypes == docs_df.dtypes
        assert rows_equal_unordered(
            filtered_df.select("doc_id", "text").collect(), remaining_rows
        ), name
        docs_df = filtered_df

    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY)
    )
    expected = []
    for doc_id, text in CLEAN_DOCS:
        ids = reference_tokenizer.encode(text).ids
        packed_ids = np.array(ids, "<u4").tobytes()
        expected.append(
            (doc_id, packed_ids, len(ids), hashlib.sha256(text.encode()).hexdigest())
        )
    assert rows_equal_unordered(tokenize(spark, docs_df, data_dir).collect(), expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_dataset(tmp_path, [])).collect() == []
