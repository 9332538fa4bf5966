"""Test BPE encoding and decoding against the `tokenizers` library run on full texts."""

import hashlib
import json
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from fuelmart.llm import bpe, queries
from fuelmart.llm.texts import to_byte_buffer
from fuelmart.llm.word_table import WordTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    rows_equal_unordered,
    read_table_rows,
)

TEXT_FRAGMENTS = [*" \n\t\r.,'sAé1字\x1f\x85\xa0́    　Σ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def path() -> str:
    return bpe.resolve_tokenizer_path(queries.BYTE_LEVEL_VOCABULARY)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", [queries.BYTE_LEVEL_VOCABULARY, queries.WORD_LEVEL_VOCABULARY]
)
def test_tokens_do_not_span_word_boundaries(name):
    tokenizer = bpe.load_tokenizer(bpe.resolve_tokenizer_path(name))

    @settings(max_examples=400, deadline=None)
    @given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
    def check(text):
        words, _ = bpe.split_words(*to_byte_buffer(pa.array([text])))
        actual = [
            token_id
            for word in words.to_pylist()
            for token_id in encode_text(tokenizer, word.decode())
        ]
        assert actual == encode_text(tokenizer, text)

    check()


@pytest.mark.parametrize(
    "name", [queries.BYTE_LEVEL_VOCABULARY, queries.WORD_LEVEL_VOCABULARY]
)
def test_space_prefixed_encoder_matches_per_word_encoding(spark, name):
    tokenizer = bpe.load_tokenizer(bpe.resolve_tokenizer_path(name))
    tokenizer.add_special_tokens([AddedToken("<mask>", lstrip=True)])
    encode = bpe.make_space_prefixed_encoder(spark, tokenizer)
    fragments = st.sampled_from(
        [fragment for fragment in TEXT_FRAGMENTS if fragment != " "]
        + ["<mask>", "\u0120"]
    )

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(st.lists(fragments, max_size=4).map("".join), min_size=1, max_size=8)
    )
    @example(generate_text(1, 4_321).split())
    def check(words):
        ids, offsets = encode(pa.array(words, pa.large_binary()))
        actual = [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])]
        assert actual == [encode_text(tokenizer, " " + word) for word in words]

    check()


def test_space_prefixed_encoder_batches_words_into_fewer_inputs(
    spark, library, monkeypatch
):
    spy = Mock(wraps=bpe._encode_words)
    monkeypatch.setattr(bpe, "_encode_words", spy)
    bpe.make_space_prefixed_encoder(spark, library)(
        pa.array(generate_text(1, 5_000).split(), pa.large_binary())
    )
    assert sum(len(call.args[1]) for call in spy.call_args_list) == 100


def test_rejects_context_dependent_tokenizer(library, tmp_path):
    tokenizer_config = json.loads(library.to_str())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="sequence of its words"):
        bpe.load_tokenizer(str(tmp_path / "other.json"))


def test_edge_cases_round_trip_across_multiple_blocks(spark, path, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 30_000)),
        *[(20, "twice")] * 2,
        (20, "or"),
    ]
    rows += [(100 + n, generate_text(n, 200)) for n in range(20)]
    actual = bpe.decode(
        bpe.encode(documents(spark, rows), path, block_bytes=3_000), path
    ).collect()
    assert rows_equal_unordered(
        actual,
        [(doc_id, encode_text(library, text), text or "") for doc_id, text in rows],
    )


def test_edge_cases_round_trip_in_single_pass(spark, path, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (None, "no id")]
    actual = bpe.encode_and_decode(documents(spark, rows), path).collect()
    packed_ids = [
        np.array(encode_text(library, text), "<u4").tobytes() for _, text in rows
    ]
    assert rows_equal_unordered(
        actual,
        [(doc_id, ids, text or "") for (doc_id, text), ids in zip(rows, packed_ids)],
    )


def test_each_distinct_word_is_encoded_once(spark):
    docs_df = documents(spark, [(n, f" the word{n % 7} the end") for n in range(60)])
    encoded_count = spark.sparkContext.accumulator(0)

    def encode(words):
        encoded_count.add(len(words))
        return np.zeros(len(words), np.int32), np.arange(len(words) + 1)

    table = WordTable.of(docs_df, bpe.split_words, block_bytes=100)
    blocks_df = table.map_encoded(
        encode, lambda block, _: [pa.record_batch({"n": [block]})], "n long"
    )
    assert len(blocks_df.collect()) > 10 and encoded_count.value == 9


def test_decode_matches_reference_for_arbitrary_ids(spark, path, library):
    id_lists = [
        list(range(256)),
        [50256, 60_000, 13],
        encode_text(library, "🙂")[:1],
        [],
    ]
    encoded_df = spark.createDataFrame(
        [*enumerate(id_lists), (9, None)], "doc_id long, ids array<int>"
    )
    texts = library.decode_batch(id_lists, skip_special_tokens=False)
    expected = zip(range(len(id_lists)), id_lists, texts)
    assert rows_equal_unordered(
        bpe.decode(encoded_df, path).collect(), [*expected, (9, [], "")]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_input(spark, path, rows):
    actual = bpe.decode(bpe.encode(documents(spark, rows), path), path).collect()
    assert rows_equal_unordered(actual, [(doc_id, [], "") for doc_id, _ in rows])


def test_round_trip_query_matches_reference(spark, small_dir, library):
    expected = []
    for row in read_table_rows(small_dir):
        ids = encode_text(library, row["text"])
        contents = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = (hashlib.sha256(content).hexdigest() for content in contents)
        expected.append((row["doc_id"], len(ids), *digests))
    assert rows_equal_unordered(
        queries.bpe_round_trip(spark, small_dir).collect(), expected
    )
