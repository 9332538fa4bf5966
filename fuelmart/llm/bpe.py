"""Byte-pair encoding via the distinct-word table, and decoding via a join with the vocabulary."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders, pre_tokenizers

from fuelmart.llm.arrays import list_array, lengths_to_offsets
from fuelmart.llm.texts import (
    from_byte_buffer,
    is_ascii_letter,
    is_space,
    to_byte_buffer,
)
from fuelmart.llm.word_table import (
    BLOCK_BYTES,
    EncodedTexts,
    Encoder,
    WordTable,
    id_bytes,
)

WORDS_PER_CALL = 2_000
WORDS_PER_TEXT = 50

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_MARKER_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "\u0120"
_PROBE_TEXT = "One  two, it's 1,250.5%.\n\n Three  four.. \tdéjà vu,\r\nend. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled. Raise if its tokens span words."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    per_word_ids, _ = _encode_words(
        tokenizer, split_words(*to_byte_buffer(pa.array([probe])))[0]
    )
    if per_word_ids.tolist() != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"{path} does not encode a text as the sequence of its words")
    return tokenizer


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries that no token can span, preserving every byte.

    Boundaries are the start of a whitespace run, and a full stop or comma after a letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = is_space(next_bytes) & (prev_bytes > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _UNICODE_SPACE_MARKER_BYTES)]
    ] = False
    is_boundary[1:-1] |= (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    ) & is_ascii_letter(prev_bytes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries), np.searchsorted(boundaries, offsets)


def make_word_encoder(
    spark: SparkSession, tokenizer: Tokenizer, prefix: str = ""
) -> Encoder:
    """Return an executor-side function that encodes each word separately, after `prefix`."""
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def encode_single_threaded(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _encode_words(broadcast_tokenizer.value, words, prefix)

    return encode_single_threaded


def make_space_prefixed_encoder(spark: SparkSession, tokenizer: Tokenizer) -> Encoder:
    """Like `make_word_encoder` with a space as the prefix, for words that contain no spaces.

    Half of the tokenizer's time per word is fixed per-text overhead. Byte-level tokens mark where
    the spaces are, so those tokenizers encode many words as one text and the ids are split later.
    """
    is_byte_level = isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
    if not is_byte_level or tokenizer.normalizer is not None:
        return make_word_encoder(spark, tokenizer, prefix=" ")
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    word_start_ids = [
        token_id
        for token, token_id in vocabulary.items()
        if token[:1] == _BYTE_LEVEL_SPACE
    ]
    broadcast_args = spark.sparkContext.broadcast(
        (tokenizer, np.array(word_start_ids, np.int32))
    )

    def encode_single_threaded(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _encode_space_prefixed_words(*broadcast_args.value, words)

    return encode_single_threaded


def _encode_space_prefixed_words(
    tokenizer: Tokenizer, word_start_ids: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words concatenated at `split_words` boundaries, then split before `word_start_ids`."""
    all_ids, lengths = [], []
    for start in range(0, len(words), WORDS_PER_CALL):
        batch = words.slice(start, WORDS_PER_CALL)
        data, offsets = to_byte_buffer(batch)
        data = np.insert(data, offsets[:-1], ord(" "))
        word_starts = offsets + np.arange(len(offsets))
        _, boundaries = to_byte_buffer(split_words(data, word_starts[[0, -1]])[0])
        is_text_start = ~np.isin(word_starts, boundaries)
        is_text_start[::WORDS_PER_TEXT] = is_text_start[-1] = True
        ids, _ = _encode_words(
            tokenizer, from_byte_buffer(data, word_starts[is_text_start])
        )
        id_offsets = np.append(np.flatnonzero(np.isin(ids, word_start_ids)), len(ids))
        # An added token may have consumed a space; fall back to encoding word by word.
        if len(id_offsets) != len(offsets):
            ids, id_offsets = _encode_words(tokenizer, batch, prefix=" ")
        all_ids.append(ids)
        lengths.append(np.diff(id_offsets))
    return np.concatenate(all_ids), lengths_to_offsets(np.concatenate(lengths))


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, prefix: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [], []
    for start in range(0, len(words), WORDS_PER_CALL):
        texts = [
            prefix + word.decode()
            for word in words.slice(start, WORDS_PER_CALL).to_pylist()
        ]
        encoded = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
        lengths += map(len, encoded)
    return np.concatenate(ids), lengths_to_offsets(lengths)


def encode(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full text, matching the tokenizers library.

    No special tokens are added. A null or empty text has no ids. Every input row produces one
    output row, including duplicates and rows with a null id.
    """

    def to_record_batches(
        _: int, batches: Iterator[EncodedTexts]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = list_array(batch.ids, batch.id_offsets)
            yield pa.record_batch({"doc_id": batch.doc_ids, "ids": ids})

    encoder = make_word_encoder(docs.sparkSession, load_tokenizer(tokenizer_path))
    table = WordTable.of(docs, split_words, block_bytes=block_bytes)
    return table.map_encoded(encoder, to_record_batches, "doc_id long, ids array<int>")


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`, including special tokens.

    Null and out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    vocabulary = _broadcast_vocabulary(
        encoded_df.sparkSession, load_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(
            id_lists.flatten(),
            lengths_to_offsets(id_lists.value_lengths()),
            vocabulary.value,
        )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return encoded_df.select("doc_id", ids.alias("ids"), decode_ids(ids).alias("text"))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `id_bytes` and the decoded `text`.

    `id_bytes` packs the ids as little-endian unsigned 32-bit integers, the format trainers read.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    vocabulary = _broadcast_vocabulary(docs.sparkSession, tokenizer)

    def pack_and_decode(batch: EncodedTexts) -> pa.RecordBatch:
        packed = id_bytes(batch.ids, batch.id_offsets).cast(pa.binary())
        texts = _decode_token_ids(
            pa.array(batch.ids), batch.id_offsets, vocabulary.value
        )
        return pa.record_batch(
            {"doc_id": batch.doc_ids, "id_bytes": packed, "text": texts}
        )

    return WordTable.of(docs, split_words).map_encoded(
        make_word_encoder(docs.sparkSession, tokenizer),
        lambda _, batches: map(pack_and_decode, batches),
        "doc_id long, id_bytes binary, text string",
    )


def _broadcast_vocabulary(
    spark: SparkSession, tokenizer: Tokenizer
) -> Broadcast[pa.RecordBatch]:
    """Broadcast a byte-level vocabulary as a lookup table from token `id` to `piece` bytes."""
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError("only byte-level vocabularies can be decoded")
    # Printable Latin-1 bytes map to themselves; the rest map to code points from U+0100 up.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
    vocabulary = tokenizer.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocabulary
    ]
    ids = pa.array(vocabulary.values(), pa.int32())
    return spark.sparkContext.broadcast(pa.record_batch({"id": ids, "piece": pieces}))


def _decode_token_ids(
    ids: pa.Array, offsets: np.ndarray, vocabulary: pa.RecordBatch
) -> pa.Array:
    """Decode ids with a map-side hash join against the vocabulary, which preserves token order."""
    data, piece_offsets = to_byte_buffer(
        vocabulary["piece"].take(pc.index_in(ids, vocabulary["id"]))
    )
    raw_texts = from_byte_buffer(data, piece_offsets[offsets]).to_pylist()
    return pa.array([raw.decode(errors="replace") for raw in raw_texts], pa.string())
