"""Sharded storage for a tokenized corpus, with support for reading, counting and searching tokens.

A shard file is the magic bytes `WMX1` followed by Zstandard-compressed arrays: document ids, their
null mask, document lengths, and the bit planes of a wavelet matrix of the tokens. A Parquet
manifest lists the shards in order. It is written last, so only a complete corpus has one.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelmart.llm.arrays import (
    list_array,
    downcast_unsigned,
    lengths_to_offsets,
    pack_arrays,
    run_offsets,
    unpack_arrays,
)
from fuelmart.llm.bpe import load_tokenizer, split_words, make_word_encoder
from fuelmart.llm.wavelet import BitPlane, WaveletMatrix
from fuelmart.llm.word_table import BLOCK_BYTES, EncodedTexts, WordTable, id_bytes
from fuelmart.sources.files import exists, qualify_path

TOKENS_PER_BATCH = 1 << 19

_MAGIC = b"WMX1"
_SHARD_SCHEMA = "shard long, file string, n_docs long, n_tokens long"


@dataclass(frozen=True)
class Shard:
    """Consecutive documents. Document `i` has the tokens from `offsets[i]` to `offsets[i + 1]`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        planes = (plane.packed for plane in self.tokens.planes)
        return _MAGIC + pack_arrays(doc_ids, null_mask, np.diff(self.offsets), *planes)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard from the contents of its file."""
        if not content.startswith(_MAGIC):
            raise ValueError("not a token shard")
        doc_ids, null_mask, lengths, *planes = unpack_arrays(content[len(_MAGIC) :])
        offsets = lengths_to_offsets(lengths)
        tokens = WaveletMatrix(
            tuple(BitPlane(packed, int(offsets[-1])) for packed in planes)
        )
        return cls(pa.array(doc_ids, mask=null_mask), offsets, tokens)


@dataclass(frozen=True)
class TokenShards:
    """A directory of shards. Positions are token offsets from the start of the whole corpus."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        eos_id: int,
        shard_text_bytes: int = BLOCK_BYTES,
    ) -> "TokenShards":
        """Tokenize each text, append `eos_id` and write shards to a new folder in `doc_id` order.

        A null or empty text is encoded as `eos_id` alone. Null ids sort first, and rows with
        duplicate ids are all written, ordered by text. Each shard is written to a temporary file
        and renamed once complete, and a retried task rewrites the same file.
        """
        spark = docs.sparkSession
        if exists(spark, folder):
            raise FileExistsError(folder)
        encoder = make_word_encoder(spark, load_tokenizer(tokenizer_path))
        filesystem, root = fs.FileSystem.from_uri(qualify_path(spark, folder))
        filesystem.create_dir(root)

        def write_shard(
            shard_id: int, parts: Iterator[EncodedTexts]
        ) -> Iterator[pa.RecordBatch]:
            shard = _build_shard(parts, eos_id)
            filename = f"shard-{shard_id:014x}.wmx"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as output:
                output.write(shard.to_bytes())
            filesystem.move(temp_path, f"{root}/{filename}")
            stats = {"n_docs": [len(shard.doc_ids)], "n_tokens": [len(shard.tokens)]}
            yield pa.record_batch({"shard": [shard_id], "file": [filename], **stats})

        word_table = WordTable.of(
            docs, split_words, in_id_order=True, block_bytes=shard_text_bytes
        )
        shards = word_table.map_encoded(encoder, write_shard, _SHARD_SCHEMA)
        start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
        shards.withColumn("start", start).write.parquet(f"{folder}/manifest")
        return cls(spark, folder)

    @property
    def manifest(self) -> DataFrame:
        """One row per shard: `shard`, `file`, `n_docs`, `n_tokens` and its `start` position."""
        reader = self.spark.read.schema(f"{_SHARD_SCHEMA}, start long")
        return reader.parquet(f"{self.folder}/manifest")

    def documents(self, packed: bool = False) -> DataFrame:
        """Return every stored document: `doc_id`, its `start` position and its token `ids`.

        `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
        """
        to_ids_column, ids_type = (
            (id_bytes, "binary") if packed else (list_array, "array<int>")
        )

        def read_documents(shard: Shard, start: int) -> Iterator[dict]:
            ids = shard.tokens.to_array()
            batch_bounds = run_offsets(shard.offsets[:-1] // TOKENS_PER_BATCH)
            for begin, end in zip(batch_bounds, batch_bounds[1:]):
                offsets = shard.offsets[begin : end + 1]
                values = ids[offsets[0] : offsets[-1]].astype(np.int32)
                yield {
                    "doc_id": shard.doc_ids[begin:end],
                    "start": start + offsets[:-1],
                    "ids": to_ids_column(values, offsets - offsets[0]),
                }

        return self._map_shards(
            self.manifest, read_documents, f"doc_id long, start long, ids {ids_type}"
        )

    def tokens_between(self, begin: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in `[begin, end)`, reading only overlapping shards."""

        def read_tokens(shard: Shard, start: int) -> Iterator[dict]:
            local_end = min(end - start, len(shard.tokens))
            for batch_start in range(
                max(begin - start, 0), local_end, TOKENS_PER_BATCH
            ):
                positions = np.arange(
                    batch_start, min(batch_start + TOKENS_PER_BATCH, local_end)
                )
                yield {
                    "position": start + positions,
                    "token": shard.tokens.access(positions),
                }

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > begin)
        return self._map_shards(
            self.manifest.filter(overlaps), read_tokens, "position long, token long"
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each given `token`, using only rank queries."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            counts = np.array(
                [shard.tokens.count(token) for token in distinct_tokens], np.int64
            )
            yield {"token": np.array(distinct_tokens, np.int64), "n": counts}

        shard_counts = self._map_shards(
            self.manifest, count_tokens, "token long, n long"
        )
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each occurrence of a token: `doc_id`, document `offset` and corpus `position`."""

        def find_occurrences(shard: Shard, start: int) -> Iterator[dict]:
            positions = shard.tokens.occurrences(token)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            yield {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.offsets[doc_indices],
                "position": start + positions,
            }

        return self._map_shards(
            self.manifest, find_occurrences, "doc_id long, offset long, position long"
        )

    def _map_shards(
        self,
        manifest: DataFrame,
        shard_fn: Callable[[Shard, int], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Apply `shard_fn` to each shard in `manifest` on the executors, one at a time per task."""
        filesystem, root = fs.FileSystem.from_uri(qualify_path(self.spark, self.folder))

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                with filesystem.open_input_stream(f"{root}/{row['file']}") as stream:
                    shard = Shard.from_bytes(stream.read())
                yield from map(pa.record_batch, shard_fn(shard, row["start"]))

        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            manifest.select("file", "start")
            .repartition(n_partitions)
            .mapInArrow(read_files, schema)
        )


def _build_shard(parts: Iterator[EncodedTexts], eos_id: int) -> Shard:
    doc_ids, tokens, lengths = [], [], []
    for part in parts:
        ids, doc_lengths = part.ended_with(eos_id)
        doc_ids.append(part.doc_ids)
        tokens.append(downcast_unsigned(ids))
        lengths.append(doc_lengths)
    matrix = WaveletMatrix.of(np.concatenate(tokens))
    return Shard(
        pa.concat_arrays(doc_ids), lengths_to_offsets(np.concatenate(lengths)), matrix
    )
