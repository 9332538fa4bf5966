"""Corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one, and all but the last preserve the input
schema. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.llm import bpe
from fuelmart.llm.decontamination import drop_contaminated, find_benchmark_matches
from fuelmart.llm.exact_dedup import drop_exact_duplicates
from fuelmart.llm.exchange import materialize
from fuelmart.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from fuelmart.llm.language import fit_language_model, filter_by_language_score
from fuelmart.llm.queries import BYTE_LEVEL_VOCABULARY, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match no language learned from `lang` labels.

    Documents with a null `lang` are scored like any other.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including fully duplicated rows, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Rows without words or an id are kept."""
    return drop_near_duplicates(docs, near_duplicate_components(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Those without words are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `id_bytes`, `n_tokens` and the SHA-256 of its decoded text.

    Token ids are little-endian unsigned 32-bit integers. Null or empty text yields no tokens.
    """
    return bpe.encode_and_decode(
        docs, bpe.resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY)
    ).select(
        "doc_id",
        "id_bytes",
        F.expr("octet_length(id_bytes) div 4").alias("n_tokens"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
