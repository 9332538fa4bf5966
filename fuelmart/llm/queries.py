"""Predefined corpus queries, each running one operator over a dataset's full `documents` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelmart.llm import bpe
from fuelmart.llm.decontamination import find_benchmark_matches, flag_contaminated
from fuelmart.llm.exact_dedup import DuplicateLedger
from fuelmart.llm.jaccard_join import near_duplicate_components
from fuelmart.llm.language import fit_language_model, identify_languages
from fuelmart.llm.lm_scoring import score_texts
from fuelmart.llm.repeated_passages import remove_repeated_passages
from fuelmart.llm.token_shards import TokenShards
from fuelmart.llm.toxicity import fit_toxicity_model, score_toxicity
from fuelmart.session import new_scratch_path

BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
WORD_LEVEL_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and summarize each document's removed and kept bytes."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, sf_dir), min_length=400
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map every document to its canonical copy: the largest id among those with identical text."""
    ledger = DuplicateLedger(spark, new_scratch_path(spark, "duplicate-ledger"))
    ledger.ingest(f"{sf_dir}/documents.parquet")
    return ledger.groups().drop("locator").withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_components(
        read_table(spark, sf_dir), threshold=0.75, shingle_words=5
    )


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out a seventh of them from training."""
    tokenizer_path = bpe.resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY)
    return score_texts(
        read_table(spark, sf_dir), tokenizer_path, trains=~_in_fold(2, of=7)
    )


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read them back and summarize each document."""
    shards = TokenShards.write(
        read_table(spark, sf_dir),
        new_scratch_path(spark, "token-shards"),
        bpe.resolve_tokenizer_path(WORD_LEVEL_VOCABULARY),
        END_OF_DOCUMENT_ID,
    )
    return shards.documents(packed=True).select(
        "doc_id", "start", _n_tokens("ids"), F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    tokenizer_path = bpe.resolve_tokenizer_path(BYTE_LEVEL_VOCABULARY)
    return bpe.encode_and_decode(read_table(spark, sf_dir), tokenizer_path).select(
        "doc_id",
        _n_tokens("id_bytes"),
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains an item from the `benchmark` table."""
    docs = read_table(spark, sf_dir)
    matches_df = find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    return flag_contaminated(docs, matches_df)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a third of the labels from training."""
    docs = read_table(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scores_df = score_toxicity(docs, model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, is `fold`; false if null."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _n_tokens(packed_ids_col: str) -> Column:
    return (F.octet_length(packed_ids_col) / 4).cast("long").alias("n_tokens")
