"""Corpus jobs, each of which applies one operator with its default settings to a whole table."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from fundspark.llm import bpe
from fundspark.llm.decontamination import build_contamination_report
from fundspark.llm.html_extraction import extract_main_text
from fundspark.llm.licenses import scan_licenses
from fundspark.llm.nearest_neighbours import build_index, search_index
from fundspark.llm.quality import score_quality, train_quality_model
from fundspark.llm.sharding import assign_shards, shard_for_key
from fundspark.llm.simhash import find_near_duplicate_groups
from fundspark.llm.substring_dedup import remove_repeated_passages
from fundspark.llm.text import as_bytes, normalize_whitespace
from fundspark.llm.toxicity import score_toxicity, train_toxicity_model
from fundspark.llm.training import is_held_out
from fundspark.sources.folders import materialize

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.5
_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `label_col` as `(doc_id, label)` rows, excluding held-out documents."""
    train_labels = labels.filter(~is_held_out(col("doc_id")))
    return train_labels.select("doc_id", col(label_col).alias("label"))


def load_vocabulary(path: str | None = None) -> bpe.Vocabulary:
    """Load the tokenizer vocabulary from `path`, or the default one from `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Name a tokenizer file, or set TOKENIZER_DIR")
    return bpe.Vocabulary.load(
        path or Path(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    )


def _build_predictions(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        col(score).alias("score"),
        (col(score) >= threshold).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, stripping menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Count the words each document duplicates from earlier ones, and hash the remaining text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(documents, window_words=window_words)
    digest = sha2(normalize_whitespace("text"), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and predict a probability for every document."""
    documents = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    return _build_predictions(scored, "toxicity", MIN_TOXICITY)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Report benchmark contamination per document, with any matched item and its coverage."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(
        documents, benchmark, min_match=min_match, min_coverage=min_coverage
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.tokenize(documents, load_vocabulary(tokenizer), round_trip=True)
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def file_licenses(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Return the declared or inherited licence of each file in the `files` table."""
    return scan_licenses(read_table(spark, data_dir, "files"), min_score=min_score)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, and its shard after resharding to `shards + 1`."""
    text = as_bytes("text")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(doc_metadata, "doc_id", shards)
    return assigned.withColumn("grown_shard", shard_for_key(col("doc_id"), shards + 1))


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, count: int = 10
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is divisible by `query_every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    return search_index(materialize(build_index(embeddings)), queries, count=count)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and predict a probability for every document."""
    documents = read_table(spark, data_dir, "documents")
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    scored = score_quality(documents, train_quality_model(documents, labels))
    return _build_predictions(scored, "quality", MIN_QUALITY)
