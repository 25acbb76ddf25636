"""Text corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from fundspark.cli import main
from fundspark.llm.bpe import tokenize
from fundspark.llm.decontamination import drop_contaminated
from fundspark.llm.quality import drop_low_quality, train_quality_model
from fundspark.llm.queries import (
    MIN_QUALITY,
    load_vocabulary,
    read_table,
    get_training_labels,
)
from fundspark.llm.simhash import drop_near_duplicates
from fundspark.llm.substring_dedup import remove_repeated_passages
from fundspark.operators.rows import unpack_struct
from fundspark.sources.folders import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in `sf_dir` and drop low-quality documents."""
    labels = get_training_labels(read_table(spark, sf_dir, "labels"), "quality")
    model = train_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return drop_low_quality(docs, model, MIN_QUALITY)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, dropping any document this empties."""
    # Pack the input columns into a struct to avoid collisions with columns the operator adds.
    packed = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduped = remove_repeated_passages(packed, window_words=50)
    is_modified = col("n_removed") > 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_modified, length("text")).otherwise(
            col("others.n_chars")
        )
    filtered = deduped.filter(~is_modified | (col("text") != ""))
    return filtered.select(*unpack_struct("others", docs.columns, **updates))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless` (whether the ids decode to the original text).

    Existing columns with those names are overwritten, and any `decoded` column is dropped. Null
    text produces no tokens.
    """
    encoded = tokenize(docs, load_vocabulary(), round_trip=True)
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.withColumn("lossless", lossless).drop("decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
