"""Row-level keys for a corpus, so that a filter drops only the rows it flagged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from fundspark.operators.rows import unpack_struct


def row_key() -> Column:
    """Build a key from `doc_id` and a text hash, to distinguish rows with duplicate or null ids."""
    return struct("doc_id", xxhash64("text").alias("version"))


def drop_rows_by_key(
    documents: DataFrame, keys: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Drop documents whose `row_key` is in `keys.key`. If `distinct`, also deduplicate by key."""
    # Match the join key's type exactly, so deduplication can reuse the join's shuffle.
    join_key = row_key().cast(keys.schema["key"].dataType).alias("key")
    remaining = documents.select(struct("*").alias("row"), join_key).join(
        keys, "key", "left_anti"
    )
    if distinct:
        remaining = remaining.dropDuplicates(["key"])
    return remaining.select(*unpack_struct("row", documents.columns))
