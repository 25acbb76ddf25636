"""Incremental ingestion for raw inputs that have no stable row order.

CSV rows are numbered by file name and line, so a late-arriving file can shift the numbering, and a
stream can't tail a single file. Staging appends each row to Parquet exactly once, after the rows
already ingested, and tracks how many records have been read from each file.
"""

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from fundspark.operators.joins import lookup_join
from fundspark.operators.rows import named, with_missing_columns
from fundspark.sources.batch_tables import UpsertTable
from fundspark.sources.csv_files import (
    FILE,
    RECORD,
    with_source_sequence,
    read_csv_files,
)
from fundspark.sources.folders import materialize, temporary_work
from fundspark.sources.raw import RawData, nullify_non_finite
from fundspark.sources.schemas import INPUTS

_MANIFEST_SCHEMA = (
    f"{FILE} string, length bigint, modified timestamp, records bigint, digest bigint"
)
# Below this row count, the overhead of an extra file outweighs the gain in read parallelism.
_MIN_PARTITION_SIZE = 30_000


class InputChangedError(ValueError):
    """Rows that were already ingested have changed in the source."""


class StagedInput:
    """A staged copy of one raw input, stored in `folder`."""

    def __init__(self, raw: RawData, name: str, folder: str):
        self.spark = raw.spark
        self.source = raw.path(name)
        self.dataset = INPUTS[name]
        self.folder = folder
        self._files = UpsertTable(
            self.spark, f"{folder}/files", _MANIFEST_SCHEMA, [FILE]
        )

    def parts(self, batch_id: int | str = "*") -> str:
        """Return the Parquet folder of one batch, or by default a glob matching all batches."""
        return f"{self.folder}/rows/batch_{batch_id}"

    def rows(self) -> DataFrame:
        """Read all rows ingested so far."""
        committed_paths = map(self.parts, range(self._files.next_batch()))
        return nullify_non_finite(
            self.spark.read.schema(self.dataset.schema).parquet(*committed_paths)
        )

    @temporary_work()
    def take_new_rows(self, min_parts: int = 1) -> None:
        """Ingest new files and rows appended to known files into at least `min_parts` part files.

        Unchanged files are skipped. Raises InputChangedError without ingesting anything if a known
        file no longer starts with the rows previously ingested from it.
        """
        changed_files_df = materialize(self._changed_files())
        # Collecting the paths is safe: Spark lists a dataset's files on the driver anyway.
        paths = [
            _escape_glob(path) for (path,) in changed_files_df.select("path").collect()
        ]
        if not paths:
            return
        df = self._read(paths)
        row_hash = xxhash64(RECORD, to_json(struct(*map(named, df.drop(FILE).columns))))
        df = lookup_join(
            df, changed_files_df.select(FILE, "_taken"), [FILE], spread_by=RECORD
        )
        manifest_updates_df = self._progress(changed_files_df, df, row_hash)

        ingested_count = self._files.read().agg(zeroifnull(F.sum("records"))).first()[0]
        new_df = with_source_sequence(
            df.filter(~_is_ingested()).drop("_taken"),
            self.dataset,
            after=ingested_count,
        )
        conformed_df = with_missing_columns(new_df, self.dataset.types).select(
            *self.dataset.types
        )
        new_count = manifest_updates_df.agg(
            F.sum(col("records") - col("_taken"))
        ).first()[0]
        writer = conformed_df.write.option(
            "maxRecordsPerFile", self._part_size(new_count, min_parts)
        )
        # Commit the manifest last so that an interrupted run can simply be retried.
        batch_id = self._files.next_batch()
        writer.parquet(self.parts(batch_id), mode="overwrite")
        self._files.write(manifest_updates_df, batch_id)

    def _changed_files(self) -> DataFrame:
        """List files that are new or changed in size or mtime. `_taken` counts ingested rows."""
        source_files_df = self.spark.read.load(self.source, "binaryFile").selectExpr(
            "path",
            f"_metadata.file_path AS {FILE}",
            "length",
            "modificationTime AS modified",
        )
        manifest_df = self._files.read()
        ingested_df = manifest_df.selectExpr(
            FILE, "records AS _taken", "digest AS taken_digest"
        )
        changed_files_df = source_files_df.join(
            manifest_df, [FILE, "length", "modified"], "left_anti"
        )
        return changed_files_df.join(ingested_df, FILE, "left").fillna(0, ["_taken"])

    def _read(self, paths: list[str]) -> DataFrame:
        if self.source.endswith(".csv"):
            return read_csv_files(self.spark, paths, self.dataset)
        df = self.spark.read.schema(self.dataset.schema).parquet(*paths)
        position_cols = {
            FILE: col("_metadata.file_path"),
            RECORD: col("_metadata.row_index") + 1,
        }
        return df.withColumns(position_cols)

    def _progress(
        self, changed_files_df: DataFrame, df: DataFrame, row_hash: Column
    ) -> DataFrame:
        """Verify that ingested rows are unchanged and return the updated manifest entries."""
        file_stats_df = df.groupBy(FILE).agg(
            count("*").alias("records"),
            bit_xor(row_hash).alias("digest"),
            bit_xor(when(_is_ingested(), row_hash)).alias("old_digest"),
        )
        manifest_updates_df = materialize(
            changed_files_df.join(file_stats_df, FILE, "left").fillna(0, ["records"])
        )
        if rewritten_file := manifest_updates_df.filter(
            "old_digest IS DISTINCT FROM taken_digest"
        ).first():
            raise InputChangedError(
                f"{rewritten_file.path} has changed in rows that are loaded already; "
                "restore it, or start again with a new output folder"
            )
        return manifest_updates_df

    def _part_size(self, row_count: int, min_parts: int) -> int:
        max_rows_per_file = math.ceil(row_count / min_parts)
        rows_per_task = math.ceil(
            max_rows_per_file / self.spark.sparkContext.defaultParallelism
        )
        return min(max(rows_per_task, _MIN_PARTITION_SIZE), max_rows_per_file)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _is_ingested() -> Column:
    return col(RECORD) <= col("_taken")


def read_with_arrival_order(raw: RawData, name: str, folder: str) -> DataFrame:
    """Read an input with `src_seq` in arrival order across runs. CSV is staged in `folder`."""
    if not raw.path(name).endswith(".csv"):
        return raw[name]
    staged_input = StagedInput(raw, name, folder)
    staged_input.take_new_rows()
    return staged_input.rows()
