"""Parquet tables with idempotent, restartable batch writes.

Each batch writes to its own folder and then adds a commit marker. Readers see only committed
batches. On retry, an interrupted batch is rewritten and a committed one is skipped. Data is never
modified in place. Batch IDs must increase, and a table supports one writer at a time: an instance
sees the batches committed before it was created, plus its own writes.
"""

import json
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set, lit, year
from pyspark.sql.types import LongType, StructField, StructType

from fundspark.operators.joins import join_group_aggregates
from fundspark.operators.parts import (
    repartition_by_key,
    repartition_by_range,
    needs_repartition,
)
from fundspark.operators.rows import is_broadcastable, last_per_key
from fundspark.sources.folders import (
    exists,
    list_folder_numbers,
    read_text_file,
    write_marker,
    write_text_file,
)

_BATCH_COLUMN = "_batch"
_BATCH_PREFIX = "batch_"
_COMMIT_MARKER = "_FINISHED"
_LIVE_BATCHES_FILE = "_LIVE"
_MONTH_COLUMN = "month"
# Placeholder month for tables that are not partitioned by month.
_DEFAULT_PARTITION = 0


class AppendTable:
    """An append-only table written in batches."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._last_batch = next(
            filter(self._is_finished, reversed(self._started())), None
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None for a new table."""
        return self._last_batch

    def next_batch(self) -> int:
        """Return the next batch ID, for callers that don't track their own."""
        return 0 if self._last_batch is None else self._last_batch + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether `batch_id` or a later batch has been committed."""
        return self._last_batch is not None and batch_id <= self._last_batch

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write and commit `rows` as the given batch, unless it is already committed."""
        if not self.has_batch(batch_id):
            batch_df = rows.select(
                *self.schema.names, lit(batch_id).cast("bigint").alias(_BATCH_COLUMN)
            )
            self._store(batch_df, batch_id)
            write_marker(self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}")
            self._last_batch = batch_id

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read_batches(self._started())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by one committed batch."""
        return self._read_batches([batch_id])

    def read_from(self, start_batch_id: int) -> DataFrame:
        """Read the rows written by `start_batch_id` and all later batches."""
        return self._read_batches(
            batch_id for batch_id in self._started() if batch_id >= start_batch_id
        )

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.parquet(self._folder(batch_id), mode="overwrite")

    def _read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        return self._scan(
            list(map(self._folder, filter(self._is_finished, batch_ids)))
        ).drop(_BATCH_COLUMN)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not folders:
            # limit(0) tells Catalyst that the relation is empty, so it can eliminate joins with it.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _started(self) -> list[int]:
        return list_folder_numbers(self.spark, self.path, _BATCH_PREFIX)

    def _is_finished(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self._folder(batch_id)}/{_COMMIT_MARKER}")

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    A batch writes only the rows it changes. If `by_month` names a date column in the key, rows are
    partitioned by month and readers can prune partitions. Once a partition (or an unpartitioned
    table) spans `snapshot_every` batches, the next batch compacts it into a full snapshot. Each
    batch writes a manifest of the live folders; all others can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        snapshot_every: int = 20,
        by_month: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = key
        self.snapshot_every = snapshot_every
        self.by_month = by_month

    def months_of(self, rows: DataFrame) -> list[int]:
        """Collect the month partitions (yyyymm) of `rows`. The date range bounds the list size."""
        return rows.agg(collect_set(self._month())).first()[0]

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the latest row for each key, optionally only from the given months."""
        return self._current(self._live(months)).select(*self.schema.names)

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """Read the latest row for each key in `keys`, scanning only the matching partitions."""
        live_batches = self._live(self.months_of(keys) if self.by_month else None)
        matched_df = self._scan_live(live_batches).join(
            keys, list(self.key), "left_semi"
        )
        return last_per_key(matched_df, self.key, _BATCH_COLUMN).select(
            *self.schema.names
        )

    def versions(self, months: Collection[int] | None = None) -> DataFrame:
        """Read without deduplicating, which avoids a shuffle but may include superseded rows."""
        return self._scan_live(self._live(months)).drop(_BATCH_COLUMN)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return last_per_key(
            repartition_by_key(versions_df, *self.key), self.key, _BATCH_COLUMN
        )

    def _current(self, live_batches: dict[int, list[int]]) -> DataFrame:
        base_df = self._scan_live(
            {month: batch_ids[:1] for month, batch_ids in live_batches.items()}
        )
        if all(len(batch_ids) == 1 for batch_ids in live_batches.values()):
            return base_df
        changes_df = self._scan_live(
            {month: batch_ids[1:] for month, batch_ids in live_batches.items()}
        )
        if not is_broadcastable(changes_df) or is_broadcastable(base_df):
            return self._latest(base_df.union(changes_df))
        # Few changes to a large table: broadcast the changed keys to avoid shuffling the base rows.
        changed_keys_df = broadcast(changes_df.select(*self.key))
        unchanged_df = join_group_aggregates(
            base_df, changed_keys_df, self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            last_per_key(changes_df, self.key, _BATCH_COLUMN)
        )

    def _store(self, rows: DataFrame, batch_id: int) -> None:
        live_batches, folder = self._live(), self._folder(batch_id)
        to_compact = {
            month: live_batches.pop(month)
            for month in list(live_batches)
            if len(live_batches[month]) >= self.snapshot_every
        }
        if to_compact:
            rows = self._latest(rows.unionByName(self._scan_live(to_compact)))
        if self.by_month:
            writer = self._in_months(rows).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(folder, mode="overwrite", partitionBy=_MONTH_COLUMN)
            written_months = list_folder_numbers(
                self.spark, folder, f"{_MONTH_COLUMN}="
            )
        else:
            super()._store(rows, batch_id)
            written_months = [_DEFAULT_PARTITION]
        live_batches |= {
            month: [*live_batches.get(month, []), batch_id] for month in written_months
        }
        write_text_file(
            self.spark,
            f"{folder}/{_LIVE_BATCHES_FILE}",
            json.dumps(list(live_batches.items())),
        )

    def _in_months(self, rows: DataFrame) -> DataFrame:
        """Add the month column and repartition so that each task writes to few month folders."""
        with_month_df = rows.withColumn(_MONTH_COLUMN, self._month())
        if needs_repartition(with_month_df):
            return repartition_by_range(with_month_df, _MONTH_COLUMN, *self.key)
        return with_month_df.hint("rebalance", _MONTH_COLUMN)

    def _live(self, months: Collection[int] | None = None) -> dict[int, list[int]]:
        """Return the live batch IDs for each month partition, oldest first."""
        if self._last_batch is None:
            return {}
        manifest = read_text_file(
            self.spark, f"{self._folder(self._last_batch)}/{_LIVE_BATCHES_FILE}"
        )
        return {
            month: batch_ids
            for month, batch_ids in json.loads(manifest)
            if months is None or month in months
        }

    def _scan_live(self, live_batches: dict[int, list[int]]) -> DataFrame:
        def get_partition_path(batch_id: int, month: int) -> str:
            return self._folder(batch_id) + (
                f"/{_MONTH_COLUMN}={month}" if self.by_month else ""
            )

        return self._scan(
            [
                get_partition_path(batch_id, month)
                for month, batch_ids in live_batches.items()
                for batch_id in batch_ids
            ]
        )

    def _month(self) -> Column:
        return year(self.by_month) * 100 + F.month(self.by_month)
