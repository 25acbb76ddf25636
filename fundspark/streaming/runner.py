"""Read raw inputs as streams and write them to batch tables with exactly-once semantics."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundspark.sources.batch_tables import UpsertTable
from fundspark.sources.folders import is_folder, resolve_output_folder, temporary_work
from fundspark.sources.intake import StagedInput
from fundspark.sources.raw import RawData, nullify_non_finite
from fundspark.sources.schemas import INPUTS

# Limits the work lost to an interruption, regardless of backlog size.
_MAX_FILES_PER_BATCH = 2000


class StreamRunner:
    """Runs one streaming query over the raw inputs in `data_dir`, writing to `<out_dir>/<name>`.

    Reusing the folder resumes from the checkpoint. The query ends once the backlog is processed,
    or runs until stopped if given a trigger interval such as `every="1 minute"`.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        out_dir: str | None,
        every: str | None,
    ):
        self.spark = spark
        self.raw = RawData(spark, data_dir)
        self.folder = f"{resolve_output_folder(spark, out_dir)}/{name}"
        self.every = every

    def read(
        self, dataset: str, columns: Sequence[str] = ("*",), min_batches: int = 3
    ) -> DataFrame:
        """Read the selected columns of a dataset as a stream.

        A folder of Parquet files is streamed in place. CSV files and single Parquet files go
        through `StagedInput`, which stages new rows only at the start of a run, so they do not
        support `every`. Without `every`, the backlog is split into `min_batches` or more batches.
        """
        schema = INPUTS[dataset].schema
        path = self.raw.path(dataset)
        if path.endswith(".csv") or not is_folder(self.spark, path):
            if self.every:
                raise ValueError(
                    f"Only a folder of Parquet files can be followed, not {path}"
                )
            staged_input = StagedInput(self.raw, dataset, f"{self.folder}/intake")
            staged_input.take_new_rows(min_parts=min_batches)
            path = staged_input.parts()
        max_files = _MAX_FILES_PER_BATCH
        if not self.every:
            file_count = len(self.spark.read.schema(schema).parquet(path).inputFiles())
            max_files = min(max_files, math.ceil(file_count / min_batches) or 1)
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files
        )
        return nullify_non_finite(reader.parquet(path).select(*columns))

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call `process_batch` on each micro-batch, then clean up any data it materialized.

        After a restart, Spark replays the unfinished batch with the same batch ID, which batch
        tables rely on for idempotent writes.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(temporary_work()(process_batch))
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/progress")
        )
        with _local_state_partitions(self.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(self, aggregate: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert a streaming aggregate's changed rows after each batch and return the stored table.

        No watermark is set, because late rows must always be counted. The state holds one row per
        key, so it is no larger than the table.
        """
        table = UpsertTable(self.spark, f"{self.folder}/table", aggregate.schema, key)

        def upsert_batch(changes: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # Consume the replayed batch: an aggregation commits its state only when evaluated.
                changes.write.format("noop").mode("overwrite").save()
            else:
                table.write(changes, batch_id)

        self.run(aggregate, upsert_batch)
        return table.read()


@contextmanager
def _local_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core in local mode, unless shuffle partitions are already set.

    Spark never coalesces state partitions, so the default commits 200 sets of files per batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    sc = spark.sparkContext
    if spark.conf.get(conf_key, None) or not sc.master.startswith("local"):
        yield
        return
    spark.conf.set(conf_key, sc.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
