"""Exactly-once ingestion of landed price responses and ledger files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bitwise_not,
    coalesce,
    col,
    greatest,
    to_json,
    transform,
    when,
)

from fundspark.analytics.cleaning import INVESTOR_ATTRIBUTES
from fundspark.analytics.deliveries import parse_delivered_transactions
from fundspark.operators.joins import salted_join, with_group_aggregates
from fundspark.operators.ordering import (
    with_running_aggregates,
    assign_key_blocks,
    max_before,
)
from fundspark.operators.rows import with_missing_columns
from fundspark.sources.batch_tables import AppendTable, UpsertTable
from fundspark.sources.csv_text import parse_files
from fundspark.sources.folders import materialize, temporary_work
from fundspark.sources.payloads import NO_DATA_ARRAY, parse_responses
from fundspark.sources.schemas import DATASETS
from fundspark.sources.sinks import save_table

_OUTCOME_COLUMNS = ("size", "reason", "detail")


def scheme_store(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the upsert table of raw JSON `records`, holding one response per scheme."""
    schema = "amfi_code bigint, fetch_id bigint, records array<string>"
    return UpsertTable(spark, f"{folder}/scheme_histories", schema, ["amfi_code"])


def _parse_outcomes(responses: DataFrame) -> DataFrame:
    return parse_responses(responses).withColumn(
        "size", array_size("records").cast("bigint")
    )


def _derive_statuses(outcomes: DataFrame, refresh_code: int | None) -> DataFrame:
    """Derive statuses in fetch order. `earlier_id` is the fetch ID stored by a previous run."""
    fetch_id = col("fetch_id")
    earlier_id = col("earlier_id")
    valid_id = when(col("size").isNotNull(), fetch_id)
    id_bounds = {"first_good": F.min(valid_id), "last_good": F.max(valid_id)}
    is_refresh = col("amfi_code").eqNullSafe(refresh_code)
    stored_id = when(is_refresh, greatest(earlier_id, "last_good")).otherwise(
        coalesce(earlier_id, "first_good")
    )
    status = (
        when(~is_refresh & (earlier_id.isNotNull() | (fetch_id > stored_id)), "exists")
        .when(valid_id.isNotNull(), "saved")
        .when(col("reason") == NO_DATA_ARRAY, "no_data")
        .otherwise("error")
    )
    return with_group_aggregates(
        outcomes, ["amfi_code"], id_bounds, spread_by="fetch_id"
    ).select(
        "fetch_id",
        "amfi_code",
        status.alias("status"),
        when(status == "saved", col("size")).alias("row_count"),
        fetch_id.eqNullSafe(stored_id).alias("in_store"),
        "http_status",
        *(
            when(status != "exists", col(name)).alias(name)
            for name in ("reason", "detail")
        ),
    )


def preview_response_statuses(
    responses: DataFrame, refresh_code: int | None
) -> DataFrame:
    """Dry-run `ingest_responses` against an empty store and return the statuses."""
    outcomes = materialize(_parse_outcomes(responses).drop("records"))
    return _derive_statuses(
        with_missing_columns(outcomes, {"earlier_id": "bigint"}), refresh_code
    )


def ingest_responses(
    store: UpsertTable, responses: DataFrame, refresh_code: int | None
) -> DataFrame:
    """Upsert each scheme's first valid response (latest for `refresh_code`) and return statuses.

    The status is `saved`, `no_data` or `error`; the last two include a `reason`. Once a scheme is
    stored, by this run or a previous one, its later responses are marked `exists` unless its code
    is `refresh_code`. Responses are selected by ID only. Each body is parsed at most once, and is
    skipped if a previous run stored its scheme and that scheme is not being refreshed.
    """
    stored = store.read().selectExpr("amfi_code", "fetch_id AS earlier_id")
    requests = responses.select("fetch_id", "amfi_code", "http_status")
    requests = salted_join(
        requests, stored, ["amfi_code"], "left", spread_by="fetch_id"
    )
    should_skip = col("earlier_id").isNotNull() & ~col("amfi_code").eqNullSafe(
        refresh_code
    )
    parsed = _parse_outcomes(
        responses.join(requests.filter(should_skip), "fetch_id", "left_anti")
    )
    records_json = transform("records", lambda record: to_json(record))
    parsed = materialize(parsed.withColumn("records", records_json))

    outcomes = requests.join(
        parsed.select("fetch_id", *_OUTCOME_COLUMNS), "fetch_id", "left"
    )
    statuses = materialize(_derive_statuses(outcomes, refresh_code))
    existing_ids = stored.selectExpr("earlier_id AS fetch_id")
    to_upsert = statuses.filter("in_store").join(existing_ids, "fetch_id", "left_anti")
    store.write(parsed.join(to_upsert, "fetch_id", "left_semi"), store.next_batch())
    return statuses


def save_statuses(statuses: DataFrame, folder: str) -> DataFrame:
    """Overwrite the `<folder>/fetch_statuses` table, stored alongside the quality report."""
    return save_table(statuses, folder, "fetch_statuses")


def get_failed_fetches(statuses: DataFrame) -> DataFrame:
    """Return failed fetches, with the scheme's next saved fetch ID, if any, as `recovered_by`."""
    # Bitwise NOT reverses the ID order, so the next saved fetch is the max over preceding rows.
    with_sort_key = statuses.filter("status != 'exists'").withColumn(
        "age", bitwise_not("fetch_id")
    )
    with_blocks, blocks = assign_key_blocks(with_sort_key, "age")
    next_saved = {"saved": max_before(when(col("status") == "saved", col("age")))}
    with_next_saved = with_running_aggregates(
        with_blocks, next_saved, ["age"], ["amfi_code"], blocks
    )
    output_columns = [
        "fetch_id",
        "amfi_code",
        "http_status",
        "status",
        "reason",
        "detail",
    ]
    recovered_by = bitwise_not("saved").alias("recovered_by")
    return with_next_saved.filter("status != 'saved'").select(
        *output_columns, recovered_by
    )


def processed_files_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the log of processed ledger files. Unreadable files keep their text and `problem`."""
    schema = "file_id bigint, problem string, file_text string"
    return AppendTable(spark, f"{folder}/delivered_files", schema)


def delivered_ledger_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table of cleaned delivered transactions, with their file ID and record number."""
    attributes = ", ".join(
        f"{name} {dtype}" for name, dtype in INVESTOR_ATTRIBUTES.items()
    )
    schema = f"""file_id bigint, record_no bigint, investor_id string, transaction_date date,
        amfi_code bigint, transaction_type string, amount_inr double, kyc_status string,
        {attributes}"""
    return AppendTable(spark, f"{folder}/delivered_transactions", schema)


@temporary_work()
def load_ledger_files(landed: DataFrame, folder: str) -> DataFrame:
    """Append transactions from unprocessed ledger files and return the full table.

    The processed-files log is written last, with the same batch number as the ledger. If a run
    stops before that write, the next run skips files found in ledger batches newer than the log.
    """
    spark = landed.sparkSession
    ledger = delivered_ledger_table(spark, folder)
    processed_files = processed_files_table(spark, folder)
    files = landed.filter(
        col("file_name") == DATASETS["investor_transactions"].file_name
    )
    new_files = files.join(processed_files.read(), "file_id", "left_anti")
    # Compute a lower bound from the IDs alone, so the scan can skip the text of older files.
    min_new_file_id = new_files.agg(F.min("file_id")).first()[0]
    if min_new_file_id is not None:
        new_files = new_files.filter(col("file_id") >= min_new_file_id)
        parsed = parse_files(new_files.withColumn("original", col("file_text")))
        rejected_text = when(col("problem").isNotNull(), col("original"))
        parsed = materialize(
            parsed.withColumn("file_text", rejected_text).drop("original")
        )

        already_loaded = (
            ledger.read_from(processed_files.next_batch()).select("file_id").distinct()
        )
        batch = ledger.next_batch()
        ledger.write(
            parse_delivered_transactions(
                parsed.join(already_loaded, "file_id", "left_anti")
            ),
            batch,
        )
        processed_files.write(parsed, batch)
    return ledger.read()
