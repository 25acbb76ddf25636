"""Jobs that ingest NAV responses and delivered CSV files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.analytics import deliveries
from fundspark.sources.folders import resolve_output_folder
from fundspark.sources.payloads import flatten_responses
from fundspark.sources.raw import RawData
from fundspark.warehouse import landing


def _read_responses(
    spark: SparkSession, data_dir: str, designated: int | None
) -> tuple[DataFrame, int | None]:
    responses = RawData(spark, data_dir)["nav_payloads"]
    if designated is None:
        designated = responses.agg(F.min("amfi_code")).first()[0]
    return responses, designated


def nav_fetch_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    designated: int | None = None,
) -> DataFrame:
    """Ingest each scheme's fetched NAV history once and return a status for every response.

    The `designated` scheme (default: the lowest AMFI code) is refreshed on every successful
    response. Statuses are also saved, including the reason for each failure.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    store = landing.scheme_store(spark, output_folder)
    statuses = landing.ingest_responses(
        store, *_read_responses(spark, data_dir, designated)
    )
    return landing.save_statuses(statuses, output_folder).drop(
        "http_status", "reason", "detail"
    )


def nav_fetch_failures(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    designated: int | None = None,
) -> DataFrame:
    """Report each failed NAV fetch with its reason and the later fetch that recovered it.

    Replays all responses as an initial `nav_fetch_ingest` run would, and saves their statuses.
    """
    statuses = landing.preview_response_statuses(
        *_read_responses(spark, data_dir, designated)
    )
    return landing.get_failed_fetches(
        landing.save_statuses(statuses, resolve_output_folder(spark, out_dir))
    )


def nav_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw JSON NAV responses into typed rows, one per record."""
    records = flatten_responses(RawData(spark, data_dir)["nav_payloads"])
    return records.select("fetch_id", "position", "amfi_code", "nav_date", "nav")


def csv_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every delivery for the ten expected CSV files, and profile the readable ones."""
    return deliveries.build_delivery_catalog(RawData(spark, data_dir)["landed_files"])


def csv_date_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect date columns in the delivered files and flag those containing only valid dates."""
    return deliveries.profile_date_columns(RawData(spark, data_dir)["landed_files"])


def csv_dated_load(
    spark: SparkSession, data_dir: str, file_id: int | None = None
) -> DataFrame:
    """Load every field of the delivered files, parsing columns that contain only valid dates.

    If `file_id` is given, return only that file as a DataFrame with its original columns.
    """
    landed_files = RawData(spark, data_dir)["landed_files"]
    if file_id is None:
        return deliveries.parse_file_fields(landed_files)
    return deliveries.with_parsed_dates(deliveries.file_as_table(landed_files, file_id))


def csv_transactions_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each delivered ledger file once into a cleaned table, quarantining unreadable files."""
    landed_files = RawData(spark, data_dir)["landed_files"]
    return landing.load_ledger_files(
        landed_files, resolve_output_folder(spark, out_dir)
    )
