"""Jobs that clean the raw data and load or update the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fundspark.analytics import cleaning
from fundspark.sources.folders import resolve_output_folder
from fundspark.sources.raw import RawData
from fundspark.sources.sinks import record_metrics, save_table
from fundspark.warehouse import incremental
from fundspark.warehouse.investor_history import build_investor_versions
from fundspark.warehouse.refresh import (
    StarLoader,
    open_mart,
    refresh_warehouse,
    save_cleaned,
)


def nav_history_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and forward-fill raw NAV history into a daily series per fund, and save it as CSV."""
    cleaned = cleaning.clean_nav_history(RawData(spark, data_dir)["nav_history"])
    return save_cleaned(cleaned, resolve_output_folder(spark, out_dir), "nav_history")


def transactions_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate transactions, standardise their type and KYC status, and save them as CSV."""
    cleaned = cleaning.clean_transactions(
        RawData(spark, data_dir)["investor_transactions"]
    )
    return save_cleaned(
        cleaned, resolve_output_folder(spark, out_dir), "investor_transactions"
    )


def performance_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast performance metrics to numeric, flag anomalous returns and fees, and save as CSV."""
    cleaned = cleaning.clean_performance(
        RawData(spark, data_dir).as_stored("scheme_performance")
    )
    return save_cleaned(
        cleaned, resolve_output_folder(spark, out_dir), "scheme_performance"
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw data, rebuild and validate the star schema, and run the standard reports."""
    return refresh_warehouse(
        RawData(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def _create_loader(
    spark: SparkSession, data_dir: str, out_dir: str | None, *facts: str
) -> StarLoader:
    return StarLoader(
        RawData(spark, data_dir), resolve_output_folder(spark, out_dir), facts
    )


def _load_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    """Load a fact table and record its source-to-target row reconciliation."""
    loader = _create_loader(spark, data_dir, out_dir, name)
    fact = loader.table(name)
    record_metrics(loader.summary(name), f"{loader.folder}/load_summaries", name)
    return fact.drop("year")


def dim_fund_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fund dimension.

    Fund master rows that conflict with the first row for their AMFI code are quarantined.
    """
    return _create_loader(spark, data_dir, out_dir).table("dim_fund")


def dim_date_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from all NAV, transaction and AUM report dates."""
    return _create_loader(spark, data_dir, out_dir).table("dim_date")


def fact_nav_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the forward-filled daily NAVs with surrogate keys."""
    return _load_fact(spark, data_dir, out_dir, "fact_nav")


def fact_transactions_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cleaned transactions with surrogate keys."""
    return _load_fact(spark, data_dir, out_dir, "fact_transactions")


def fact_performance_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the cleaned performance metrics and their flags with surrogate keys."""
    return _load_fact(spark, data_dir, out_dir, "fact_performance")


def fact_aum_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load fund house AUM reports, quarantining rows without a date or scheme count."""
    return _load_fact(spark, data_dir, out_dir, "fact_aum")


def dim_investor_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 investor dimension, tracking location, demographic and KYC changes."""
    versions = build_investor_versions(open_mart(spark, data_dir).transactions())
    return save_table(versions, resolve_output_folder(spark, out_dir), "dim_investor")


def dim_fund_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert new fund master rows into the current fund dimension, keeping fund IDs stable."""
    table = incremental.current_funds_table(
        spark, resolve_output_folder(spark, out_dir)
    )
    raw = RawData(spark, data_dir)
    for batch in incremental.iter_pending_batches(raw, "fund_master", table, batches):
        incremental.merge_fund_updates(table, batch, table.next_batch())
    return table.read().select(
        "fund_id",
        "amfi_code",
        "scheme_name",
        "fund_house",
        "expense_ratio_pct",
        "fund_manager",
        col("risk_category").alias("risk_grade"),
        "last_src_seq",
        "change_count",
    )


def nav_incremental_fill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge new NAV rows into the forward-filled table, recomputing days affected by late data."""
    table = incremental.daily_nav_table(spark, resolve_output_folder(spark, out_dir))
    raw = RawData(spark, data_dir)
    for batch in incremental.iter_pending_batches(raw, "nav_history", table, batches):
        incremental.merge_nav_rows(table, batch, table.next_batch())
    return table.read().drop("carried_until")


def nav_payload_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched NAVs into the stored history, inserting new dates and updating restated ones."""
    raw = RawData(spark, data_dir)
    table = incremental.merged_prices_table(
        spark, resolve_output_folder(spark, out_dir)
    )
    for batch in incremental.iter_pending_batches(raw, "nav_history", table):
        incremental.merge_history(table, cleaning.get_nav_observations(batch))
    for responses in incremental.iter_pending_batches(
        raw, "nav_payloads", table, any_order=True
    ):
        incremental.merge_responses(table, responses)
    return incremental.read_merged_prices(table)
