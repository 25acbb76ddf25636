"""Data quality jobs that profile and validate the raw data before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fundspark.analytics import profiling
from fundspark.operators.rows import union_all
from fundspark.plans.ingestion import nav_fetch_ingest
from fundspark.sources.folders import resolve_output_folder
from fundspark.sources.raw import RawData
from fundspark.warehouse import quality_report
from fundspark.warehouse.integrity import (
    check_exported_star,
    check_keys,
    check_raw_keys,
)
from fundspark.warehouse.refresh import open_warehouse, find_latest_release

CLEANED_DATASETS = ("nav_history", "investor_transactions", "scheme_performance")


def ingest_quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fetch_nav: bool = False,
) -> DataFrame:
    """Profile the ten raw datasets, write a JSON report, and return its counts as rows.

    If `fetch_nav` is set, also ingest the raw NAV responses. Their statuses are included in the
    report and saved alongside it.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    statuses = nav_fetch_ingest(spark, data_dir, output_folder) if fetch_nav else None
    report = quality_report.build_report(RawData(spark, data_dir), statuses)
    return quality_report.extract_report_counts(
        quality_report.save_report(report, output_folder)
    )


def column_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's data type and null count for the raw tables in `CLEANED_DATASETS`."""
    raw = RawData(spark, data_dir)
    return union_all(
        *(
            profiling.profile_nulls(raw.as_stored(name)).select(
                lit(name).alias("table_name"), "*"
            )
            for name in CLEANED_DATASETS
        )
    )


def metric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range and missing values of each source performance metric."""
    return profiling.profile_metric_ranges(
        RawData(spark, data_dir).as_stored("scheme_performance")
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the NAVs and transaction amounts that are zero or negative."""
    raw = RawData(spark, data_dir)
    return profiling.count_rule_violations(
        raw["nav_history"], raw["investor_transactions"]
    )


def domain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for raw transaction type and KYC status, to review the cleaning rules."""
    ledger = RawData(spark, data_dir)["investor_transactions"]
    return profiling.count_column_values(ledger, ["transaction_type", "kyc_status"])


def master_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fund houses, categories, risk grades and codes in the fund master."""
    return profiling.master_summary(RawData(spark, data_dir).as_stored("fund_master"))


def code_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fund codes between the fund master and the NAV history.

    Raises FileNotFoundError if either table is missing, and ValueError if it has no code column.
    """
    raw = RawData(spark, data_dir)
    return profiling.code_reconcile(
        raw.as_stored("fund_master"), raw.as_stored("nav_history")
    )


def nav_fill_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the NAV rows dropped by cleaning and the days added by forward fill, per fund."""
    return profiling.audit_forward_fill(RawData(spark, data_dir)["nav_history"])


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that would violate the warehouse's unique and foreign keys if loaded."""
    return check_raw_keys(RawData(spark, data_dir))


def warehouse_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of a stored star schema's 14 primary, unique and foreign key constraints.

    Checks the warehouse published in `data_dir`, falling back to the three exported `star_` tables
    in that directory.
    """
    if find_latest_release(spark, data_dir):
        return check_keys(open_warehouse(spark, data_dir))
    return check_exported_star(RawData(spark, data_dir))
