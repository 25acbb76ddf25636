"""Standard reports, dashboard datasets and KPI measures.

`data_dir` is either a folder of raw inputs or the folder of a published warehouse.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fundspark.operators.rows import union_all
from fundspark.session import run_concurrently
from fundspark.sources.folders import resolve_output_folder
from fundspark.sources.sinks import save_csv
from fundspark.warehouse import reports
from fundspark.warehouse.kpis import (
    MEASURES,
    TRANSACTION_MEASURES,
    Filters,
    compute_kpis,
)
from fundspark.warehouse.refresh import open_mart

# Maps each dashboard page to its report function and its label, value, risk and size columns.
_DASHBOARD_PAGES = {
    "aum_trend": (reports.industry_aum_trend, ["aum_date", "total_aum"]),
    "risk_return": (
        reports.risk_return_points,
        ["scheme_name", "return_3yr_pct", "std_dev_ann_pct", "size"],
    ),
    "top_states": (reports.top_states_by_amount, ["state", "total_amount"]),
    "sip_trend": (reports.monthly_sip_trend, ["period", "sip_amount"]),
}


def top_funds_by_aum(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the largest funds by assets under management (AUM)."""
    return reports.top_funds_by_aum(open_mart(spark, data_dir), count)


def monthly_avg_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average NAV per scheme and month, including weekends and holidays."""
    return reports.monthly_avg_nav(open_mart(spark, data_dir))


def sip_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly SIP totals and their year-over-year growth."""
    return reports.sip_yoy_growth(open_mart(spark, data_dir))


def tx_by_state(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the states with the most transactions."""
    return reports.tx_by_state(open_mart(spark, data_dir), count)


def low_expense_funds(
    spark: SparkSession, data_dir: str, below_pct: float = 1.0
) -> DataFrame:
    """Return all funds with an expense ratio below `below_pct`, lowest first."""
    return reports.low_expense_funds(open_mart(spark, data_dir), below_pct)


def top_funds_by_return(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the funds with the highest reported three-year return."""
    return reports.top_funds_by_return(open_mart(spark, data_dir), count)


def tx_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count, total amount and average amount by gender."""
    return reports.tx_by_gender(open_mart(spark, data_dir))


def expense_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average expense ratio by fund category."""
    return reports.expense_by_category(open_mart(spark, data_dir))


def kyc_by_city_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by city tier and KYC status."""
    return reports.kyc_by_city_tier(open_mart(spark, data_dir))


def top_tx_dates(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the dates with the highest total transaction amount."""
    return reports.top_tx_dates(open_mart(spark, data_dir), count)


def industry_aum_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total AUM across all fund houses for each reporting date."""
    return reports.industry_aum_trend(open_mart(spark, data_dir))


def risk_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's reported three-year return, volatility and size."""
    return reports.risk_return_points(open_mart(spark, data_dir))


def top_states_by_amount(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """Return the states with the highest total transaction amount."""
    return reports.top_states_by_amount(open_mart(spark, data_dir), count)


def monthly_sip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total SIP amount per month."""
    return reports.monthly_sip_trend(open_mart(spark, data_dir))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four dashboard datasets to CSV and return the union of their data points."""
    mart = open_mart(spark, data_dir)
    folder = f"{resolve_output_folder(spark, out_dir)}/dashboard"

    def refresh_page(chart: str) -> DataFrame:
        build_report, columns = _DASHBOARD_PAGES[chart]
        renames = dict(zip(columns, ("label", "value", "risk", "size")))
        page_df = save_csv(build_report(mart), folder, chart).select(
            lit(chart).alias("chart"), *columns
        )
        return page_df.withColumnsRenamed(renames).withColumn(
            "label", col("label").cast("string")
        )

    pages = run_concurrently(
        spark, {chart: partial(refresh_page, chart) for chart in _DASHBOARD_PAGES}
    )
    return union_all(*pages.values())


def kpi_cards(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Compute the twelve headline KPIs, by default over the whole warehouse."""
    return compute_kpis(open_mart(spark, data_dir), measures, by, where)


def kpi_by_category_year(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = ("category", "year"),
    where: Filters | None = None,
) -> DataFrame:
    """Compute KPIs by fund category and year. Each dimension slices only its related facts."""
    return compute_kpis(open_mart(spark, data_dir), measures, by, where)


def kpi_by_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction KPIs by city tier and type. Per-type totals cover the whole tier."""
    return compute_kpis(
        open_mart(spark, data_dir),
        TRANSACTION_MEASURES,
        ["city_tier", "transaction_type"],
    )
