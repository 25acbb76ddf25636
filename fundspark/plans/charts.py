"""Jobs that prepare data for the industry and NAV charts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundspark.analytics import charts, holdings
from fundspark.analytics.cleaning import deduplicate_fund_master, get_nav_observations
from fundspark.functions.parsing import to_month
from fundspark.sources.folders import resolve_output_folder
from fundspark.sources.raw import RawData
from fundspark.sources.sinks import save_csv, save_table, set_aside

MARKET_PHASES = {
    "Bull Run": ("2023-04-01", "2023-12-31"),
    "Correction": ("2024-09-01", "2024-11-30"),
}
MILESTONES = {
    "Online onboarding": "2021-06",
    "Fee reform": "2023-04",
    "Small-town drive": "2024-12",
}


def category_month_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the dense net inflow grid for a heat map and save it, with a CSV pivoted by month."""
    output_folder = resolve_output_folder(spark, out_dir)
    grid = charts.build_inflow_grid(RawData(spark, data_dir)["category_inflows"])
    saved_grid = save_table(grid, output_folder, "inflow_grid")
    save_csv(charts.pivot_inflow_grid(saved_grid), output_folder, "inflow_grid_wide")
    return saved_grid


def month_category_matrix(
    spark: SparkSession, data_dir: str, categories: Sequence[str] = charts.FUND_STYLES
) -> DataFrame:
    """Pivot monthly net inflows to one column per category, rejecting ambiguous cells."""
    return charts.pivot_inflows_by_category(
        RawData(spark, data_dir)["category_inflows"], categories
    )


def nav_regimes(
    spark: SparkSession,
    data_dir: str,
    phases: Mapping[str, Sequence[str]] = MARKET_PHASES,
) -> DataFrame:
    """Label each NAV observation with its market regime."""
    return charts.label_market_regimes(
        get_nav_observations(RawData(spark, data_dir)["nav_history"]), phases
    )


def aum_by_house_year(
    spark: SparkSession, data_dir: str, highlight: str | None = None
) -> DataFrame:
    """Compute mean AUM by fund house and year, with one house highlighted."""
    return charts.aum_by_house_year(
        RawData(spark, data_dir)["aum_by_fund_house"], highlight
    )


def sip_inflow_peak(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the industry's peak monthly SIP inflow, quarantining rows with an invalid month."""
    inflows = RawData(spark, data_dir)["monthly_sip_inflows"]
    invalid_rows = inflows.filter(to_month("inflow_month").isNull())
    set_aside(
        invalid_rows, resolve_output_folder(spark, out_dir), "monthly_sip_inflows"
    )
    return charts.flag_sip_peak(inflows)


def folio_milestones(
    spark: SparkSession, data_dir: str, milestones: Mapping[str, str] = MILESTONES
) -> DataFrame:
    """Return the industry's folio count time series, labelled with milestones by month."""
    return charts.label_milestones(
        RawData(spark, data_dir)["industry_folio_count"], milestones
    )


def sector_allocation(
    spark: SparkSession, data_dir: str, category: str = "Equity"
) -> DataFrame:
    """Aggregate sector weights across all funds in a category."""
    raw = RawData(spark, data_dir)
    funds = deduplicate_fund_master(raw["fund_master"])
    return holdings.sector_allocation(raw["portfolio_holdings"], funds, category)


def nav_wide(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: Sequence[int] = (),
) -> DataFrame:
    """Pivot NAVs into a date-by-fund panel for each fund house.

    If `codes` is given, also save a CSV with one column per code.
    """
    raw = RawData(spark, data_dir)
    observations = get_nav_observations(raw["nav_history"])
    if codes:
        save_csv(
            charts.nav_panel(observations, codes),
            resolve_output_folder(spark, out_dir),
            "nav_panel",
        )
    return charts.build_house_nav_panels(
        observations, deduplicate_fund_master(raw["fund_master"])
    )
