"""Jobs that compare the funds within each fund house."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fundspark.analytics import fund_ranges
from fundspark.analytics.cleaning import deduplicate_fund_master, get_nav_observations
from fundspark.analytics.holdings import get_latest_holdings
from fundspark.sources.folders import resolve_output_folder
from fundspark.sources.raw import RawData
from fundspark.sources.sinks import save_csv


def return_correlation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: Sequence[int] = (),
) -> DataFrame:
    """Compute pairwise return correlations within each fund house.

    If `codes` is given, also save the correlation matrix of those funds as CSV.
    """
    raw = RawData(spark, data_dir)
    observations = get_nav_observations(raw["nav_history"])
    if codes:
        matrix = fund_ranges.correlation_matrix(observations, codes)
        save_csv(matrix, resolve_output_folder(spark, out_dir), "correlation_matrix")
    return fund_ranges.compute_house_correlations(
        observations, deduplicate_fund_master(raw["fund_master"])
    )


def fund_correlation_groups(
    spark: SparkSession, data_dir: str, min_days: int = 60, min_correlation: float = 0.9
) -> DataFrame:
    """Cluster highly correlated funds within each fund house to identify redundant products."""
    raw = RawData(spark, data_dir)
    observations = get_nav_observations(raw["nav_history"])
    funds = deduplicate_fund_master(raw["fund_master"])
    return fund_ranges.cluster_correlated_funds(
        observations, funds, min_days, min_correlation
    )


def portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdings overlap of each pair of funds within a fund house."""
    raw = RawData(spark, data_dir)
    holdings = get_latest_holdings(raw["portfolio_holdings"])
    return fund_ranges.compute_holdings_overlap(
        holdings, deduplicate_fund_master(raw["fund_master"])
    )


def fund_range_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fund counts, fees and AUM by house, category and risk grade, with all subtotals."""
    raw = RawData(spark, data_dir)
    return fund_ranges.summarize_fund_ranges(
        deduplicate_fund_master(raw["fund_master"]), raw["scheme_performance"]
    )
