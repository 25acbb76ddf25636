"""Jobs that analyse investors, their transactions and their portfolios.

Jobs that need only the transaction ledger also accept a published warehouse path as `data_dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from fundspark.analytics import accounts, flows, holdings, investors, portfolios
from fundspark.analytics.cleaning import get_nav_observations
from fundspark.sources.folders import materialize, resolve_output_folder
from fundspark.sources.raw import RawData
from fundspark.sources.sinks import save_csv, save_table
from fundspark.warehouse import star
from fundspark.warehouse.mart import RawMart
from fundspark.warehouse.refresh import open_mart


def _read_ledger(spark: SparkSession, data_dir: str, *fund_columns: str) -> DataFrame:
    return open_mart(spark, data_dir).transactions(*fund_columns)


def _read_ledger_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw = RawData(spark, data_dir)
    return RawMart(raw).transactions(), get_nav_observations(raw["nav_history"])


def _read_ledger_and_materialized_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ledger and NAV observations, materializing the NAVs for jobs that reuse them."""
    ledger, observations = _read_ledger_and_prices(spark, data_dir)
    return ledger, materialize(observations.drop("src_seq"))


def investor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of transactions by age group, by gender and by city tier."""
    return investors.compute_demographic_distribution(_read_ledger(spark, data_dir))


def sip_box_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of SIP amounts for each age group."""
    return investors.sip_box_stats_by_age(_read_ledger(spark, data_dir))


def approx_sip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper tail of SIP amounts per age group in a single pass."""
    return investors.sip_quantiles_by_age(_read_ledger(spark, data_dir))


def sip_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total SIP amount per state in ascending order."""
    return investors.sip_by_state(_read_ledger(spark, data_dir))


def investor_cohorts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group investors by first transaction year and save each cohort's amounts and top fund."""
    raw = RawData(spark, data_dir)
    fund_ids = star.fund_ids(star.dim_fund(raw["fund_master"]))
    cohorts = investors.summarize_yearly_cohorts(RawMart(raw).transactions(), fund_ids)
    return save_csv(cohorts, resolve_output_folder(spark, out_dir), "investor_cohorts")


def sip_continuity_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_sips: int = investors.MIN_SIPS,
    max_gap_days: int = investors.MAX_GAP_DAYS,
) -> DataFrame:
    """Save a continuity report for regular SIP investors, flagging those with long payment gaps."""
    report = investors.compute_sip_continuity(
        _read_ledger(spark, data_dir), min_sips, max_gap_days
    )
    return save_csv(
        report, resolve_output_folder(spark, out_dir), "sip_continuity_report"
    )


def sip_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly SIP cohort for each subsequent month."""
    return investors.compute_sip_retention(_read_ledger(spark, data_dir))


def fund_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each fund's monthly purchases, redemptions, net flow and cumulative net flow."""
    return flows.aggregate_monthly_flows(_read_ledger(spark, data_dir, "amfi_code"))


def fund_sip_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast SIP inflows for the next `horizon` months using a per-fund linear trend."""
    return flows.forecast_sip_inflows(
        _read_ledger(spark, data_dir, "amfi_code"), horizon
    )


def approx_active_investors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save mergeable sketches per fund and month and roll them up to estimate active investors."""
    sketches = flows.build_investor_sketches(_read_ledger(spark, data_dir, "amfi_code"))
    saved_sketches = save_table(
        sketches, resolve_output_folder(spark, out_dir), "investor_sketches"
    )
    return flows.estimate_active_investors(saved_sketches)


def transaction_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each transaction to fund units using the NAV as of the transaction date."""
    return accounts.price_transactions(*_read_ledger_and_prices(spark, data_dir))


def investor_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each investor's position in each fund at the fund's latest NAV."""
    ledger, observations = _read_ledger_and_materialized_prices(spark, data_dir)
    return accounts.positions(
        accounts.priced_trades(ledger, observations), observations
    )


def redemption_gains_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the realised gain on each redemption using FIFO lot matching."""
    ledger, observations = _read_ledger_and_prices(spark, data_dir)
    orders = accounts.stored_orders(ledger)
    trades = accounts.priced_trades(orders, observations, stored=True)
    return accounts.realised_gains(trades, orders=orders)


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's look-through sector exposure from the latest fund holdings."""
    latest_holdings = holdings.get_latest_holdings(
        RawData(spark, data_dir)["portfolio_holdings"]
    )
    return holdings.compute_sector_exposure(
        investor_positions(spark, data_dir), latest_holdings
    )


def investor_xirr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each investor's annual money-weighted return (XIRR) across all their funds."""
    return accounts.money_weighted_returns(*_read_ledger_and_prices(spark, data_dir))


def investor_portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility, VaR and expected shortfall for each investor's current portfolio."""
    ledger, observations = _read_ledger_and_materialized_prices(spark, data_dir)
    positions = accounts.positions(
        accounts.priced_trades(ledger, observations), observations
    )
    return portfolios.portfolio_risk(positions, observations)


def fund_aum_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll each fund's AUM forward monthly, attributing changes to flows and market movement."""
    ledger, observations = _read_ledger_and_materialized_prices(spark, data_dir)
    return portfolios.monthly_books(
        accounts.price_transactions(ledger, observations), observations
    )
