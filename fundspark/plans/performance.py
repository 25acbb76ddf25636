"""Jobs that compute fund performance metrics and rankings from NAV history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, row_number

from fundspark.analytics import returns, risk, scorecard
from fundspark.analytics.cleaning import (
    clean_index_closes,
    deduplicate_fund_master,
    get_nav_observations,
)
from fundspark.functions.parsing import to_day
from fundspark.operators.parts import repartition_by_key, repartition_by_range
from fundspark.sources.folders import materialize, resolve_output_folder
from fundspark.sources.raw import RawData
from fundspark.sources.sinks import save_csv, set_aside
from fundspark.warehouse import star


def _read_nav_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_nav_observations(RawData(spark, data_dir)["nav_history"])


def _read_index_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_index_closes(RawData(spark, data_dir)["benchmark_indices"])


def _read_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_fund_master(RawData(spark, data_dir)["fund_master"])


def nav_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return typed NAV observations sorted by fund and date, quarantining rows with invalid dates."""
    nav_history = RawData(spark, data_dir)["nav_history"]
    invalid_rows = nav_history.filter(to_day("nav_date").isNull())
    set_aside(invalid_rows, resolve_output_folder(spark, out_dir), "nav_history")
    # Range-partition so the window and the final sort share a single shuffle.
    partitioned = repartition_by_range(get_nav_observations(nav_history), "amfi_code")
    obs_no = (
        row_number().over(returns.fund_date_window()).cast("bigint").alias("obs_no")
    )
    numbered = partitioned.select("amfi_code", "nav_date", "nav", obs_no, "src_seq")
    return numbered.orderBy("amfi_code", "nav_date")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's returns between consecutive NAV observations."""
    partitioned = repartition_by_key(
        _read_nav_observations(spark, data_dir), "amfi_code"
    )
    return returns.with_daily_returns(partitioned).drop("nav", "src_seq")


def panel_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all funds' returns on a common trading calendar so they are comparable."""
    return returns.panel_returns(_read_nav_observations(spark, data_dir))


def return_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Compute a histogram of each fund's daily returns for NAV validation."""
    return returns.return_histogram(_read_nav_observations(spark, data_dir), bins)


def nav_spike_flags(
    spark: SparkSession, data_dir: str, tolerance: float = 1.25
) -> DataFrame:
    """Detect NAV outliers that pass validation, such as values with a misplaced decimal point."""
    return returns.detect_price_spikes(
        _read_nav_observations(spark, data_dir), tolerance=tolerance
    )


def benchmark_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each market index to the funds' trading calendar and compute its daily returns."""
    calendar = returns.build_trading_calendar(_read_nav_observations(spark, data_dir))
    return returns.align_indices(_read_index_closes(spark, data_dir), calendar)


def fund_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's 1-, 3- and 5-year CAGR, measuring periods by observation count."""
    return risk.per_fund(_read_nav_observations(spark, data_dir), risk.cagr_figures())


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's factsheet-style trailing returns over 1, 3 and 5 calendar years."""
    return risk.per_fund(
        _read_nav_observations(spark, data_dir), risk.trailing_figures()
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's maximum peak-to-trough drawdown."""
    return risk.per_fund(
        _read_nav_observations(spark, data_dir), risk.drawdown_figures()
    )


def sharpe_sortino(
    spark: SparkSession, data_dir: str, risk_free: float = risk.RISK_FREE_RATE
) -> DataFrame:
    """Compute each fund's annual return and volatility, and its Sharpe and Sortino ratios."""
    observations = returns.join_trading_calendar(
        _read_nav_observations(spark, data_dir)
    )
    return risk.per_fund(observations, risk.ratio_figures(risk_free))


def alpha_beta(
    spark: SparkSession,
    data_dir: str,
    index_name: str = risk.MARKET_INDEX,
    require_full_history: bool = True,
) -> DataFrame:
    """Compute each fund's annual alpha and beta by regressing daily returns on the market index."""
    observations = _read_nav_observations(spark, data_dir)
    index_closes = _read_index_closes(spark, data_dir)
    paired_returns = risk.against_market(observations, index_closes, index_name)
    return risk.per_fund(
        paired_returns, risk.market_figures(require_full_history)
    ).drop("tracking_error")


def own_benchmark_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's metrics relative to its declared benchmark over the fund's history."""
    paired_returns = risk.against_own_benchmark(
        _read_nav_observations(spark, data_dir),
        _read_funds(spark, data_dir),
        _read_index_closes(spark, data_dir),
    )
    return risk.per_fund(paired_returns, risk.own_benchmark_figures())


def rolling_risk(
    spark: SparkSession, data_dir: str, window: int = risk.TRADING_DAYS
) -> DataFrame:
    """Compute each fund's rolling return, volatility and Sharpe ratio.

    The window defaults to one trading year.
    """
    return risk.rolling_risk(_read_nav_observations(spark, data_dir), window)


def var_cvar_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    confidence_pct: int = 95,
) -> DataFrame:
    """Save each fund's historical one-day value at risk and expected shortfall as CSV."""
    var_metrics = risk.value_at_risk(
        _read_nav_observations(spark, data_dir), confidence_pct
    )
    fund_ids = star.fund_ids(star.dim_fund(RawData(spark, data_dir)["fund_master"]))
    report = var_metrics.join(fund_ids, "amfi_code").select(
        "fund_id", *var_metrics.columns
    )
    return save_csv(report, resolve_output_folder(spark, out_dir), "value_at_risk")


def approx_category_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one-day value at risk per sub-category and year from pooled fund returns."""
    return risk.pooled_value_at_risk(
        _read_nav_observations(spark, data_dir), _read_funds(spark, data_dir)
    )


def fund_metrics(
    spark: SparkSession, data_dir: str, require_full_history: bool = True
) -> DataFrame:
    """Compute the unranked scorecard metrics: CAGR, risk ratios, alpha, drawdown and fees."""
    return scorecard.fund_metrics(
        _read_nav_observations(spark, data_dir),
        _read_index_closes(spark, data_dir),
        RawData(spark, data_dir)["scheme_performance"],
        require_full_history,
    )


def fund_scorecard(
    spark: SparkSession, data_dir: str, best_first: bool = False
) -> DataFrame:
    """Rank all funds on five metrics and sort by score, worst first unless `best_first` is set."""
    return scorecard.build_scorecard(
        materialize(fund_metrics(spark, data_dir)), best_first
    )


def top_funds_vs_benchmark(
    spark: SparkSession, data_dir: str, best_first: bool = False
) -> DataFrame:
    """Compare the scorecard's first five funds with the main indices over the last three years."""
    top_codes = scorecard.get_top_fund_codes(
        materialize(fund_metrics(spark, data_dir)), best_first=best_first
    )
    observations = _read_nav_observations(spark, data_dir)
    index_closes = _read_index_closes(spark, data_dir)
    return scorecard.compare_nav_to_indices(observations, top_codes, index_closes)


def tracking_error(
    spark: SparkSession, data_dir: str, best_first: bool = False
) -> DataFrame:
    """Compute each fund's tracking error against the market, flagging the scorecard's first five."""
    metrics = materialize(fund_metrics(spark, data_dir))
    is_top_five = col("amfi_code").isin(
        scorecard.get_top_fund_codes(metrics, best_first=best_first)
    )
    return metrics.select(
        "amfi_code", "pair_count", "tracking_error", is_top_five.alias("top_five")
    )


def peer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds within their sub-category on return, risk and cost, best first."""
    return scorecard.peer_scorecard(
        _read_nav_observations(spark, data_dir),
        _read_funds(spark, data_dir),
        _read_index_closes(spark, data_dir),
    )
