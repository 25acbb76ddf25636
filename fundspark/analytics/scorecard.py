"""Fund rankings based on a weighted sum of growth, risk and cost ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    when,
)

from fundspark.analytics import risk
from fundspark.analytics.cleaning import drop_null_fund_codes
from fundspark.analytics.returns import (
    align_indices,
    join_trading_calendar,
    build_trading_calendar,
)
from fundspark.functions.parsing import to_number
from fundspark.operators.joins import join_group_aggregates
from fundspark.operators.ordering import with_average_rank, number_rows
from fundspark.operators.rows import alias_columns, first_per_key
from fundspark.sources.folders import materialize

# The weight of each criterion's rank. Integer percentages keep sums exact, which preserves ties.
WEIGHTS_PCT = {"cagr": 30, "sharpe": 25, "alpha": 20, "expense": 15, "drawdown": 10}
HEADLINE_INDICES = ("NIFTY50", "NIFTY100")
TOP_FUND_COUNT = 5

# Metrics equal to this many decimals are tied, so floating-point error doesn't affect ranks.
_COMPARISON_DECIMALS = 9


def fund_metrics(
    observations: DataFrame,
    closes: DataFrame,
    scheme_performance: DataFrame,
    require_full_history: bool = True,
) -> DataFrame:
    """Compute each fund's growth and risk metrics in one pass; join its reported expense ratio."""
    metric_exprs = (
        risk.cagr_figures()
        | risk.ratio_figures()
        | risk.market_figures(require_full_history)
        | risk.drawdown_figures()
    )
    deduplicated = first_per_key(
        drop_null_fund_codes(scheme_performance), ["amfi_code"]
    )
    expense_ratios = deduplicated.select(
        "amfi_code", to_number("expense_ratio_pct").alias("expense_ratio_pct")
    )
    metrics = risk.per_fund(risk.against_market(observations, closes), metric_exprs)
    return metrics.join(expense_ratios, "amfi_code", "left")


def _ranking_criteria(
    growth_column: str, deepest_drawdown_first: bool
) -> dict[str, Column]:
    """Return the sort expression for each criterion; the lowest value gets rank 1."""
    drawdown = col("max_drawdown")
    return {
        "cagr": -col(growth_column),
        "sharpe": -col("sharpe"),
        "alpha": -col("alpha"),
        "expense": col("expense_ratio_pct"),
        "drawdown": drawdown if deepest_drawdown_first else -drawdown,
    }


def _score_funds(
    metrics: DataFrame, criteria: dict[str, Column], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each fund's ranks and score. Criteria are unpivoted so one sort ranks them all."""
    keys = ["amfi_code", *partition_by]
    rounded = {
        name: F.round(value, _COMPARISON_DECIMALS) for name, value in criteria.items()
    }
    unpivoted = metrics.select(*keys, *alias_columns(rounded)).unpivot(
        keys, list(criteria), "criterion", "value"
    )
    ranked = with_average_rank(unpivoted, "rank", "value", [*partition_by, "criterion"])
    ranks = {
        name: F.max(when(col("criterion") == name, col("rank"))) for name in criteria
    }
    score = sum(ranks[name] * weight for name, weight in WEIGHTS_PCT.items()) / 100
    return ranked.groupBy(*keys).agg(
        *(rank.alias(f"rank_{name}") for name, rank in ranks.items()),
        score.alias("score"),
    )


def _get_scores_and_ordering(
    metrics: DataFrame, best_first: bool
) -> tuple[DataFrame, list[Column]]:
    scores = _score_funds(
        metrics, _ranking_criteria("cagr_3y", deepest_drawdown_first=not best_first)
    )
    score_order = asc_nulls_last("score") if best_first else desc_nulls_last("score")
    return scores, [score_order, asc("amfi_code")]


def build_scorecard(metrics: DataFrame, best_first: bool = False) -> DataFrame:
    """Return each fund's five ranks, score and `position` from materialized `fund_metrics`.

    By default the deepest drawdown gets rank 1 and scores are sorted descending, which puts the
    weakest funds first. `best_first` reverses both. A fund with a missing metric has a null score
    and sorts last.
    """
    scores, order_by = _get_scores_and_ordering(metrics, best_first)
    return number_rows(scores, "position", order_by)


def get_top_fund_codes(
    metrics: DataFrame, count: int = TOP_FUND_COUNT, best_first: bool = False
) -> list[int]:
    """Return the codes of the scorecard's first `count` funds without numbering every row."""
    scores, order_by = _get_scores_and_ordering(metrics, best_first)
    return [fund.amfi_code for fund in scores.orderBy(*order_by).take(count)]


def compare_nav_to_indices(
    observations: DataFrame,
    codes: Sequence[int],
    closes: DataFrame,
    indices: Sequence[str] = HEADLINE_INDICES,
    years: int = 3,
) -> DataFrame:
    """Return the given funds' NAVs and index closes for the last `years` years, not rebased."""
    calendar = materialize(build_trading_calendar(observations))
    start_date = calendar.agg(add_months(F.max("nav_date"), -12 * years)).scalar()

    def select_levels(
        df: DataFrame, kind: str, series_column: str, level_column: str
    ) -> DataFrame:
        return df.filter(col(level_column).isNotNull()).select(
            lit(kind).alias("kind"),
            col(series_column).cast("string").alias("series"),
            "nav_date",
            col(level_column).alias("level"),
        )

    funds = observations.filter(col("amfi_code").isin(codes))
    aligned = align_indices(closes.filter(col("index_name").isin(*indices)), calendar)
    return (
        select_levels(funds, "fund", "amfi_code", "nav")
        .union(select_levels(aligned, "index", "index_name", "close_value"))
        .filter(col("nav_date") >= start_date)
    )


def peer_scorecard(
    observations: DataFrame, funds: DataFrame, closes: DataFrame
) -> DataFrame:
    """Rank funds best first within their sub-category, keeping only those with all five metrics."""
    metric_exprs = (
        risk.trailing_figures()
        | risk.ratio_figures()
        | risk.own_benchmark_figures()
        | risk.drawdown_figures()
    )
    history = risk.against_own_benchmark(
        join_trading_calendar(observations), funds, closes
    )
    peers = materialize(
        risk.per_fund(history, metric_exprs)
        .select("amfi_code", "return_3y", "sharpe", "alpha", "max_drawdown")
        .join(
            funds.select("amfi_code", "sub_category", "expense_ratio_pct"), "amfi_code"
        )
        .dropna()
    )
    group_keys = ["sub_category"]
    scores = _score_funds(
        peers, _ranking_criteria("return_3y", deepest_drawdown_first=False), group_keys
    )
    peer_counts = peers.groupBy(*group_keys).agg(F.count("*").alias("peer_count"))
    ranked = number_rows(scores, "position", ["score", "amfi_code"], group_keys)
    return join_group_aggregates(ranked, peer_counts, group_keys).select(
        "amfi_code", "sub_category", "peer_count", "score", "position"
    )
