"""Standard reports and dashboard datasets. Ties are always broken by label, ascending."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, format_string, month

from fundspark.analytics.investors import filter_sip_payments
from fundspark.functions.exact import exact_mean, exact_sum, percent_change
from fundspark.operators.ordering import number_rows, top_rows
from fundspark.warehouse.mart import Mart


def _top_funds(mart: Mart, measure: str, count: int) -> DataFrame:
    performance = mart.performance("scheme_name").select("scheme_name", measure)
    return top_rows(performance, count, [desc(measure), "scheme_name"])


def _aggregate_volume(
    mart: Mart, group_columns: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return transaction count and gross amount per group. Redemptions are added, not netted."""
    totals = F.sum("tx_count").alias("tx_count"), exact_sum("amount_inr").alias(
        "total_amount"
    )
    return (
        mart.ledger_totals(*group_columns)
        .groupBy(*group_columns)
        .agg(*totals, *extra_aggregates)
    )


def top_funds_by_aum(mart: Mart, count: int = 5) -> DataFrame:
    """Return the largest funds by assets under management."""
    return _top_funds(mart, "aum_crore", count)


def monthly_avg_nav(mart: Mart) -> DataFrame:
    """Return the mean NAV per scheme name and month over all calendar days, to 4 decimals."""
    return (
        mart.daily_nav("scheme_name")
        .groupBy("scheme_name", "year", month("nav_date").alias("month"))
        .agg(F.round(exact_mean("nav"), 4).alias("avg_nav"))
        .orderBy("scheme_name", "year", "month")
    )


def sip_yoy_growth(mart: Mart) -> DataFrame:
    """Return yearly SIP totals and percent growth, which is null if the prior year had no SIPs."""
    by_year = filter_sip_payments(
        mart.ledger_totals("transaction_type", "year")
    ).groupBy("year")
    totals = by_year.agg(exact_sum("amount_inr").alias("current_year_sip"))
    current = col("current_year_sip")
    previous = col("previous_year_sip")
    previous_year_window = Window.orderBy("year").rangeBetween(-1, -1)
    return (
        totals.withColumn(
            "previous_year_sip", F.max(current).over(previous_year_window)
        )
        .withColumn("yoy_growth_pct", percent_change(previous, current))
        .orderBy("year")
    )


def tx_by_state(mart: Mart, count: int = 10) -> DataFrame:
    """Return the states with the most transactions."""
    state_totals = _aggregate_volume(mart, ["state"])
    return top_rows(state_totals, count, [desc("tx_count"), "state"])


def low_expense_funds(mart: Mart, below_pct: float = 1.0) -> DataFrame:
    """Return funds with a vendor-reported expense ratio below `below_pct`, lowest first."""
    low_expense = mart.performance("scheme_name").filter(
        col("expense_ratio_pct") < below_pct
    )
    sort_columns = ["expense_ratio_pct", "scheme_name", "src_seq"]
    ranked = number_rows(low_expense.select(*sort_columns), "position", sort_columns)
    return ranked.select("position", "scheme_name", "expense_ratio_pct").orderBy(
        "position"
    )


def top_funds_by_return(mart: Mart, count: int = 5) -> DataFrame:
    """Return the funds with the highest vendor-reported three-year return."""
    return _top_funds(mart, "return_3yr_pct", count)


def tx_by_gender(mart: Mart) -> DataFrame:
    """Return the transaction count, total amount and mean amount by gender."""
    mean = F.round(exact_mean("amount_inr", F.sum("tx_count")), 2)
    return _aggregate_volume(mart, ["gender"], mean.alias("avg_amount"))


def expense_by_category(mart: Mart) -> DataFrame:
    """Return the mean vendor-reported expense ratio per fund category, highest first."""
    mean = F.round(exact_mean("expense_ratio_pct"), 2)
    return (
        mart.performance("category")
        .groupBy("category")
        .agg(F.count("*").alias("fund_count"), mean.alias("avg_expense_ratio"))
        .orderBy(desc("avg_expense_ratio"), "category")
    )


def kyc_by_city_tier(mart: Mart) -> DataFrame:
    """Return the transaction count per city tier and KYC status."""
    counts = _aggregate_volume(mart, ["city_tier", "kyc_status"]).drop("total_amount")
    return counts.orderBy("city_tier", desc("tx_count"), "kyc_status")


def top_tx_dates(mart: Mart, count: int = 5) -> DataFrame:
    """Return the dates with the highest gross transaction amount."""
    daily_totals = _aggregate_volume(mart, ["transaction_date"])
    return top_rows(daily_totals, count, [desc("total_amount"), "transaction_date"])


def industry_aum_trend(mart: Mart) -> DataFrame:
    """Return total AUM across all fund houses per reporting date."""
    by_date = mart.aum().groupBy("aum_date")
    return by_date.agg(exact_sum("aum_crore").alias("total_aum")).orderBy("aum_date")


def risk_return_points(mart: Mart) -> DataFrame:
    """Return vendor-reported three-year return vs. volatility, with bubble `size` as AUM / 100."""
    bubble_size = (col("aum_crore") / 100).alias("size")
    performance = mart.performance("scheme_name")
    return performance.select(
        "scheme_name", "return_3yr_pct", "std_dev_ann_pct", "aum_crore", bubble_size
    )


def top_states_by_amount(mart: Mart, count: int = 15) -> DataFrame:
    """Return the states with the highest gross transaction amount."""
    state_totals = _aggregate_volume(mart, ["state"]).drop("tx_count")
    return state_totals.orderBy(desc("total_amount"), "state").limit(count)


def monthly_sip_trend(mart: Mart) -> DataFrame:
    """Return monthly SIP totals, with `period` formatted as yyyy-MM."""
    return (
        filter_sip_payments(mart.ledger_totals("transaction_type", "year", "month"))
        .groupBy("year", "month")
        .agg(exact_sum("amount_inr").alias("sip_amount"))
        .withColumn("period", format_string("%04d-%02d", "year", "month"))
        .orderBy("year", "month")
    )


STANDARD_REPORTS = (
    top_funds_by_aum,
    monthly_avg_nav,
    sip_yoy_growth,
    tx_by_state,
    low_expense_funds,
    top_funds_by_return,
    tx_by_gender,
    expense_by_category,
    kyc_by_city_tier,
    top_tx_dates,
)
# Grouping sets that the standard reports use to aggregate the ledger.
LEDGER_GROUPINGS = (
    ("transaction_type", "year"),
    ("state",),
    ("gender",),
    ("city_tier", "kyc_status"),
    ("transaction_date",),
)
