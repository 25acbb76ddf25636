"""Monthly fund flows and investor activity, computed from the cleaned ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fundspark.analytics.investors import (
    drop_null_investor_ids,
    month_diff,
    filter_sip_payments,
    transaction_month,
)
from fundspark.functions.exact import exact_sum, round_money
from fundspark.functions.labels import (
    REDEMPTION,
    TYPE_TOTALS,
    amount_for_types,
    has_type,
)
from fundspark.operators.rows import alias_columns
from fundspark.sources.folders import materialize

# 2**14 registers give a standard error under 1% in at most 16 KB; small groups take far less.
_HLL_LG_CONFIG_K = 14
_MIN_FORECAST = 0.01


def volume_aggs() -> list[Column]:
    """Return aggregates for transaction count and gross amount (redemptions count as positive)."""
    return [count("*").alias("tx_count"), exact_sum("amount_inr").alias("total_amount")]


def type_total_aggs() -> dict[str, Column]:
    """Return aggregates for the total amount per transaction type, null if a type has no rows."""
    return {
        name: exact_sum(amount_for_types(tx_type))
        for name, tx_type in TYPE_TOTALS.items()
    }


def aggregate_monthly_flows(ledger: DataFrame) -> DataFrame:
    """Compute type totals, net and cumulative flow, and distinct investors per fund and month."""
    amount = col("amount_inr")
    flows = {name: amount_for_types(tx_type) for name, tx_type in TYPE_TOTALS.items()}
    flows["net_flow"] = when(has_type(REDEMPTION), -amount).otherwise(amount)
    # The distinct count needs a shuffle by investor anyway, so keep the shuffled rows narrow.
    per_investor = (
        ledger.filter(col("transaction_type").isNotNull())
        .withColumn("flow_month", transaction_month())
        .groupBy("amfi_code", "flow_month", "investor_id")
        .agg(*alias_columns({name: F.sum(value) for name, value in flows.items()}))
    )
    monthly_flows = per_investor.groupBy("amfi_code", "flow_month").agg(
        *alias_columns({name: zeroifnull(exact_sum(name)) for name in flows}),
        count("investor_id").alias("investor_count"),
    )
    cumulative_window = Window.partitionBy("amfi_code").orderBy("flow_month")
    amount_columns = {name: col(name) for name in flows}
    amount_columns["cumulative_net_flow"] = F.sum("net_flow").over(cumulative_window)
    rounded = {name: round_money(value) for name, value in amount_columns.items()}
    return monthly_flows.select(
        "amfi_code", "flow_month", *alias_columns(rounded), "investor_count"
    )


def forecast_sip_inflows(
    ledger: DataFrame, horizon: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast each fund's SIP inflow for the next `horizon` months from its linear trend.

    The series runs from the fund's first SIP month to the ledger's last. Months without a payment
    count as 0 but need no row, since they contribute nothing to the least-squares sums.
    """
    epoch = lit("2000-01-01").cast("date")
    month_index = month_diff(epoch, "transaction_date")
    fund_stats = materialize(
        filter_sip_payments(ledger)
        .groupBy("amfi_code")
        .agg(
            F.min(month_index).alias("first"),
            F.max(month_index).alias("last"),
            exact_sum("amount_inr").alias("total"),
            exact_sum(col("amount_inr") * month_index).alias("moment"),
        )
    )
    latest_month = col("latest")
    months_ahead = col("ahead")
    total = col("total")
    n_months = latest_month - col("first") + 1
    mean_month = (col("first") + latest_month) / 2
    slope = try_divide(
        col("moment") - mean_month * total, n_months * (n_months**2 - 1) / 12
    )
    trend = total / n_months + zeroifnull(slope) * (
        latest_month + months_ahead - mean_month
    )
    return (
        fund_stats.withColumn("latest", fund_stats.agg(F.max("last")).scalar())
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .filter(n_months >= min_months)
        .select(
            "amfi_code",
            add_months(epoch, latest_month + months_ahead).alias("forecast_month"),
            n_months.alias("months_used"),
            when(trend >= _MIN_FORECAST, trend).otherwise(0.0).alias("forecast"),
        )
    )


def build_investor_sketches(ledger: DataFrame) -> DataFrame:
    """Compute the transaction count and a HyperLogLog `sketch` of investors per fund and month."""
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("investor_id"), _HLL_LG_CONFIG_K)
    return (
        drop_null_investor_ids(ledger)
        .groupBy("amfi_code", transaction_month().alias("active_month"))
        .agg(count("*").alias("tx_count"), sketch.alias("sketch"))
    )


def estimate_active_investors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct investors from sketches per fund-month, per fund, per month and overall."""
    group_keys = ["amfi_code", "active_month"]
    merged = sketches.groupingSets(
        [group_keys[:1], group_keys[1:], []], *group_keys
    ).agg(F.sum("tx_count").alias("tx_count"), hll_union_agg("sketch").alias("sketch"))
    return sketches.unionByName(merged).select(
        *group_keys, "tx_count", hll_sketch_estimate("sketch").alias("investors")
    )
