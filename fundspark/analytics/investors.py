"""Investor demographics, SIP cadence and cohort retention, computed from the cleaned ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    explode,
    lit,
    map_from_entries,
    min_by,
    month,
    percentile_approx,
    rint,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from fundspark.functions.exact import exact_sum
from fundspark.functions.labels import SIP, has_type
from fundspark.operators.joins import join_group_aggregates, with_group_aggregates
from fundspark.operators.ordering import number_rows
from fundspark.operators.quantiles import compute_box_plot_stats
from fundspark.sources.folders import materialize

DEMOGRAPHICS = ("age_group", "gender", "city_tier")

# Regular investors have at least MIN_SIPS payments; a mean gap above MAX_GAP_DAYS means at risk.
MIN_SIPS = 6
MAX_GAP_DAYS = 35


def drop_null_investor_ids(ledger: DataFrame) -> DataFrame:
    """Drop rows with a null `investor_id`."""
    return ledger.filter(col("investor_id").isNotNull())


def filter_sip_payments(ledger: DataFrame) -> DataFrame:
    """Keep only systematic investment plan (SIP) transactions."""
    return ledger.filter(has_type(SIP))


def transaction_month() -> Column:
    """Truncate `transaction_date` to the first day of the month."""
    return trunc("transaction_date", "month")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def compute_demographic_distribution(
    ledger: DataFrame, attributes: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute transaction count and share per non-null value of each attribute, largest first."""
    unpivoted = ledger.unpivot([], list(attributes), "attribute", "label").dropna()
    counts = unpivoted.groupBy("attribute", "label").agg(count("*").alias("row_count"))
    totals = counts.groupBy("attribute").agg(F.sum("row_count").alias("known"))
    return (
        join_group_aggregates(counts, totals, ["attribute"])
        .withColumn("share", col("row_count") / col("known"))
        .drop("known")
        .orderBy("attribute", desc("row_count"), "label")
    )


def _filter_sips_with_age(ledger: DataFrame) -> DataFrame:
    return filter_sip_payments(ledger).filter(col("age_group").isNotNull())


def sip_box_stats_by_age(ledger: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of SIP amounts per age group."""
    box_stats = compute_box_plot_stats(
        _filter_sips_with_age(ledger), "age_group", "amount_inr"
    )
    return box_stats.withColumnRenamed("size", "sip_count")


def sip_quantiles_by_age(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate quartiles and the 99th percentile of SIP amounts per age group.

    Uses a mergeable sketch. Each estimate is an observed amount with a rank error of at most the
    group size divided by `accuracy`.
    """
    probabilities = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    estimates = percentile_approx("amount_inr", list(probabilities.values()), accuracy)
    quantiles = (
        estimates[index].alias(name) for index, name in enumerate(probabilities)
    )
    by_age_group = _filter_sips_with_age(ledger).groupBy("age_group")
    return by_age_group.agg(count("*").alias("sip_count"), *quantiles)


def sip_by_state(ledger: DataFrame) -> DataFrame:
    """Sum SIP amounts per non-null state, with `position` ranking the totals in ascending order."""
    sips = filter_sip_payments(ledger).filter(col("state").isNotNull())
    totals = sips.groupBy("state").agg(exact_sum("amount_inr").alias("sip_amount"))
    ranked = number_rows(totals, "position", ["sip_amount", "state"])
    return ranked.withColumn("position", col("position").cast("int")).orderBy(
        "position"
    )


def summarize_yearly_cohorts(ledger: DataFrame, fund_ids: DataFrame) -> DataFrame:
    """Summarize amounts and the most traded fund per investor cohort (year of first transaction).

    The average is per transaction. `fund_ids` maps `amfi_code` to `fund_id`; ties are broken by
    the lowest `fund_id`.
    """
    accounts = materialize(
        drop_null_investor_ids(ledger)
        .groupBy("investor_id", "amfi_code")
        .agg(
            year(F.min("transaction_date")).alias("opened"),
            count("*").alias("trades"),
            F.sum("amount_inr").alias("amount"),
        )
    )
    cohort_aggs = {"cohort_year": F.min("opened")}
    per_fund = (
        with_group_aggregates(
            accounts, ["investor_id"], cohort_aggs, spread_by="amfi_code"
        )
        .groupBy("cohort_year", "amfi_code")
        .agg(F.sum("trades").alias("trades"), F.sum("amount").alias("amount"))
    )
    return (
        per_fund.join(fund_ids, "amfi_code")
        .groupBy("cohort_year")
        .agg(
            (F.sum("amount") / F.sum("trades")).alias("avg_investment"),
            F.sum("amount").alias("total_invested"),
            min_by("fund_id", struct(-col("trades"), "fund_id")).alias("fund_id"),
        )
    )


def compute_sip_cadence(
    ledger: DataFrame, min_sips: int = MIN_SIPS, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Compute each investor's SIP count, average gap and status (NEW, ACTIVE or AT_RISK).

    Also supports streaming input. The gaps sum to the span from the first payment to the last, so
    no sort is needed.
    """
    sip_count = count("*")
    first_sip = F.min("transaction_date")
    last_sip = F.max("transaction_date")
    avg_gap = try_divide(datediff(last_sip, first_sip), sip_count - 1)
    status = (
        when(sip_count < min_sips, "NEW")
        .when(avg_gap > max_gap_days, "AT_RISK")
        .otherwise("ACTIVE")
    )
    return (
        drop_null_investor_ids(filter_sip_payments(ledger))
        .groupBy("investor_id")
        .agg(
            sip_count.alias("sip_count"),
            first_sip.alias("first_sip"),
            last_sip.alias("last_sip"),
            avg_gap.alias("avg_gap_days"),
            status.alias("status"),
        )
    )


def compute_sip_continuity(
    ledger: DataFrame, min_sips: int = MIN_SIPS, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Return each regular investor's status and average gap, rounded half-even to 2 decimals."""
    regular_investors = compute_sip_cadence(ledger, min_sips, max_gap_days).filter(
        col("sip_count") >= min_sips
    )
    # Scale before dividing so that .5 ties are exactly representable in floating point.
    scaled_gap = try_divide(
        datediff("last_sip", "first_sip") * 100.0, col("sip_count") - 1
    )
    avg_gap = rint(scaled_gap) / 100
    return regular_investors.select(
        "investor_id", avg_gap.alias("avg_gap_days"), "status"
    )


def compute_sip_retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly retention per cohort (month of first SIP) through the latest SIP month."""
    # Each investor's month set and the cohort count are bounded by the number of calendar months.
    active_months = (
        drop_null_investor_ids(filter_sip_payments(ledger))
        .groupBy("investor_id")
        .agg(collect_set(transaction_month()).alias("months"))
        .withColumn("cohort_month", array_min("months"))
        .select("cohort_month", explode("months").alias("month"))
    )
    counts_by_offset = collect_list(
        struct(month_diff("cohort_month", "month"), "count")
    )
    cohorts = (
        active_months.groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(
            map_from_entries(counts_by_offset).alias("payers"),
            F.max("month").alias("latest"),
        )
        .withColumn(
            "age",
            month_diff("cohort_month", F.max("latest").over(Window.partitionBy())),
        )
    )
    cohort_size = col("payers")[0]
    active_count = zeroifnull(col("payers")[col("months_since")])
    return cohorts.withColumn("months_since", explode(sequence(lit(0), "age"))).select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        active_count.alias("active_investors"),
        (active_count / cohort_size).alias("retention"),
    )
