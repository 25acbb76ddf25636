"""The two dimensions and four facts. Surrogate keys count from 1 and depend only on the input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    datediff,
    explode,
    month,
    posexplode,
    quarter,
    sequence,
    sort_array,
    struct,
    when,
    year,
)

from fundspark.analytics.cleaning import deduplicate_fund_master, drop_null_fund_codes
from fundspark.operators.joins import salted_join, lookup_join
from fundspark.operators.ordering import (
    with_running_aggregates,
    assign_key_blocks,
    number_by_key,
    number_without_shuffle,
    sum_before,
)
from fundspark.operators.rows import union_all, with_missing_columns
from fundspark.sources.folders import materialize
from fundspark.sources.schemas import DATASETS, column_types

SCHEMAS = {
    "dim_fund": """fund_id bigint, amfi_code string, scheme_name string, fund_house string,
        category string, sub_category string, plan_type string, launch_date string,
        benchmark_name string, expense_ratio_pct double, exit_load_pct double,
        min_sip_amount double, min_lumpsum_amount double, fund_manager string,
        risk_grade string, sebi_category_code string""",
    "dim_date": "date_id bigint, date date, year int, month int, day int, quarter int",
    "fact_nav": "nav_id bigint, fund_id bigint, date_id bigint, nav double, year int",
    "fact_transactions": """tx_id bigint, investor_id string, fund_id bigint, date_id bigint,
        transaction_type string, amount_inr double, kyc_status string, state string,
        city string, city_tier string, age_group string, gender string,
        annual_income_lakh double, payment_mode string, year int""",
    "fact_performance": """perf_id bigint, fund_id bigint, return_1yr_pct double,
        return_3yr_pct double, return_5yr_pct double, benchmark_3yr_pct double, alpha double,
        beta double, sharpe_ratio double, sortino_ratio double, std_dev_ann_pct double,
        max_drawdown_pct double, aum_crore double, expense_ratio_pct double,
        morningstar_rating int, anomaly_flag int, expense_flag int""",
    "fact_aum": """aum_id bigint, fund_house string, date_id bigint, aum_crore double,
        num_schemes int""",
}

# The two large facts repeat their date's year, and are stored in one partition per year.
PARTITION_COLUMNS = {"fact_nav": "year", "fact_transactions": "year"}
DATED_FACTS = ("fact_nav", "fact_transactions", "fact_aum")
# The Parquet compression of the tables, and of the copies that they are built from.
CODEC = "zstd"

FUND_ATTRIBUTES = tuple(
    name
    for name in DATASETS["fund_master"].types
    if name not in ("src_seq", "amfi_code")
)
FUND_COLUMNS = tuple(column_types(SCHEMAS["dim_fund"]))
DATE_PARTS = {"year": year, "month": month, "day": F.day, "quarter": quarter}


def _select_schema_columns(rows: DataFrame, name: str) -> DataFrame:
    return rows.select(*column_types(SCHEMAS[name]))


def with_dimension_names(master_rows: DataFrame) -> DataFrame:
    """Master rows with their attributes named as in the fund dimension."""
    return master_rows.withColumnRenamed("risk_category", "risk_grade")


def dim_fund(fund_master: DataFrame) -> DataFrame:
    """One row per fund code, numbered in order of arrival. The code is text here."""
    numbered = number_by_key(
        with_dimension_names(deduplicate_fund_master(fund_master)), "fund_id", "src_seq"
    )
    code_as_text = col("amfi_code").cast("string")
    return _select_schema_columns(
        numbered.withColumn("amfi_code", code_as_text), "dim_fund"
    )


def fund_ids(funds: DataFrame) -> DataFrame:
    """The numeric `amfi_code` and the `fund_id` of every row of a fund dimension."""
    return funds.select(col("amfi_code").cast("bigint"), "fund_id")


def conflicting_master_rows(fund_master: DataFrame) -> DataFrame:
    """The master rows that differ from the first row of their code. Resent rows don't."""
    attributes = struct(*FUND_ATTRIBUTES)
    first = deduplicate_fund_master(fund_master).select(
        "amfi_code", attributes.alias("first")
    )
    compared = salted_join(
        drop_null_fund_codes(fund_master), first, ["amfi_code"], spread_by="src_seq"
    )
    return compared.filter(attributes != col("first")).select(*fund_master.columns)


def compute_date_coverage(
    lives: DataFrame, transactions: DataFrame, aum_reports: DataFrame
) -> DataFrame:
    """The periods that have facts, one per `first_day`, with how many cleaned rows they stand for.

    `lives` are the `fund_lives` of the prices: only each fund's first and last day matter.
    """

    def single_days(rows: DataFrame, day: str, count_name: str) -> DataFrame:
        counted = rows.groupBy(col(day).alias("first_day")).agg(
            count("*").alias(count_name)
        )
        return counted.withColumn("last_day", col("first_day"))

    periods = union_all(
        lives.withColumnRenamed("days", "fact_nav"),
        single_days(transactions, "transaction_date", "fact_transactions"),
        single_days(aum_reports, "aum_date", "fact_aum"),
    )
    counts = (F.sum(name).alias(name) for name in DATED_FACTS)
    return periods.groupBy("first_day").agg(
        F.max("last_day").alias("last_day"), *counts
    )


def dim_date(periods: DataFrame) -> DataFrame:
    """Every day of the `date_coverage`, numbered in order.

    The calendar bounds the dimension, so it is always broadcast.
    """
    days = periods.select(explode(sequence("first_day", "last_day")).alias("day"))
    calendar = days.agg(sort_array(collect_set("day")).alias("days"))
    return calendar.select(posexplode("days").alias("index", "date")).select(
        (col("index") + 1).cast("bigint").alias("date_id"),
        "date",
        *(part("date").alias(name) for name, part in DATE_PARTS.items()),
    )


def _with_date_id(rows: DataFrame, dates: DataFrame, day: str) -> DataFrame:
    return rows.join(
        broadcast(dates.select(col("date").alias(day), "date_id", "year")), day
    )


def _with_surrogate_keys(rows: DataFrame, funds: DataFrame, id_name: str) -> DataFrame:
    known = lookup_join(rows, fund_ids(funds), ["amfi_code"], spread_by="src_seq")
    return number_without_shuffle(known, id_name, "src_seq")


def fact_nav(
    daily_nav: DataFrame, lives: DataFrame, funds: DataFrame, dates: DataFrame
) -> DataFrame:
    """The known funds' rows of the gap-free `daily_nav`, numbered by code and date.

    A fund has one row per day of its life, so an id is the days of all earlier funds plus the
    day's place in its own. Only the `lives` are counted; the facts are never sorted as a whole.
    """
    known, blocks = assign_key_blocks(
        lives.join(fund_ids(funds), "amfi_code"), "amfi_code"
    )
    offsets = with_running_aggregates(
        known, {"offset": sum_before("days")}, ["amfi_code"], blocks=blocks
    )
    # Once their size is known, few offsets are broadcast before any price is shuffled.
    offsets = materialize(
        offsets.select("amfi_code", "fund_id", "first_day", "offset"), CODEC
    )
    daily = _with_date_id(daily_nav.join(offsets, "amfi_code"), dates, "nav_date")
    nav_id = col("offset") + datediff("nav_date", "first_day") + 1
    return _select_schema_columns(daily.withColumn("nav_id", nav_id), "fact_nav")


def fact_transactions(
    transactions: DataFrame, funds: DataFrame, dates: DataFrame
) -> DataFrame:
    """The known funds' cleaned transactions, numbered in order of arrival."""
    numbered = _with_surrogate_keys(transactions, funds, "tx_id")
    return _select_schema_columns(
        _with_date_id(numbered, dates, "transaction_date"), "fact_transactions"
    )


def select_performance_measures(performance: DataFrame) -> DataFrame:
    """Cleaned performance rows without the vendor's descriptions; absent measures are null."""
    columns = column_types(SCHEMAS["fact_performance"])
    measures = {
        name: kind
        for name, kind in columns.items()
        if name not in ("perf_id", "fund_id")
    }
    return with_missing_columns(performance, measures).select(
        "src_seq", "amfi_code", *measures
    )


def fact_performance(performance: DataFrame, funds: DataFrame) -> DataFrame:
    """The known funds' cleaned performance rows, numbered in order of arrival."""
    numbered = _with_surrogate_keys(
        select_performance_measures(performance), funds, "perf_id"
    )
    return _select_schema_columns(numbered, "fact_performance")


def _aum_rejection_reason() -> Column:
    undated = col("aum_date").isNull()
    uncounted = col("num_schemes").isNull()
    return when(undated, "no_date").when(uncounted, "no_scheme_count")


def filter_valid_aum(aum_reports: DataFrame) -> DataFrame:
    """The AUM reports that have a date and a scheme count."""
    return aum_reports.filter(_aum_rejection_reason().isNull())


def refused_aum(aum_reports: DataFrame) -> DataFrame:
    """The other AUM reports, each with its `reason`."""
    return aum_reports.withColumn("reason", _aum_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def fact_aum(aum_reports: DataFrame, dates: DataFrame) -> DataFrame:
    """The loadable AUM reports, numbered in order of arrival. They have a house but no fund."""
    numbered = number_by_key(filter_valid_aum(aum_reports), "aum_id", "src_seq")
    return _select_schema_columns(
        _with_date_id(numbered, dates, "aum_date"), "fact_aum"
    )
