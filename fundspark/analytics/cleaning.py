"""Parsing, validation and deduplication of raw data. Deduplication keeps the first row ingested."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when, zeroifnull

from fundspark.functions import labels
from fundspark.functions.parsing import to_day, to_number
from fundspark.operators.parts import repartition_by_key
from fundspark.operators.rows import evaluate_once, first_per_key, with_missing_columns
from fundspark.operators.series import forward_fill

INVESTOR_ATTRIBUTES = {
    "state": "string",
    "city": "string",
    "city_tier": "string",
    "age_group": "string",
    "gender": "string",
    "annual_income_lakh": "double",
    "payment_mode": "string",
}
TRANSACTION_DETAILS = (
    "transaction_type",
    "amount_inr",
    "kyc_status",
    *INVESTOR_ATTRIBUTES,
)
TRANSACTION_COLUMNS = (
    "investor_id",
    "transaction_date",
    "amfi_code",
    *TRANSACTION_DETAILS,
)

# Rating vendor metrics that arrive as strings, and their plausible ranges.
RETURN_METRICS = ("return_1yr_pct", "return_3yr_pct", "return_5yr_pct")
TEXT_METRICS = (
    *RETURN_METRICS,
    "benchmark_3yr_pct",
    "alpha",
    "beta",
    "sharpe_ratio",
    "sortino_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
    "expense_ratio_pct",
)
PLAUSIBLE_RETURN_PCT = (-100.0, 100.0)
PLAUSIBLE_EXPENSE_PCT = (0.1, 2.5)


def drop_null_fund_codes(df: DataFrame) -> DataFrame:
    """Drop rows with a null `amfi_code`."""
    return df.filter(col("amfi_code").isNotNull())


def deduplicate_fund_master(fund_master: DataFrame) -> DataFrame:
    """Keep the first master record per fund code, without merging values from duplicates."""
    return first_per_key(drop_null_fund_codes(fund_master), ["amfi_code"])


def parse_nav(nav_history: DataFrame) -> DataFrame:
    """Parse `nav_date` and `nav` and add a `valid` flag, keeping all rows."""
    parsed = evaluate_once(
        nav_history, nav_date=to_day("nav_date"), nav=to_number("nav")
    )
    is_valid = (
        col("amfi_code").isNotNull() & col("nav_date").isNotNull() & (col("nav") > 0)
    )
    return parsed.withColumn("valid", col("nav").isNotNull() & is_valid)


def filter_valid_nav(nav_history: DataFrame) -> DataFrame:
    """Keep rows with a fund code, a valid date and a positive NAV, including duplicates."""
    return parse_nav(nav_history).filter("valid").drop("valid")


def get_nav_observations(nav_history: DataFrame) -> DataFrame:
    """Return the first valid NAV per fund and date, the input to all return and risk metrics.

    Deduplication limits each fund to one row per day, however often the data was resent, so a
    window partitioned by fund stays bounded in size.
    """
    dedup_keys = ["amfi_code", "nav_date"]
    return first_per_key(
        repartition_by_key(filter_valid_nav(nav_history), *dedup_keys), dedup_keys
    )


def get_fund_date_ranges(prices: DataFrame) -> DataFrame:
    """Return each fund's `first_day` and `last_day` with a NAV and the inclusive span in `days`."""
    first_date = F.min("nav_date")
    last_date = F.max("nav_date")
    days = datediff(last_date, first_date) + 1
    by_fund = prices.groupBy("amfi_code")
    return by_fund.agg(
        first_date.alias("first_day"), last_date.alias("last_day"), days.alias("days")
    )


def forward_fill_nav(observations: DataFrame) -> DataFrame:
    """Forward-fill daily NAVs over each fund's date range. `observed_date` is the source date."""
    partitioned = repartition_by_key(observations, "amfi_code")
    filled = forward_fill(partitioned, "amfi_code", "nav_date", origin="observed_date")
    return filled.select("amfi_code", "nav_date", "nav", "observed_date")


def clean_nav_history(nav_history: DataFrame) -> DataFrame:
    """Validate, deduplicate and forward-fill the daily NAV series of every fund."""
    return forward_fill_nav(get_nav_observations(nav_history)).drop("observed_date")


def clean_index_closes(benchmark_indices: DataFrame) -> DataFrame:
    """Return the first positive closing value per market index and date."""
    valid_closes = benchmark_indices.dropna(subset=["index_name", "index_date"]).filter(
        "close_value > 0"
    )
    return first_per_key(valid_closes, ["index_name", "index_date"]).drop("src_seq")


def validate_transactions(
    transactions: DataFrame,
    type_rules: labels.Rules = labels.TYPE_RULES,
    kyc_rules: labels.Rules = labels.KYC_RULES,
) -> DataFrame:
    """Parse and standardise all transactions, recording the first failed check in `refusal`."""
    optional_columns = {
        "investor_id": "string",
        "kyc_status": "string",
        **INVESTOR_ATTRIBUTES,
    }
    parsed = evaluate_once(
        with_missing_columns(transactions, optional_columns),
        transaction_date=to_day("transaction_date"),
        transaction_type=labels.standard_type("transaction_type", type_rules),
        amount_inr=to_number("amount_inr"),
    )
    rejection_reason = (
        when(col("transaction_date").isNull(), "bad_date")
        .when(col("transaction_type") == labels.UNKNOWN, "unknown_type")
        .when(zeroifnull("amount_inr") <= 0, "bad_amount")
        .when(col("amfi_code").isNull(), "no_code")
    )
    return parsed.withColumns(
        {
            "kyc_status": labels.standard_kyc("kyc_status", kyc_rules),
            "refusal": rejection_reason,
        }
    )


def clean_transactions(
    transactions: DataFrame,
    type_rules: labels.Rules = labels.TYPE_RULES,
    kyc_rules: labels.Rules = labels.KYC_RULES,
) -> DataFrame:
    """Return valid transactions, with row identifier columns such as `src_seq` first.

    Rows with a null type are kept. So are duplicates: without a transaction id, a resent row is
    indistinguishable from a second payment.
    """
    extra_columns = [
        name for name in transactions.columns if name not in TRANSACTION_COLUMNS
    ]
    validated = validate_transactions(
        drop_null_fund_codes(transactions), type_rules, kyc_rules
    )
    return validated.filter(col("refusal").isNull()).select(
        *extra_columns, *TRANSACTION_COLUMNS
    )


def clean_performance(performance: DataFrame) -> DataFrame:
    """Parse the vendor metrics as numbers and flag null or out-of-range returns and expense ratios.

    No rows are dropped, and metric columns absent from the input are not flagged.
    """
    available_metrics = [name for name in TEXT_METRICS if name in performance.columns]

    def flag_anomalies(
        metrics: tuple[str, ...], valid_range: tuple[float, float]
    ) -> Column:
        violations = (
            col(name).isNull() | ~col(name).between(*valid_range)
            for name in metrics
            if name in available_metrics
        )
        return reduce(or_, violations, lit(False)).cast("int")

    return performance.withColumns(
        {name: to_number(name) for name in available_metrics}
    ).withColumns(
        {
            "anomaly_flag": flag_anomalies(RETURN_METRICS, PLAUSIBLE_RETURN_PCT),
            "expense_flag": flag_anomalies(
                ("expense_ratio_pct",), PLAUSIBLE_EXPENSE_PCT
            ),
        }
    )
