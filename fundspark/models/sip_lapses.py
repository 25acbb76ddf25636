"""Lapse (churn) prediction for active SIPs.

The model is trained on SIPs active at one cutoff and tested on those active at a later cutoff. An
account's features use only its payments up to the cutoff.
"""

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    datediff,
    inline,
    least,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fundspark.analytics.investors import (
    MAX_GAP_DAYS,
    drop_null_investor_ids,
    filter_sip_payments,
)
from fundspark.models.logistic import fit_logistic
from fundspark.operators.ordering import with_cumulative_counts
from fundspark.operators.parts import repartition_by_key
from fundspark.operators.rows import alias_columns
from fundspark.sources.folders import materialize_for_training

# A SIP is active if paid within MAX_GAP_DAYS, and lapsed after this many days without a payment.
LAPSE_DAYS = 90

_CATEGORICAL_FEATURES = ("payment_mode", "kyc_status", "city_tier", "age_group")
_NUMERIC_FEATURES = (
    "log_payments",
    "log_recent_payments",
    "regularity",
    "overdue",
    "log_amount",
)
_DAYS_PER_MONTH = 30.44
_MAX_DAYS_PER_MONTH = 31


def _get_active_accounts(ledger: DataFrame, cutoffs: dict[str, date]) -> DataFrame:
    splits = [
        struct(lit(name).alias("split"), lit(cutoff).alias("cutoff"))
        for name, cutoff in cutoffs.items()
    ]
    # Hashes identify categories as well as strings do, and avoid a sort-based aggregation.
    hashed = drop_null_investor_ids(filter_sip_payments(ledger)).withColumns(
        {name: F.hash(name) for name in _CATEGORICAL_FEATURES}
    )
    payments = repartition_by_key(hashed, "investor_id", "amfi_code").select(
        "*", inline(array(*splits))
    )
    days_ago = datediff("cutoff", "transaction_date")
    is_historical = days_ago >= 0
    payment_count = count_if(is_historical)
    days_since_payment = F.min(when(is_historical, days_ago))
    source_seq = when(is_historical, col("src_seq"))
    tenure_months = F.max(when(is_historical, days_ago)) / _DAYS_PER_MONTH + 1
    aggregates = {
        "running": days_since_payment < MAX_GAP_DAYS,
        "lapsed": bool_and(is_historical).cast("int"),
        "log_payments": log(payment_count),
        "log_recent_payments": log(count_if(is_historical & (days_ago < LAPSE_DAYS))),
        "regularity": least(payment_count / tenure_months, lit(1.0)),
        "overdue": (days_since_payment >= _MAX_DAYS_PER_MONTH).cast("int"),
        "log_amount": log(F.max(when(is_historical, col("amount_inr")))),
        **{name: max_by(name, source_seq) for name in _CATEGORICAL_FEATURES},
    }
    return (
        payments.filter(days_ago >= -LAPSE_DAYS)
        .groupBy("split", "investor_id", "amfi_code")
        .agg(*alias_columns(aggregates))
        .filter("running")
    )


def predict_lapses(
    ledger: DataFrame, train_cutoff: date, test_cutoff: date
) -> DataFrame:
    """Return the `lapsed` label and predicted probability for each SIP active at either cutoff."""
    if (test_cutoff - train_cutoff).days < LAPSE_DAYS:
        raise ValueError(
            f"Cutoffs under {LAPSE_DAYS} days apart let training see the future"
        )
    cutoffs = {"train": train_cutoff, "test": test_cutoff}
    accounts = materialize_for_training(_get_active_accounts(ledger, cutoffs))
    train_df = accounts.filter(col("split") == "train")
    train_count, lapse_count = train_df.agg(
        count("*"), count_if(col("lapsed") == 1)
    ).first()
    if 0 < lapse_count < train_count:
        model = fit_logistic(
            train_df, "lapsed", _NUMERIC_FEATURES, _CATEGORICAL_FEATURES, ridge=0.003
        )
        scored = model.transform(accounts)
        probability = vector_to_array("probability")[1]
    else:
        # A classifier needs both classes, so fall back to the Laplace-smoothed lapse rate.
        scored = accounts
        probability = lit((lapse_count + 1) / (train_count + 2))
    # Round to six decimals, since later digits depend on floating-point summation order.
    rounded_probability = F.round(probability, 6).alias("lapse_probability")
    return scored.select(
        "split", "investor_id", "amfi_code", "lapsed", rounded_probability
    )


def compute_lapse_auc(predictions: DataFrame) -> DataFrame:
    """Return one row with the test split's lapsed and retained account counts and exact ROC AUC."""
    counts_by_score = (
        predictions.filter(col("split") == "test")
        .groupBy("lapse_probability")
        .agg(F.sum("lapsed").alias("lapses"), F.sum(1 - col("lapsed")).alias("count"))
    )
    lapse_count = F.sum("lapses")
    retained_count = F.sum("count")
    concordant_pairs = F.sum(col("lapses") * (col("smaller") + col("count") / 2))
    return with_cumulative_counts(counts_by_score, "lapse_probability", within=()).agg(
        zeroifnull(lapse_count).alias("lapsed"),
        zeroifnull(retained_count).alias("kept_paying"),
        try_divide(concordant_pairs, lapse_count.cast("double") * retained_count).alias(
            "area_under_roc"
        ),
    )
