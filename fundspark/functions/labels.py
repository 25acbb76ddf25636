"""Standardisation of free-text transaction types and KYC statuses.

Rules match substrings and are deliberately permissive: `credit` maps to Redemption and
`unverified` maps to Verified. Pass stricter rules to avoid this.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower, when

from fundspark.functions.parsing import as_column

Rules = Mapping[str, Sequence[str]]

SIP = "SIP"
LUMPSUM = "Lumpsum"
REDEMPTION = "Redemption"
UNKNOWN = "Unknown"

# Maps each label to the lowercase substrings that select it; the first match takes precedence.
TYPE_RULES: Rules = {
    SIP: ("sip",),
    LUMPSUM: ("lump", "one time", "onet"),
    REDEMPTION: ("red",),
}
KYC_RULES: Rules = {
    "Verified": ("verify", "verified"),
    "Pending": ("pend",),
    "Rejected": ("rej", "failed"),
}

# Maps each report column to the transaction type it sums.
TYPE_TOTALS = {
    "sip_amount": SIP,
    "lumpsum_amount": LUMPSUM,
    "redemption_amount": REDEMPTION,
}


def _match_label(text: str, rules: Rules) -> str:
    matches = (
        name
        for name, keywords in rules.items()
        if any(keyword in text.lower() for keyword in keywords)
    )
    return next(matches, UNKNOWN)


def _standardise(value: Column | str, rules: Rules, if_null: str | None) -> Column:
    text = as_column(value)
    # Most rows already hold a standard label; equality is cheaper than lowercasing and searching.
    passthrough_labels = [name for name in rules if _match_label(name, rules) == name]
    label = when(text.isNull(), lit(if_null)).when(text.isin(passthrough_labels), text)
    for name, keywords in rules.items():
        label = label.when(reduce(or_, map(lower(text).contains, keywords)), name)
    return label.otherwise(UNKNOWN)


def standard_type(value: Column | str, rules: Rules = TYPE_RULES) -> Column:
    """Map a transaction type to SIP, Lumpsum, Redemption or Unknown. Nulls are preserved."""
    return _standardise(value, rules, if_null=None)


def standard_kyc(value: Column | str, rules: Rules = KYC_RULES) -> Column:
    """Map a KYC status to Verified, Pending, Rejected or Unknown. Nulls become Unknown."""
    return _standardise(value, rules, if_null=UNKNOWN)


def has_type(*types: str) -> Column:
    """Check whether a cleaned transaction has one of the given types."""
    return col("transaction_type").isin(*types)


def amount_for_types(*types: str) -> Column:
    """Return a cleaned transaction's amount if it has one of the given types, otherwise null."""
    return when(has_type(*types), col("amount_inr"))
