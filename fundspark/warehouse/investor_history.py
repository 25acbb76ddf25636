"""SCD Type 2 investor dimension, with one version per profile change."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from fundspark.analytics.investors import drop_null_investor_ids
from fundspark.functions.labels import UNKNOWN

PROFILE_COLUMNS = ("state", "city", "city_tier", "age_group", "gender", "kyc_status")


def _latest_non_null(attribute: str) -> Column:
    non_null_seq = when(col(attribute).isNotNull(), col("src_seq"))
    return max_by(attribute, non_null_seq).alias(attribute)


def build_investor_versions(ledger: DataFrame) -> DataFrame:
    """Build one row per investor and run of consecutive transaction dates with the same profile.

    Attributes are forward-filled: nulls and the KYC status Unknown never overwrite a known value.
    `valid_from` is inclusive; `valid_to` is exclusive, and null for the current version.
    """
    cleaned = drop_null_investor_ids(ledger).withColumn(
        "kyc_status", nullif("kyc_status", lit(UNKNOWN))
    )
    # Pre-aggregate to one row per day to bound window partitions, even for high-volume investors.
    daily_profiles = cleaned.groupBy("investor_id", "transaction_date").agg(
        count("*").alias("tx_count"), *map(_latest_non_null, PROFILE_COLUMNS)
    )
    window = Window.partitionBy("investor_id").orderBy("transaction_date")
    profile = struct(
        *(last(name, True).over(window).alias(name) for name in PROFILE_COLUMNS)
    )
    versions = (
        daily_profiles.withColumn("profile", profile)
        .withColumn("changed", ~col("profile").eqNullSafe(lag("profile").over(window)))
        .withColumn("version_no", count_if("changed").over(window).cast("int"))
        .groupBy("investor_id", "version_no", "profile")
        .agg(
            F.min("transaction_date").alias("valid_from"),
            F.sum("tx_count").alias("tx_count"),
        )
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("investor_id").orderBy("version_no")
    )
    return versions.withColumn("valid_to", valid_to).select(
        "investor_id", "version_no", "valid_from", "valid_to", "profile.*", "tx_count"
    )
