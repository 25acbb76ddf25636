"""Fund holdings, sector allocation and investor look-through exposure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from fundspark.functions.exact import exact_sum
from fundspark.operators.joins import lookup_join
from fundspark.operators.parts import repartition_by_key
from fundspark.operators.rows import is_broadcastable

UNCLASSIFIED = "Unclassified"


def get_latest_holdings(portfolio_holdings: DataFrame) -> DataFrame:
    """Return each fund's latest disclosure: one row per security, with `weight` and `sector`.

    Deduplication keeps the row with the highest weight, breaking ties by ascending sector name.
    """
    valid_holdings = portfolio_holdings.dropna(
        subset=["amfi_code", "portfolio_date", "security_id"]
    )
    sort_key = struct(
        (-unix_date("portfolio_date")).alias("age"),
        (-col("weight")).alias("lightness"),
        coalesce("sector", lit(UNCLASSIFIED)).alias("sector"),
    )
    # Deduplicate first so each fund's window partition is bounded by the number of securities.
    return (
        valid_holdings.filter("weight > 0")
        .groupBy("amfi_code", "security_id")
        .agg(F.min(sort_key).alias("best"))
        .withColumn(
            "least_age", F.min("best.age").over(Window.partitionBy("amfi_code"))
        )
        .filter(col("best.age") == col("least_age"))
        .selectExpr(
            "amfi_code", "security_id", "-best.lightness AS weight", "best.sector"
        )
    )


def sector_allocation(
    portfolio_holdings: DataFrame, funds: DataFrame, category: str = "Equity"
) -> DataFrame:
    """Sum the disclosed weights of a category's funds by sector, without weighting by fund size."""
    category_funds = funds.filter(col("category") == category).select("amfi_code")
    sectors = (
        portfolio_holdings.filter(col("sector").isNotNull())
        .groupBy("amfi_code", "sector")
        .agg(exact_sum("weight").alias("weight"))
        .join(category_funds, "amfi_code")
        .groupBy("sector")
        .agg(zeroifnull(exact_sum("weight")).alias("total_weight"))
    )
    grand_total = sectors.agg(exact_sum("total_weight")).scalar()
    return sectors.withColumn("share", try_divide("total_weight", grand_total))


def compute_sector_exposure(positions: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute each investor's look-through sector exposure in INR from `get_latest_holdings`."""
    weights = holdings.groupBy("amfi_code", "sector").agg(
        F.sum("weight").alias("weight")
    )
    open_positions = positions.filter("market_value > 0")

    def join_sector_weights(df: DataFrame) -> DataFrame:
        return lookup_join(df, weights, ["amfi_code"], spread_by="investor_id", salts=8)

    # The aggregation and the window reuse one shuffle by investor. With a broadcast join, shuffle
    # first, before each position fans out to one row per sector.
    if is_broadcastable(weights):
        sector_positions = join_sector_weights(
            repartition_by_key(open_positions, "investor_id")
        )
    else:
        sector_positions = repartition_by_key(
            join_sector_weights(open_positions), "investor_id"
        )
    exposure = sector_positions.groupBy("investor_id", "sector").agg(
        F.sum(col("market_value") * col("weight") / 100).alias("exposure")
    )
    total = F.sum("exposure").over(Window.partitionBy("investor_id"))
    return exposure.withColumn("share", try_divide("exposure", total))
