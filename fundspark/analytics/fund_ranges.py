"""Fund house product range analytics: summaries, return correlations and holdings overlap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    count,
    grouping_id,
    lit,
    unix_date,
    when,
)

from fundspark.analytics.cleaning import drop_null_fund_codes
from fundspark.analytics.returns import with_daily_returns
from fundspark.functions.exact import exact_sum
from fundspark.operators import similarity
from fundspark.operators.components import connected_components
from fundspark.operators.joins import join_group_aggregates
from fundspark.operators.rows import first_per_key, union_all

_PAIR_COLUMN_NAMES = {"group": "fund_house", "a": "code_a", "b": "code_b"}


def _get_house_members(funds: DataFrame) -> DataFrame:
    return funds.select("amfi_code", "fund_house").dropna().toDF("member", "group")


def _build_return_vectors(observations: DataFrame) -> DataFrame:
    returns = with_daily_returns(observations).filter(col("daily_return").isNotNull())
    return similarity.pack_vectors(
        returns, "amfi_code", unix_date("nav_date"), "daily_return"
    )


def _build_return_tiles(observations: DataFrame, funds: DataFrame) -> DataFrame:
    return similarity.assign_tiles(
        _build_return_vectors(observations), _get_house_members(funds)
    )


def _rename_pair_columns(pairs: DataFrame, shared: str, score: str) -> DataFrame:
    column_mapping = {**_PAIR_COLUMN_NAMES, "shared": shared, "score": score}
    return pairs.select(*column_mapping).withColumnsRenamed(column_mapping)


def compute_house_correlations(observations: DataFrame, funds: DataFrame) -> DataFrame:
    """Correlate the observed returns of each fund pair within a house over their common dates."""
    pairs = similarity.compute_correlations(_build_return_tiles(observations, funds))
    return _rename_pair_columns(pairs, shared="common_days", score="correlation")


def correlation_matrix(observations: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Compute the full, symmetric correlation matrix of the given funds, one column per code."""
    vectors = _build_return_vectors(observations.filter(col("amfi_code").isin(*codes)))
    members = vectors.select("member", lit("listed").alias("group"))
    pairs = similarity.compute_correlations(similarity.assign_tiles(vectors, members))
    has_variance = array_min("entries.value") < array_max("entries.value")
    cells = (
        pairs.select("a", "b", "score")
        .union(pairs.select("b", "a", "score"))
        .union(vectors.select("member", "member", when(has_variance, 1.0)))
    )
    by_fund = cells.withColumnRenamed("a", "amfi_code").groupBy("amfi_code")
    return by_fund.pivot("b", sorted(set(codes))).max("score").orderBy("amfi_code")


def cluster_correlated_funds(
    observations: DataFrame,
    funds: DataFrame,
    min_days: int = 60,
    min_correlation: float = 0.9,
) -> DataFrame:
    """Cluster each house's funds into connected components of highly correlated pairs.

    Each cluster is identified by its smallest fund code. Isolated funds form singleton clusters.
    """
    tiles = _build_return_tiles(observations, funds)
    components = connected_components(
        similarity.build_correlation_edges(tiles, min_days, min_correlation)
    )
    clusters = (
        union_all(
            funds.select("amfi_code"), components.withColumnRenamed("node", "amfi_code")
        )
        .groupBy("amfi_code")
        .agg(coalesce(F.min("root"), "amfi_code").alias("group_code"))
    )
    cluster_sizes = clusters.groupBy("group_code").agg(count("*").alias("group_size"))
    return join_group_aggregates(clusters, cluster_sizes, ["group_code"])


def compute_holdings_overlap(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute pairwise portfolio overlap within each house from `get_latest_holdings` output."""
    vectors = similarity.pack_vectors(
        holdings, "amfi_code", col("security_id"), "weight"
    )
    pairs = similarity.compute_overlaps(
        similarity.assign_tiles(vectors, _get_house_members(funds))
    )
    return _rename_pair_columns(pairs, shared="common_securities", score="overlap_pct")


def summarize_fund_ranges(funds: DataFrame, scheme_performance: DataFrame) -> DataFrame:
    """Build a cube of fund count, average expense ratio and AUM by house, category and risk.

    `rolled_up` is a bitmask of rolled-up dimensions: 4 for house, 2 for category and 1 for risk.
    """
    deduped_performance = first_per_key(
        drop_null_fund_codes(scheme_performance), ["amfi_code"]
    )
    dimensions = ["fund_house", "category", "risk_category"]
    return (
        funds.join(
            deduped_performance.select("amfi_code", "aum_crore"), "amfi_code", "left"
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            count("*").alias("fund_count"),
            avg("expense_ratio_pct").alias("avg_expense_ratio"),
            exact_sum("aum_crore").alias("total_aum_crore"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "fund_count",
            "avg_expense_ratio",
            "total_aum_crore"
        )
    )
