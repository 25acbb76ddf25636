"""Fund recommendations based on purchases by investors who use the same fund houses.

An investor's next fund is modelled as a two-component mixture: with probability `house_affinity`
it comes from a fund house they already use, and otherwise from the whole market. Within either
candidate pool (the `shelf` column), a fund is chosen in proportion to its popularity (`appeal`),
the recency-weighted number of investors who bought it. House affinity and popularity are both
estimated from purchases before the cutoff.

Investors are never cross joined with funds. Under this model an investor's best funds are among
the most popular in their fund houses and in the market, so only each pool's top funds are scored.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_and,
    bool_or,
    ceil,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from fundspark.analytics.investors import drop_null_investor_ids
from fundspark.functions.exact import exact_sum
from fundspark.functions.labels import LUMPSUM, SIP, has_type
from fundspark.operators.joins import (
    join_group_aggregates,
    lookup_join,
    with_group_aggregates,
)
from fundspark.operators.ordering import number_rows
from fundspark.operators.rows import union_all
from fundspark.sources.folders import materialize

_ACCOUNT_KEY = ["investor_id", "amfi_code"]
_MARKET_POOL = "market"
_POPULARITY_HALF_LIFE_DAYS = 120


def build_purchase_history(ledger: DataFrame, cutoff: date) -> DataFrame:
    """Materialize one row per investor and purchased fund. `ledger` must include `fund_house`.

    `days_held` is the number of days from the first purchase to the cutoff, or null if there was
    no purchase before it. `recent` flags a purchase in the month before the cutoff, and `later`
    flags one on or after it.
    """
    transaction_date = col("transaction_date")
    before_cutoff = transaction_date < cutoff
    return materialize(
        drop_null_investor_ids(ledger)
        .filter(has_type(SIP, LUMPSUM))
        .groupBy(*_ACCOUNT_KEY, concat(lit("house "), "fund_house").alias("house"))
        .agg(
            F.max(when(before_cutoff, datediff(lit(cutoff), transaction_date))).alias(
                "days_held"
            ),
            bool_or(
                before_cutoff & (transaction_date >= add_months(lit(cutoff), -1))
            ).alias("recent"),
            bool_or(~before_cutoff).alias("later"),
        )
    )


def _filter_holdings(history: DataFrame) -> DataFrame:
    return history.filter(col("days_held").isNotNull())


def _get_candidate_funds(holdings: DataFrame) -> DataFrame:
    """Return recently purchased funds with their popularity (`appeal`) and number of `buyers`."""
    recency_weight = F.pow(0.5, col("days_held") / _POPULARITY_HALF_LIFE_DAYS)
    # Round up to six decimals so the sum is order-independent and always positive.
    popularity = exact_sum(ceil(recency_weight * 1e6) / 1e6)
    return (
        holdings.groupBy("amfi_code", "house")
        .agg(
            popularity.alias("appeal"),
            count("*").alias("buyers"),
            F.max("recent").alias("open"),
        )
        .filter("open")
    )


def _assign_candidate_pools(df: DataFrame) -> DataFrame:
    """Emit each row once per candidate pool (`shelf`): the market and its fund house, if any."""
    exploded = df.withColumn("shelf", explode(array(lit(_MARKET_POOL), "house")))
    return exploded.filter(col("shelf").isNotNull())


def _count_holdings_per_pool(holdings: DataFrame) -> DataFrame:
    """Count each investor's holdings per candidate pool (`owned`) and in total (`all_owned`)."""
    holding_counts = materialize(
        _assign_candidate_pools(holdings)
        .groupBy("investor_id", "shelf")
        .agg(count("*").alias("owned"))
    )
    total_agg = {"all_owned": F.max(when(col("shelf") == _MARKET_POOL, col("owned")))}
    return with_group_aggregates(
        holding_counts, ["investor_id"], total_agg, spread_by="shelf"
    )


def _estimate_house_affinity(holding_counts: DataFrame, funds: DataFrame) -> float:
    """Estimate the chance-corrected probability that two of an investor's funds share a house.

    Each holding is weighted equally, so pairs from one very large portfolio cannot dominate.
    """
    owned, buyers = col("owned"), col("buyers")
    observed_pairs = owned * try_divide(owned - 1, col("all_owned") - 1)
    baseline_pairs = F.sum(buyers) ** 2 - F.sum(buyers**2)
    pair_counts = union_all(
        holding_counts.select("shelf", observed_pairs.alias("own_pairs")),
        funds.groupBy("shelf").agg(baseline_pairs.alias("any_pairs")),
    )
    is_market_pool = col("shelf") == _MARKET_POOL

    def same_house_share(pairs: Column) -> Column:
        share = try_divide(
            F.sum(when(~is_market_pool, pairs)), F.sum(when(is_market_pool, pairs))
        )
        return zeroifnull(share)

    shares = pair_counts.agg(
        same_house_share(col("own_pairs")), same_house_share(col("any_pairs"))
    )
    observed, expected = shares.first()
    if expected >= min(observed, 1):
        return 0.0
    # Round so that floating-point summation order does not affect the recommendations.
    return round((observed - expected) / (1 - expected), 3)


def _rank_candidate_funds(
    holding_counts: DataFrame, pool_rankings: DataFrame, holdings: DataFrame, top_k: int
) -> DataFrame:
    """Score the top funds in each investor's pools and return the best ones not already held.

    If an investor holds n funds in a pool, only its top n + `top_k` funds need to be scored.
    """
    candidate_ranks = holding_counts.withColumn(
        "place", explode(sequence(lit(1), col("owned") + top_k))
    )
    candidates = lookup_join(
        candidate_ranks, pool_rankings, ["shelf", "place"], spread_by="investor_id"
    )
    score = col("base_score") + col("affinity") * col("shelf_score")
    rank_window = Window.partitionBy("investor_id").orderBy(desc("score"), "amfi_code")
    return (
        union_all(
            candidates.select(*_ACCOUNT_KEY, score.alias("score")),
            holdings.select(*_ACCOUNT_KEY),
        )
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("new"),
        )
        .filter("new")
        .select(
            "investor_id", row_number().over(rank_window).alias("position"), "amfi_code"
        )
        .filter(col("position") <= top_k)
    )


def recommend(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Rank up to `top_k` recently purchased funds per investor, excluding their own holdings."""
    holdings = _filter_holdings(history)
    holding_counts = _count_holdings_per_pool(holdings)
    funds = materialize(_assign_candidate_pools(_get_candidate_funds(holdings)))
    house_affinity = _estimate_house_affinity(holding_counts, funds)

    pool_totals = funds.groupBy("shelf").agg(exact_sum("appeal").alias("shelf_appeal"))
    is_market_pool = col("shelf") == _MARKET_POOL
    market_popularity = funds.filter(is_market_pool).agg(exact_sum("appeal")).scalar()
    ranked = number_rows(funds, "place", [desc("appeal"), "amfi_code"], ["shelf"])
    pool_rankings = join_group_aggregates(ranked, pool_totals, ["shelf"]).select(
        "shelf",
        "place",
        "amfi_code",
        ((1 - house_affinity) * col("appeal") / market_popularity).alias("base_score"),
        (house_affinity * col("appeal") / col("shelf_appeal")).alias("shelf_score"),
    )
    pool_weight = when(is_market_pool, 0.0).otherwise(col("owned") / col("all_owned"))
    return _rank_candidate_funds(
        holding_counts.withColumn("affinity", pool_weight),
        pool_rankings,
        holdings,
        top_k,
    )


def recommend_most_purchased(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Rank the funds each investor does not hold by buyer count, as a baseline for `recommend`."""
    holdings = _filter_holdings(history)
    market_pool = {"shelf": lit(_MARKET_POOL)}
    holding_counts = holdings.groupBy("investor_id").agg(count("*").alias("owned"))
    ranked = number_rows(
        _get_candidate_funds(holdings), "place", [desc("buyers"), "amfi_code"]
    )
    return _rank_candidate_funds(
        holding_counts.withColumns({**market_pool, "affinity": lit(0)}),
        ranked.withColumns(
            {**market_pool, "base_score": col("buyers"), "shelf_score": lit(0)}
        ),
        holdings,
        top_k,
    )


def count_hits(history: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Return one row counting each named set's recommendations bought on or after the cutoff."""
    combined = union_all(
        *(df.withColumn("by", lit(name)) for name, df in recommendations.items())
    )
    hits = combined.join(history.filter("later"), _ACCOUNT_KEY, "left_semi")
    return hits.agg(
        *(count_if(col("by") == name).alias(name) for name in recommendations)
    )
