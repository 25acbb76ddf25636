"""Investor segmentation by transaction amount, frequency and type."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, log, zeroifnull

from fundspark.analytics.flows import volume_aggs
from fundspark.analytics.investors import drop_null_investor_ids
from fundspark.functions.exact import exact_sum
from fundspark.functions.labels import REDEMPTION, SIP, amount_for_types
from fundspark.sources.folders import materialize_for_training


def build_investor_profiles(ledger: DataFrame) -> DataFrame:
    """Return each investor's transaction count, gross amount, and its SIP and redemption shares."""
    shares = (
        (
            zeroifnull(exact_sum(amount_for_types(tx_type))) / exact_sum("amount_inr")
        ).alias(name)
        for name, tx_type in {"sip_share": SIP, "redemption_share": REDEMPTION}.items()
    )
    return (
        drop_null_investor_ids(ledger)
        .groupBy("investor_id")
        .agg(*volume_aggs(), *shares)
    )


def segment_investors(
    ledger: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each investor profile a `segment` by k-means on standardised log totals and shares.

    Segments are numbered from 0 by ascending amount, so labels are comparable across runs.
    """
    profiles = materialize_for_training(build_investor_profiles(ledger))
    single_segment_df = profiles.withColumn("segment", lit(0))
    if profiles.isEmpty():
        return single_segment_df

    log_features = {"log_amount": log("total_amount"), "log_count": log("tx_count")}
    assembler = VectorAssembler(
        inputCols=[*log_features, "sip_share", "redemption_share"], outputCol="unscaled"
    )
    features = assembler.transform(profiles.withColumns(log_features))
    scaler = StandardScaler(
        withMean=True, inputCol="unscaled", outputCol="features"
    ).fit(features)
    if not any(scaler.std):
        # All feature vectors are identical, and MLlib's k-means fails on a single distinct point.
        return single_segment_df
    features = scaler.transform(features)
    model = KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(features)
    centroid_amounts = [centroid[0] for centroid in model.clusterCenters()]
    clusters_by_amount = lit(
        sorted(range(len(centroid_amounts)), key=centroid_amounts.__getitem__)
    )
    segment = (array_position(clusters_by_amount, col("prediction")) - 1).cast("int")
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))
