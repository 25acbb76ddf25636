"""Model training and inference jobs. Holdout metrics are saved under `model_quality`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundspark.analytics.cleaning import deduplicate_fund_master, get_nav_observations
from fundspark.models import recommendations, risk_grades, segments, sip_lapses
from fundspark.sources.folders import resolve_output_folder
from fundspark.sources.raw import RawData
from fundspark.sources.sinks import record_metrics, save_table
from fundspark.warehouse.refresh import open_mart


def _record_model_metrics(
    metrics: DataFrame, output_folder: str, model_name: str
) -> None:
    record_metrics(metrics, f"{output_folder}/model_quality", model_name)


def risk_grade_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict risk grades from NAVs and fund style, to grade unrated funds and review rated ones."""
    raw = RawData(spark, data_dir)
    observations = get_nav_observations(raw["nav_history"])
    funds = deduplicate_fund_master(raw["fund_master"])
    predictions = risk_grades.predict_grades(observations, funds)
    accuracy = risk_grades.compute_grade_accuracy(predictions)
    _record_model_metrics(
        accuracy, resolve_output_folder(spark, out_dir), "risk_grades"
    )
    return predictions


def sip_lapse_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_cutoff: str = "2025-06-30",
    test_cutoff: str = "2025-09-30",
) -> DataFrame:
    """Predict which active SIPs will lapse within 90 days, to prioritise investor outreach."""
    ledger = open_mart(spark, data_dir).transactions("amfi_code")
    cutoffs = map(date.fromisoformat, (train_cutoff, test_cutoff))
    predictions = sip_lapses.predict_lapses(ledger, *cutoffs)
    _record_model_metrics(
        sip_lapses.compute_lapse_auc(predictions),
        resolve_output_folder(spark, out_dir),
        "sip_lapses",
    )
    return predictions


def investor_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Segment investors by investment amount, frequency and behaviour."""
    return segments.segment_investors(open_mart(spark, data_dir).transactions(), count)


def fund_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2025-07-01",
    count: int = 5,
) -> DataFrame:
    """Recommend new funds to each investor from purchases before `cutoff`, and save the results."""
    output_folder = resolve_output_folder(spark, out_dir)
    ledger = open_mart(spark, data_dir).transactions("amfi_code", "fund_house")
    purchase_history = recommendations.build_purchase_history(
        ledger, date.fromisoformat(cutoff)
    )
    recommended = save_table(
        recommendations.recommend(purchase_history, count),
        output_folder,
        "recommendations",
    )
    hit_counts = recommendations.count_hits(
        purchase_history,
        model_hits=recommended,
        most_purchased_hits=recommendations.recommend_most_purchased(
            purchase_history, count
        ),
    )
    _record_model_metrics(hit_counts, output_folder, "recommendations")
    return recommended
