"""Risk grade classification from a fund's daily returns and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_set,
    count,
    count_if,
    get,
    lit,
    log,
    stddev_pop,
    when,
    zeroifnull,
)

from fundspark.analytics.returns import with_daily_returns
from fundspark.models.logistic import fit_logistic
from fundspark.sources.folders import materialize_for_training

GRADES = ("Low", "Moderate", "Moderately High", "High", "Very High")
MIN_OBSERVATIONS = 21

# Every fifth AMFI code is held out of training to measure accuracy.
_HOLDOUT_MODULUS = 5
# Larger daily returns are treated as data errors (a misplaced decimal point), not volatility.
_MAX_ABS_RETURN = 0.3
_RETURN_FLOOR = 1e-5


def _build_features(observations: DataFrame, funds: DataFrame) -> DataFrame:
    valid_return = when(F.abs("daily_return") < _MAX_ABS_RETURN, col("daily_return"))
    volatility = zeroifnull(stddev_pop(valid_return))
    return_stats = (
        with_daily_returns(observations)
        .groupBy("amfi_code")
        .agg(
            count("*").alias("observations"),
            volatility.alias("volatility"),
            log(volatility + _RETURN_FLOOR).alias("log_volatility"),
            (count_if(valid_return < 0) / count("*")).alias("losing_days"),
        )
        .filter(col("observations") >= MIN_OBSERVATIONS)
    )
    grade = when(col("risk_category").isin(*GRADES), col("risk_category"))
    is_holdout = col("amfi_code") % _HOLDOUT_MODULUS == 0
    split = when(grade.isNull(), "unrated").when(is_holdout, "test").otherwise("train")
    fund_attributes = funds.select(
        "amfi_code",
        "category",
        "sub_category",
        split.alias("split"),
        grade.alias("given_grade"),
    )
    return return_stats.join(fund_attributes, "amfi_code")


def predict_grades(observations: DataFrame, funds: DataFrame) -> DataFrame:
    """Fit on the train split and return a `predicted_grade` for every fund with enough prices."""
    features = materialize_for_training(_build_features(observations, funds))
    train_df = features.filter(col("split") == "train")
    train_grades = sorted(train_df.agg(collect_set("given_grade")).first()[0])
    grades = array(*map(lit, train_grades)).cast("array<string>")
    if len(train_grades) > 1:
        model = fit_logistic(
            train_df.withColumn(
                "label", array_position(grades, col("given_grade")) - 1
            ),
            label="label",
            numbers=["volatility", "log_volatility", "losing_days"],
            categories=["category", "sub_category"],
            ridge=0.01,
        )
        scored = model.transform(features)
    else:
        scored = features.withColumn("prediction", lit(0))
    predicted_grade = get(grades, col("prediction").cast("int"))
    return scored.select(
        "amfi_code", "split", "given_grade", predicted_grade.alias("predicted_grade")
    )


def compute_grade_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the fund count and prediction accuracy for the test split."""
    is_correct = col("predicted_grade").eqNullSafe(col("given_grade")).cast("int")
    test_df = predictions.filter(col("split") == "test")
    return test_df.agg(
        count("*").alias("test_funds"), avg(is_correct).alias("accuracy")
    )
