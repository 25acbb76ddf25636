"""Logistic regression over a mix of numeric and categorical columns."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame

_NUM_HASHED_FEATURES = 256


def fit_logistic(
    train_df: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    ridge: float,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression pipeline on class labels 0, 1, ...

    Columns in `numbers` must be non-null; columns in `categories` may contain nulls. Categorical
    features are hashed, so no vocabulary is collected and unseen values are handled safely.
    """
    hasher = FeatureHasher(numFeatures=_NUM_HASHED_FEATURES, outputCol="hashed")
    stages = [
        hasher.setParams(inputCols=list(categories), categoricalCols=list(categories)),
        VectorAssembler(inputCols=[*numbers, "hashed"], outputCol="features"),
        LogisticRegression(labelCol=label, regParam=ridge, maxIter=30, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(train_df)
