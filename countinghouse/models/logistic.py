"""Logistic regression with the fitted model stored as a single-row DataFrame of feature weights."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.sources.scratch import materialize

INTERCEPT = "intercept"


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a model that predicts the boolean `label_col` from `feature_cols`.

    If either class is missing, return an intercept-only model with the smoothed log odds.
    """
    examples = materialize(examples.select(*feature_cols, label_col), "examples")
    positives, negatives = examples.agg(
        F.count_if(label_col), F.count_if(~F.col(label_col))
    ).first()
    intercept, weights = F.log(F.lit((positives + 1) / (negatives + 1))), [0.0] * len(
        feature_cols
    )
    if positives and negatives:
        model = LogisticRegression(regParam=0.01, tol=1e-4, aggregationDepth=3).fit(
            examples.select(
                array_to_vector(F.array(*feature_cols)).alias("features"),
                F.col(label_col).cast("double").alias("label"),
            )
        )
        intercept, weights = F.lit(model.intercept), model.coefficients.tolist()
    return examples.sparkSession.range(1, numPartitions=1).select(
        intercept.alias(INTERCEPT),
        *(
            F.lit(weight).alias(name)
            for name, weight in zip(feature_cols, weights, strict=True)
        ),
    )


def predict_probability(model: DataFrame) -> Column:
    """Return the predicted probability as an expression over the model's feature columns."""
    weights = model.first().asDict()
    log_odds = F.lit(weights.pop(INTERCEPT))
    for name, weight in weights.items():
        log_odds += F.col(name) * weight
    return 1 / (1 + F.exp(-log_odds))
