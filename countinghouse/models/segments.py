"""Behavioural account segmentation using k-means on standardised features."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.entries import is_card_withdrawal, is_cash, is_credit
from countinghouse.models.features import as_double, log_scale, fraction_of_rows
from countinghouse.operators.joins import filter_not_null


def build_account_features(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger into one row of features per account."""
    return (
        filter_not_null(ledger, "account_id")
        .groupBy("account_id")
        .agg(*(feature.alias(name) for name, feature in _feature_expressions().items()))
    )


def train(accounts: DataFrame, segment_count: int = 6) -> DataFrame:
    """Fit k-means and return one row per `segment` with its centroid in `centre`.

    Each row also holds the `means` and `scales` used for standardisation. `accounts` is read
    several times, so it should be materialized. Returns fewer segments if there are fewer distinct
    feature vectors than `segment_count`.
    """
    feature_cols = list(_feature_expressions())
    # Constant features get scale 0. Compare min and max, as rounding can make the stddev nonzero.
    scale_exprs = [
        F.when(F.min(name) < F.max(name), F.try_divide(F.lit(1), F.stddev_pop(name)))
        for name in feature_cols
    ]
    means, scales = accounts.agg(
        F.array([F.zeroifnull(F.avg(name)) for name in feature_cols]),
        F.array([F.zeroifnull(expr) for expr in scale_exprs]),
    ).first()
    centroids = [[0.0] * len(feature_cols)]
    if any(scales):
        feature_vectors = accounts.select(
            array_to_vector(F.array(_standardise_features(means, scales))).alias(
                "features"
            )
        )
        # The default solver fails when there are fewer distinct points than segments.
        model = KMeans(k=segment_count, maxIter=50, tol=0.01, seed=0, solver="row").fit(
            feature_vectors
        )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return accounts.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(centroids)).alias("segment", "centre"),
        F.lit(means).alias("means"),
        F.lit(scales).alias("scales"),
    )


def assign(accounts: DataFrame, model: DataFrame) -> DataFrame:
    """Add the `segment` with the nearest centroid to account features, including unseen accounts."""
    distances = []
    for segment in model.collect():
        pairs = zip(
            _standardise_features(segment.means, segment.scales),
            segment.centre,
            strict=True,
        )
        squared_distance = sum(
            (value - centroid_value) ** 2 for value, centroid_value in pairs
        )
        distances.append(
            F.struct(
                squared_distance.alias("distance"),
                F.lit(segment.segment).alias("segment"),
            )
        )
    return accounts.withColumn("segment", F.array_min(F.array(distances))["segment"])


def _feature_expressions() -> dict[str, Column]:
    return {
        "activity": F.log1p(F.count("*")),
        "amount_level": log_scale(F.avg("amount")),
        "balance_level": log_scale(F.avg(as_double("balance")), unit=10_000),
        "credit_share": fraction_of_rows(is_credit()),
        "cash_share": fraction_of_rows(is_cash()),
        "card_share": fraction_of_rows(is_card_withdrawal()),
    }


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(_feature_expressions(), means, scales, strict=True)
    ]
