"""Forecast monthly transaction counts using a linear trend and seasonal factors."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.dates import month_index
from countinghouse.operators.joins import count_copies
from countinghouse.sources.scratch import materialize

# Additive smoothing that shrinks the seasonal factor of low-volume months towards 1.
SEASONAL_SMOOTHING = 5


def forecast_volumes(
    ledger: DataFrame, start: date, months: int = 6, half_life_months: float = 6
) -> DataFrame:
    """Return forecast and actual counts per standard operation for `months` months from `start`.

    The model is fitted on every month from the ledger's first up to `start`, with weights that
    halve every `half_life_months`. The trend is a weighted least-squares line. Each calendar
    month's seasonal factor is the smoothed ratio of its actual counts to that trend.
    """
    offset = F.col("offset")
    with_offset = ledger.withColumn(
        "offset", month_index("date") - month_index(F.lit(start))
    )
    counts = count_copies(with_offset.filter(offset < months), "operation", "offset")
    counts = materialize(
        counts.filter(F.col("operation").isin(*labels.OPERATIONS)), "volumes"
    )
    series = (
        counts.agg(F.least(F.min(offset), F.lit(0)).alias("first"))
        .select(F.explode(F.sequence("first", F.lit(months - 1))).alias("offset"))
        .withColumn("operation", F.explode(F.lit(list(labels.OPERATIONS))))
        .join(counts, ["operation", "offset"], "left")
        .withColumn("actual_count", F.zeroifnull("copies"))
        .withColumn("weight", F.when(offset < 0, F.pow(2.0, offset / half_life_months)))
        .withColumn("trend", _linear_trend())
    )
    season_window = Window.partitionBy("operation", F.pmod(offset, F.lit(12)))
    observed, expected = (
        F.zeroifnull(F.sum(F.col("weight") * F.col(name)).over(season_window))
        + SEASONAL_SMOOTHING
        for name in ("actual_count", "trend")
    )
    return (
        series.withColumn("forecast_count", F.col("trend") * observed / expected)
        .filter(offset >= 0)
        .select(
            "operation",
            F.add_months(F.trunc(F.lit(start), "month"), offset).alias("month_start"),
            "actual_count",
            "forecast_count",
        )
    )


def _linear_trend() -> Column:
    """Return the fitted trend for each month: flat with one month of history, and 0 with none."""
    operation_window = Window.partitionBy("operation")
    offset = F.col("offset").cast("double")
    count = F.col("actual_count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value).over(operation_window) / F.sum(
            "weight"
        ).over(operation_window)

    covariance = weighted_mean(offset * count) - weighted_mean(offset) * weighted_mean(
        count
    )
    variance = weighted_mean(offset * offset) - weighted_mean(offset) ** 2
    slope = F.when(
        F.count("weight").over(operation_window) > 1, covariance / variance
    ).otherwise(0)
    return F.greatest(
        weighted_mean(count) + slope * (offset - weighted_mean(offset)), F.lit(0.0)
    )
