"""Client demographic metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse import labels
from countinghouse.functions.arithmetic import percent, divide_and_round


def compute_gender_distribution(clients: DataFrame) -> DataFrame:
    """Return one row of male and female client counts. A count with no rows is null, not 0."""
    return clients.agg(*_counts_by_sex())


def compute_demographic_kpi(
    clients_with_age: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return average salary, average age and counts by sex for each known district with clients."""
    per_district = clients_with_age.groupBy("district_id").agg(
        divide_and_round(F.sum("age"), F.count("age"), places=0)
        .cast("long")
        .alias("average_age"),
        *_counts_by_sex(),
        F.count("*").alias("total_client"),
    )
    return per_district.join(
        districts, F.col("district_id") == F.col("district_code")
    ).select(
        "district_id",
        "district_name",
        "average_salary",
        "average_age",
        "male_client",
        "female_client",
        percent(F.col("female_client"), F.col("male_client")).alias(
            "female_to_male_ratio"
        ),
        "total_client",
    )


def age_band(year: Column) -> Column:
    """Return a client's ten-year age band in `year`, e.g. 30 for ages 30 to 39."""
    return (
        (F.floor((year - F.year("birth_date")) / 10) * 10).cast("int").alias("age_band")
    )


def _counts_by_sex() -> list[Column]:
    aliases = {labels.MALE: "male_client", labels.FEMALE: "female_client"}
    return [
        F.sum(F.when(F.col("sex") == sex, 1)).alias(name)
        for sex, name in aliases.items()
    ]
