import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from countinghouse.functions.arithmetic import percent, percent_change, divide_and_round
from countinghouse.schemas import MONEY_TOTAL, columns
from tests.builders import make_df
from tests.comparison import collect_rows


@pytest.mark.parametrize("places", [0, 2])
def test_division_rounds_half_away_from_zero_at_any_magnitude(spark, places):
    rng = random.Random(places)
    pairs = [
        (num, denom) for num in range(-30, 31) for denom in (-200, -8, -2, 2, 3, 8, 200)
    ]
    pairs += [
        (rng.randrange(-(10**28), 10**28), rng.randrange(1, 10**13)) for _ in range(300)
    ]
    # Just below the rounding midpoint, by a margin that division to six decimal places would lose.
    pairs += [(10**20 - 1, 2 * 10 ** (20 + places))]
    rows = [{"top": f"{num}E-2", "bottom": f"{denom}E-2"} for num, denom in pairs]
    input_df = make_df(spark, columns(top=MONEY_TOTAL, bottom=MONEY_TOTAL), *rows)
    result_df = input_df.withColumn(
        "q", divide_and_round(F.col("top"), F.col("bottom"), places)
    )
    for num, denom, rounded in collect_rows(result_df):
        exact = Fraction(num) / Fraction(denom) * 10**places
        magnitude = math.floor(abs(exact) + Fraction(1, 2))
        assert Fraction(rounded) * 10**places == (
            magnitude if exact > 0 else -magnitude
        )


def test_percentages(spark):
    result_df = spark.range(1).select(
        percent(F.lit(23), F.lit(160)),
        percent(F.lit(1), F.col("id")),
        percent_change(F.lit(15), F.lit(10)),
        percent_change(F.lit(Decimal("-5.00")), F.lit(Decimal("-10.00"))),
        percent_change(F.lit(1), F.lit(None)),
    )
    assert tuple(result_df.first()) == (14.38, None, 50.0, -50.0, None)
