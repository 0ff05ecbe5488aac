"""Helpers for building array column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding the per-element JVM calls that `lit` makes."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
