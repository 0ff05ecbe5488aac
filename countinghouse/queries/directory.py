"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from countinghouse.queries import (
    accounts,
    cards,
    cleaning,
    clients,
    costs,
    files,
    loans,
    performance,
    predictions,
    quality,
)

TOPICS = (
    files,
    cleaning,
    quality,
    clients,
    performance,
    accounts,
    cards,
    costs,
    loans,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
