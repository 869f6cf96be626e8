"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bathecast.queries import (
    comparison,
    forecasts,
    ingest,
    own_models,
    predictions,
    quality,
    runs,
    serving,
    site_tables,
    warning_models,
    weather,
)

_MODULES = (
    ingest,
    weather,
    quality,
    site_tables,
    forecasts,
    warning_models,
    comparison,
    predictions,
    own_models,
    serving,
    runs,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
