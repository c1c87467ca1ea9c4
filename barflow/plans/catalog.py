"""Registry of all named queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barflow.plans import (
    bars,
    features,
    logs,
    models,
    orders,
    reports,
    safeguards,
    scores,
    streams,
    trades,
    trading,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        bars,
        features,
        trades,
        models,
        scores,
        trading,
        orders,
        logs,
        reports,
        safeguards,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
