"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationwatch.plans import (
    aggregation,
    analysis,
    feeding,
    learning,
    message_log,
    quality,
    station_streams,
    store,
    summaries,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    feeding,
    message_log,
    analysis,
    station_streams,
    aggregation,
    store,
    summaries,
    quality,
    learning,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _PLAN_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
