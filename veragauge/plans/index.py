"""Registry of plan functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from veragauge.plans import (
    critics,
    errors,
    governance,
    intake,
    kpis,
    learned,
    prices,
    ratings,
    truth,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        kpis,
        prices,
        errors,
        truth,
        ratings,
        critics,
        intake,
        governance,
        learned,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
