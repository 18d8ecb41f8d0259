"""Predefined plans: each takes a SparkSession and a directory of input tables, runs a job and returns its result.

Plans that write use a temporary warehouse and return the data read back from it, so they are safe to run on any data.
Where a result can be expressed in SQL, the constant after the plan holds a DuckDB query that tests compare it against.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame


class Plan(NamedTuple):
    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]


def all_plans() -> dict[str, Plan]:
    """Discover the public functions in this package's public modules and return them as plans keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__):
        if module_info.name.startswith("_"):
            continue
        module = import_module(f"{__name__}.{module_info.name}")
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                plans[name] = Plan(member, getattr(module, f"{name.upper()}_SQL", None))
    return plans
