"""Finding the ready-made queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillflow.plans import (
    audience,
    catalog,
    changes,
    live,
    logs,
    models,
    operations,
    quality,
    sales,
    serving,
    storage,
    traffic,
    warehouse,
)

_JOB_MODULES = (warehouse, operations, live, logs, changes, storage)
_REPORT_MODULES = (serving, traffic, audience, sales, catalog, quality, models)


class Query(NamedTuple):
    """A ready-made query and, if it has one, its SQL specification."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        return inspect.getdoc(self.run).splitlines()[0]

    @property
    def parameters(self) -> list[str]:
        """The names of the optional parameters, which follow the session and the data folder."""
        return list(inspect.signature(self.run).parameters)[2:]


def discover_queries() -> dict[str, Query]:
    """The public functions of the plan modules."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in (*_JOB_MODULES, *_REPORT_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
