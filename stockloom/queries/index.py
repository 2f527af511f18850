"""Query discovery for the CLI."""

import inspect

from stockloom.queries import (
    answers,
    audits,
    dashboard,
    estimates,
    feed,
    layers,
    planning,
)
from stockloom.queries.common import Query


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (layers, audits, answers, dashboard, planning, feed, estimates)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
