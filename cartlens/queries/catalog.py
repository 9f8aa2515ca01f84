"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartlens.queries import (
    audits,
    dashboards,
    diagnosis,
    ingestion,
    marts,
    monitoring,
    streams,
    visitors,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            marts,
            ingestion,
            audits,
            dashboards,
            monitoring,
            diagnosis,
            visitors,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
