"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "curation",
    "counting",
    "checkpoints",
    "temperature",
    "niches",
    "publishing",
    "releases",
    "rasters",
    "quality",
    "ranges",
    "climate",
    "taxonomy",
    "sketches",
    "models",
    "streams",
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries keyed by name. Every public function defined in a query module is a query."""
    modules = [
        importlib.import_module(f"{__package__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
