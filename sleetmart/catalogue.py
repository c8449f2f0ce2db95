"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``folder``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("loads", "reports", "quality", "analysis", "models", "streaming")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions keyed by name, in package order."""
    registry = {}
    for package in (import_module(f"sleetmart.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                is_public = function.__module__ == module.name and not name.startswith(
                    "_"
                )
                if is_public and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "folder",
                ]:
                    registry[name] = function
    return registry
