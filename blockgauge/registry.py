"""Job discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from blockgauge import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public batch and streaming functions requiring exactly ``(spark, data_dir)``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required_params = [p.name for p in parameters if p.default is p.empty]
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and required_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
