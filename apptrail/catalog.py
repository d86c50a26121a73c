"""Discovery of jobs that run over a directory of stored tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from apptrail import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions that require only ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (streaming, plans):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_job(name, function):
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def _is_job(name: str, function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"] and not name.startswith("_")
