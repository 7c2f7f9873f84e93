"""Job discovery based on function signatures."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewdesk import models, plans, streaming

Job = Callable[..., DataFrame]

_JOB_PARAMETER_PREFIXES = (["spark", "source"], ["spark", "data_dir"])


def discover_jobs() -> dict[str, Job]:
    """Return all public functions that take a session and the raw tables, keyed by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_public_definition = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public_definition and leading_params in _JOB_PARAMETER_PREFIXES:
                    jobs[name] = function
    return dict(sorted(jobs.items()))
