"""Discovery of the built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loamwatch import plans

_HELPER_MODULES = ("catalog", "inputs", "shared_sql")


class Job(NamedTuple):
    """A job function with its module name, docstring summary line and equivalent SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    group: str
    summary: str
    sql: str | None


def all_jobs() -> dict[str, Job]:
    """Return a :class:`Job` for every public function in the job modules, keyed by name."""
    jobs = {}
    for _, module_name, _ in pkgutil.iter_modules(plans.__path__):
        if module_name in _HELPER_MODULES:
            continue
        module = import_module(f"{plans.__name__}.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                summary = inspect.getdoc(function).splitlines()[0]
                sql = getattr(module, f"{name.upper()}_SQL", None)
                jobs[name] = Job(function, module_name, summary, sql)
    return jobs
