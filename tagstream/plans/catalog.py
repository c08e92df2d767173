"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagstream import plans

Job = Callable[[SparkSession, str], DataFrame]

_JOB_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def all_jobs() -> dict[str, Job]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__annotations__ == _JOB_SIGNATURE
    }
