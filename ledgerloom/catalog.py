"""Registry of all jobs by name, for the CLI and schedulers.

A job is a public function in one of the packages below whose first two parameters are a Spark session
and an input directory. Jobs are discovered automatically and need no explicit registration.
"""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = "plans dashboard quality controls audit analytics receivables incremental streaming models".split()


def discover_jobs(package: str) -> Iterator[Job]:
    """Yield the jobs defined in a ``ledgerloom`` subpackage."""
    parent = import_module(f"ledgerloom.{package}")
    for module_info in pkgutil.iter_modules(parent.__path__, f"{parent.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
            ):
                if list(inspect.signature(member).parameters)[:2] in (
                    ["spark", "data_dir"],
                    ["spark", "export_dir"],
                ):
                    yield member


JOBS: dict[str, Job] = {
    job.__name__: job for package in PACKAGES for job in discover_jobs(package)
}
