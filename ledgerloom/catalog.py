"""Registry of jobs by name, and the reference SQL used to specify and validate them."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "onchain",
    "reports",
    "offchain",
    "ingest",
    "streaming",
    "estimates",
    "graphs",
    "learning",
)

Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions of a package's ``jobs`` module. Each takes a session and an input directory first."""
    module = import_module(f"{__package__}.{package}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs of all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def load_sql_statements(packages: Iterable[str] = PACKAGES) -> dict[str, str]:
    """Load the statements in the packages' ``sql`` directories. They target DuckDB with a UTC session time zone.

    A statement named after a job reproduces that job's result for its default arguments and is not tuned for scale.
    """
    files = (
        file
        for package in packages
        for file in resources.files(f"{__package__}.{package}")
        .joinpath("sql")
        .iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
        if file.name.endswith(".sql")
    }
