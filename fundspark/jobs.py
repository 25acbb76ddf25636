"""The job registry, and the reference SQL that defines most jobs' expected results."""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from fundspark.plans import (
    charts,
    fund_ranges,
    ingestion,
    investors,
    loading,
    performance,
    predictions,
    quality,
    reporting,
)
from fundspark.streaming import ledger, prices

Jobs = dict[str, Callable[..., DataFrame]]

JOB_MODULES = (
    quality,
    ingestion,
    loading,
    reporting,
    charts,
    performance,
    fund_ranges,
    investors,
    predictions,
    ledger,
    prices,
)


def _is_job(name: str, member: object, module_name: str) -> bool:
    is_module_function = inspect.isfunction(member) and member.__module__ == module_name
    if not is_module_function or name.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the modules' public functions that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(name, member, module.__name__)
    }


JOBS = discover_jobs(*JOB_MODULES)


def get_reference_sql(job: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB query that computes the job's default result from the raw tables, if any.

    The query is written for clarity rather than scale; tests use it to cross-check the job.
    """
    query_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not query_path.is_file():
        return None
    shared_sql = (files("fundspark.plans") / "sql" / "shared_terms.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query_path.read_text(encoding='utf-8')})"
