"""Pre-load data quality report: a single JSON document covering the ten raw datasets."""

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, from_json, inline, lit

from fundspark.analytics import profiling
from fundspark.session import run_concurrently
from fundspark.sources.raw import RawData
from fundspark.sources.schemas import DATASETS

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    generated_at string,
    expected_datasets array<string>,
    available_datasets array<string>,
    missing_datasets array<string>,
    profiles map<string, struct<
        rows: bigint, columns: bigint, nulls: bigint, duplicates: bigint, error: string>>,
    fetch_statuses map<string, struct<responses: bigint, records: bigint>>,
    master_summary struct<
        row_count: bigint, unique_fund_houses: bigint, fund_houses_sample: array<string>,
        unique_categories: bigint, categories_sample: array<string>, unique_subcategories: bigint,
        risk_grades: array<string>, code_column: string, sample_codes: array<string>,
        total_codes: bigint, error: string>,
    code_reconciliation struct<
        matched: bigint, missing_in_nav_count: bigint, extra_in_nav_count: bigint,
        missing_sample: array<string>, extra_sample: array<string>, error: string>
"""

# Spark error classes caused by bad input files.
_READ_ERRORS = ("FAILED_READ_FILE", "UNABLE_TO_INFER_SCHEMA", "COLUMN_ALREADY_EXISTS")

_PROFILE_COUNTS = ("rows", "columns", "nulls", "duplicates")
_MASTER_COUNTS = (
    "unique_fund_houses",
    "unique_categories",
    "unique_subcategories",
    "total_codes",
)
_CODE_COUNTS = ("matched", "missing_in_nav_count", "extra_in_nav_count")


def _is_read_error(error: Exception) -> bool:
    """Return whether the error was caused by the input data rather than the cluster."""
    if not isinstance(error, PySparkException | Py4JJavaError):
        return True
    return any(
        error_class in str(error) for error_class in _READ_ERRORS
    ) and "OutOfMemoryError" not in str(error)


def _section(raw: RawData, summarise: Callable[..., DataFrame], *datasets: str) -> dict:
    """Return the datasets' one-row summary as a dict, or an `error` entry on a read error."""
    try:
        return summarise(*map(raw.as_stored, datasets)).collect()[0].asDict()
    except (FileNotFoundError, ValueError, PySparkException, Py4JJavaError) as error:
        if not _is_read_error(error):
            raise
        log.warning(
            "No %s of %s: %s", summarise.__name__, " and ".join(datasets), error
        )
        return {"error": " ".join(str(error).splitlines()[:2])}


def _count_by_status(statuses: DataFrame) -> dict:
    totals = statuses.groupBy("status").agg(F.count("*"), F.sum("row_count")).collect()
    return {
        status: {"responses": count, "records": records}
        for status, count, records in totals
    }


def build_report(raw: RawData, fetch_statuses: DataFrame | None = None) -> DataFrame:
    """Build the report as one nested row. Missing or unreadable datasets are noted, not fatal."""
    sections = {
        name: partial(_section, raw, profiling.table_profile, name) for name in DATASETS
    }
    sections["master"] = partial(_section, raw, profiling.master_summary, "fund_master")
    sections["codes"] = partial(
        _section, raw, profiling.code_reconcile, "fund_master", "nav_history"
    )
    results = run_concurrently(raw.spark, sections)
    report = {
        "generated_at": datetime.now(UTC).isoformat(timespec="seconds"),
        "expected_datasets": list(DATASETS),
        "available_datasets": [name for name in DATASETS if name in raw],
        "missing_datasets": [name for name in DATASETS if name not in raw],
        "profiles": {name: results[name] for name in DATASETS},
        "fetch_statuses": (
            None if fetch_statuses is None else _count_by_status(fetch_statuses)
        ),
        "master_summary": results["master"],
        "code_reconciliation": results["codes"],
    }
    report_struct = from_json(lit(json.dumps(report)), REPORT_SCHEMA)
    return raw.spark.range(1, numPartitions=1).select(inline(array(report_struct)))


def save_report(report: DataFrame, folder: str) -> DataFrame:
    """Overwrite `<folder>/data_quality_report` with a single JSON file and read it back."""
    path = f"{folder}/data_quality_report"
    report.write.json(path, mode="overwrite")
    return report.sparkSession.read.json(path, schema=REPORT_SCHEMA)


def extract_report_counts(report: DataFrame) -> DataFrame:
    """Unpivot the report's counts to `(subject, metric, value)`; failed sections give nulls."""
    fields = {
        (name, metric): f"profiles.{name}.{metric}"
        for name in DATASETS
        for metric in _PROFILE_COUNTS
    }
    fields |= {
        ("master", metric): f"master_summary.{metric}" for metric in _MASTER_COUNTS
    }
    fields |= {
        ("codes", metric.removesuffix("_count")): f"code_reconciliation.{metric}"
        for metric in _CODE_COUNTS
    }
    stack_args = ", ".join(
        f"'{subject}', '{metric}', {field}"
        for (subject, metric), field in fields.items()
    )
    return report.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (subject, metric, value)"
    )
