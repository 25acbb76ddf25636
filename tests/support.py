"""Helpers for building small test inputs and comparing results."""

import math
import re
from collections import namedtuple
from contextlib import contextmanager
from datetime import date, timedelta
from functools import cache
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from fundspark.jobs import get_reference_sql
from fundspark.sources.schemas import INPUTS

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def day(day_number):
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def create_raw_table(name, rows):
    """Build a raw Arrow table from dicts. Missing columns are null; `src_seq` defaults to the row number."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUTS[name].types.items()}
    )
    numbered_rows = [
        {"src_seq": src_seq, **row} for src_seq, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def create_raw_df(spark, name, rows):
    return spark.createDataFrame(create_raw_table(name, rows))


def write_raw(folder, **tables):
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_raw_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def read_raw(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def make_nav_rows(code, navs, first_day=1):
    """Build raw NAV rows for consecutive days, skipping days whose value is None."""
    return [
        {"amfi_code": code, "nav_date": str(day(day_number)), "nav": str(nav)}
        for day_number, nav in enumerate(navs, start=first_day)
        if nav is not None
    ]


def make_index_rows(name, values, first_day=1):
    """Build raw index rows for consecutive days, skipping days whose value is None."""
    return [
        {"index_name": name, "index_date": day(day_number), "close_value": float(value)}
        for day_number, value in enumerate(values, start=first_day)
        if value is not None
    ]


def make_transaction(
    txn_type="SIP", amount=100, on=day(1), investor="A", code=1, **extra_columns
):
    """Build a raw investor transaction row."""
    return {
        "investor_id": investor,
        "transaction_date": str(on),
        "amfi_code": code,
        "transaction_type": txn_type,
        "amount_inr": str(amount),
        **extra_columns,
    }


def collect_rows(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


@cache
def sql_result(job, folder):
    """Run the job's reference SQL on the raw tables in `folder` and return column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(path.stem)
        result = conn.sql(get_reference_sql(job))
        return result.columns, result.fetchall()


def get_sql_records(job, folder):
    """Return the rows of `sql_result` as named tuples."""
    columns, rows = sql_result(job, folder)
    return list(map(namedtuple("Record", columns)._make, rows))


def _sort_key(row):
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]


def _values_match(left, right, tolerance):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(
            _values_match(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_rows(df, expected, tolerance=1e-10):
    assert_same_rows(collect_rows(df), expected, tolerance)


def assert_same_rows(actual, expected, tolerance=1e-10):
    """Assert rows match in any order, with doubles equal to nine significant digits or within `tolerance`."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        pair for pair in zip(actual, expected) if not _values_match(*pair, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def write_csv(path, *lines):
    """Write `lines` to `path`, overwriting any existing file and creating parent directories."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


@contextmanager
def recorded_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        execution_list = status_store.executionsList()
        return (execution_list.apply(i) for i in reversed(range(execution_list.size())))

    last_execution_id = next(
        (entry.executionId() for entry in iter_executions_newest_first()), -1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        yield plans
    for execution in takewhile(
        lambda entry: entry.executionId() > last_execution_id,
        iter_executions_newest_first(),
    ):
        plans.append(execution.physicalPlanDescription())


@contextmanager
def recorded_scans(spark):
    """Yield a list that is populated on exit with the location of every file scan run in the block."""
    locations = []
    with recorded_plans(spark) as plans:
        yield locations
    for plan_description in plans:
        # Use the initial plan because the final AQE plan omits scans that returned no rows.
        plan = plan_description.rpartition("== Initial Plan ==")[2]
        locations += re.findall(r"FileScan .*?Location: [^\[]*\[([^\]]*)", plan)


def executed_plan(df):
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.rpartition("== Initial Plan ==")[0] or plan
