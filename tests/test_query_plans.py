"""Check the physical plan properties that determine whether a job scales."""

import re

import pytest

from fundspark.jobs import JOBS
from tests.support import recorded_scans

# Jobs that run entirely as a single lazy query plan over a growing table.
LAZY_JOBS = [
    "alpha_beta",
    "benchmark_align",
    "csv_catalog_load",
    "csv_dated_load",
    "fund_metrics",
    "fund_monthly_flows",
    "investor_sector_exposure",
    "key_integrity",
    "kpi_by_category_year",
    "kpi_cards",
    "nav_payload_flatten",
    "nav_wide",
    "own_benchmark_stats",
    "panel_returns",
    "portfolio_overlap",
    "return_correlation",
    "sip_cohort_retention",
    "warehouse_key_check",
]


def get_query_plan(spark, data_dir, job_name):
    query_execution = JOBS[job_name](spark, data_dir)._jdf.queryExecution()
    return spark._jvm.PythonSQLUtils.explainString(query_execution, "formatted")


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_read_columns(plan):
    return [
        re.findall(r"(\w+):\w", schema)
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_joins_or_row_at_a_time_python_udfs(
    spark, tiny_dir, large_scale, name
):
    slow_operators = {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"}
    assert not slow_operators & set(
        extract_operators(get_query_plan(spark, tiny_dir, name))
    )


@pytest.mark.parametrize(
    "name", ["tx_by_state", "investor_sector_exposure", "monthly_avg_nav"]
)
def test_large_fund_table_is_not_broadcast(spark, tiny_dir, large_scale, name):
    assert "BroadcastExchange" not in extract_operators(
        get_query_plan(spark, tiny_dir, name)
    )


@pytest.mark.parametrize(
    "name", ["fund_cagr", "rolling_risk", "nav_spike_flags", "nav_fill_audit"]
)
def test_nav_jobs_shuffle_once_to_deduplicate_and_once_by_fund(spark, tiny_dir, name):
    assert (
        extract_operators(get_query_plan(spark, tiny_dir, name)).count("Exchange") == 2
    )


def test_report_prunes_columns_and_parses_amount_once(spark, tiny_dir):
    plan = get_query_plan(spark, tiny_dir, "tx_by_state")
    ledger_columns = [
        "transaction_date",
        "amfi_code",
        "transaction_type",
        "amount_inr",
        "state",
    ]
    assert extract_read_columns(plan) == [ledger_columns, ["amfi_code"]]
    assert plan.count("PushedFilters: [IsNotNull(amfi_code)]") == 2
    assert plan.count("try_cast(amount_inr") == 1


def test_single_metric_report_prunes_other_metric_columns(spark, tiny_dir):
    plan = get_query_plan(spark, tiny_dir, "top_funds_by_return")
    assert extract_read_columns(plan)[0] == ["amfi_code", "return_3yr_pct"]


@pytest.mark.parametrize(
    "name", ["tx_by_state", "tx_by_gender", "kyc_by_city_tier", "kpi_cards"]
)
def test_transactions_are_aggregated_before_shuffle(spark, tiny_dir, large_scale, name):
    plan = get_query_plan(spark, tiny_dir, name)
    operators_after_scan = extract_operators(
        plan[plan.index("investor_transactions") :]
    )
    assert operators_after_scan.index("HashAggregate") < operators_after_scan.index(
        "Exchange"
    )


@pytest.mark.parametrize("name", ["transaction_units", "investor_positions"])
def test_pricing_scans_raw_inputs_once(spark, tiny_dir, large_scale, name):
    with recorded_scans(spark) as scans:
        JOBS[name](spark, tiny_dir).collect()
    for dataset in ("investor_transactions", "nav_history"):
        assert sum(dataset in location for location in scans) == 1
