import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from fundspark.plans import investors, loading, predictions, quality, reporting
from fundspark.sources.raw import RawData
from fundspark.warehouse import refresh, reports, star
from fundspark.warehouse.integrity import KeyViolation, check_keys
from fundspark.warehouse.kpis import compute_kpis
from fundspark.warehouse.mart import RawMart, StarMart, PreaggregatedMart
from tests.support import (
    assert_rows,
    executed_plan,
    recorded_plans,
    recorded_scans,
    collect_rows,
    sql_result,
    make_transaction,
    write_raw,
)

TABLE_JOBS = {
    "dim_fund": loading.dim_fund_build,
    "dim_date": loading.dim_date_build,
    "fact_nav": loading.fact_nav_load,
    "fact_transactions": loading.fact_transactions_load,
    "fact_performance": loading.fact_performance_load,
    "fact_aum": loading.fact_aum_load,
}
WAREHOUSE_READERS = [
    *(getattr(reporting, report.__name__) for report in reports.STANDARD_REPORTS),
    reporting.dashboard_refresh,
    reporting.kpi_cards,
    reporting.kpi_by_category_year,
    investors.fund_monthly_flows,
]


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("warehouse"))
    loading.warehouse_refresh(spark, odd_dir, folder)
    return folder


def read_csv_rows(folder):
    for path in sorted(Path(folder).glob("*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def assert_tables_match_sql(spark, warehouse_dir, data_dir):
    refresh.open_warehouse(spark, warehouse_dir)
    for name, job in TABLE_JOBS.items():
        columns, expected = sql_result(job, data_dir)
        assert_rows(spark.sql(f"SELECT {', '.join(columns)} FROM {name}"), expected)


def test_published_tables_are_queryable_with_sql(spark, warehouse, odd_dir):
    assert_tables_match_sql(spark, warehouse, odd_dir)


def test_refresh_saves_cleaned_data_and_all_reports(spark, warehouse):
    release = refresh.find_latest_release(spark, warehouse)
    for folder, expected_count in {"cleaned": 3, "reports": 10}.items():
        outputs = list(Path(release, folder).iterdir())
        assert len(outputs) == expected_count and all(
            next(read_csv_rows(output)) for output in outputs
        )


@pytest.mark.parametrize("job", WAREHOUSE_READERS)
def test_reports_match_for_warehouse_and_raw_inputs(spark, warehouse, odd_dir, job):
    assert_rows(job(spark, warehouse), sql_result(job, odd_dir)[1])


def test_model_results_match_for_warehouse_and_raw_inputs(spark, warehouse, odd_dir):
    expected = collect_rows(predictions.sip_lapse_model(spark, odd_dir))
    assert_rows(predictions.sip_lapse_model(spark, warehouse), expected)


def test_failed_load_publishes_nothing_and_rerun_produces_same_tables(
    spark, warehouse, odd_dir, tiny_dir, monkeypatch
):
    previous_release = refresh.find_latest_release(spark, warehouse)
    fact_aum = star.fact_aum
    exports = set(Path(previous_release, "cleaned").rglob("*"))
    with monkeypatch.context() as patch, pytest.raises(KeyViolation, match="aum_id"):
        patch.setattr(
            star, "fact_aum", lambda *args: fact_aum(*args).withColumn("aum_id", lit(7))
        )
        loading.warehouse_refresh(spark, tiny_dir, warehouse)
    assert refresh.find_latest_release(spark, warehouse) == previous_release
    assert exports and set(Path(previous_release, "cleaned").rglob("*")) == exports

    loading.warehouse_refresh(spark, odd_dir, warehouse)
    assert refresh.find_latest_release(spark, warehouse) != previous_release
    assert_tables_match_sql(spark, warehouse, odd_dir)


def test_detects_primary_unique_and_foreign_key_violations(spark, warehouse):
    tables = refresh.open_warehouse(spark, warehouse)

    def append_modified_row(name, **overrides):
        return tables[name].union(tables[name].limit(1).withColumns(overrides))

    invalid_tables = tables | {
        "dim_fund": append_modified_row("dim_fund", fund_id=lit(-7)),
        "fact_nav": append_modified_row("fact_nav", date_id=lit(0)),
        "fact_aum": append_modified_row("fact_aum", aum_id=lit(None)),
    }
    checks = collect_rows(check_keys(invalid_tables))
    assert len(checks) == 14
    assert {row[:3]: row[4:] for row in checks if any(row[4:])} == {
        ("dim_fund", "amfi_code", "unique"): (0, 1),
        ("fact_nav", "nav_id", "primary"): (0, 1),
        ("fact_nav", "date_id", "foreign"): (0, 1),
        ("fact_aum", "aum_id", "primary"): (1, 1),
    }


def test_keys_sharing_a_scan_are_counted_separately(spark, either_scale):
    def create_df(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    fact_rows = [
        (0, 0, 64),
        (0, 64, 0),
        (64, 64, None),
        (-1, None, 64),
        (None, 0, 0),
        (None, 7, 7),
    ]
    tables = {
        "dim_fund": create_df(
            "fund_id long, amfi_code string", (0, "1"), (0, "1"), (None, None)
        ),
        "dim_date": create_df("date_id long, date date", (64, None)),
        "fact_nav": create_df("nav_id long, fund_id long, date_id long", *fact_rows),
        "fact_transactions": create_df("tx_id long, fund_id long, date_id long"),
        "fact_performance": create_df("perf_id long, fund_id long", (None, None)),
        "fact_aum": create_df("aum_id long, date_id long", (1, 64), (2, 0)),
    }
    expected = [
        ("dim_fund", "fund_id", "primary", 3, 1, 2),
        ("dim_fund", "amfi_code", "unique", 3, 1, 1),
        ("dim_date", "date_id", "primary", 1, 0, 0),
        ("dim_date", "date", "unique", 1, 1, 0),
        ("fact_nav", "nav_id", "primary", 6, 2, 3),
        ("fact_nav", "fund_id", "foreign", 6, 1, 3),
        ("fact_nav", "date_id", "foreign", 6, 1, 3),
        ("fact_transactions", "tx_id", "primary", 0, 0, 0),
        ("fact_transactions", "fund_id", "foreign", 0, 0, 0),
        ("fact_transactions", "date_id", "foreign", 0, 0, 0),
        ("fact_performance", "perf_id", "primary", 1, 1, 1),
        ("fact_performance", "fund_id", "foreign", 1, 1, 0),
        ("fact_aum", "aum_id", "primary", 2, 0, 0),
        ("fact_aum", "date_id", "foreign", 2, 0, 1),
    ]
    assert_rows(check_keys(tables), expected)


@pytest.mark.parametrize("source", ["odd_dir", "empty_dir"])
def test_preaggregated_reports_match_fact_table_reports(
    spark, request, source, tmp_path
):
    loading.warehouse_refresh(
        spark, request.getfixturevalue(source), str(tmp_path / "shared")
    )
    release = refresh.find_latest_release(spark, str(tmp_path / "shared"))
    tables = refresh.open_warehouse(spark, str(tmp_path / "shared"))
    assert refresh.save_reports(StarMart(tables), str(tmp_path)) == []
    for report in reports.STANDARD_REPORTS:
        actual, expected = (
            read_csv_rows(f"{folder}/reports/{report.__name__}")
            for folder in (release, tmp_path)
        )
        assert sorted(map(str, actual)) == sorted(map(str, expected))
    sip_trend = reports.monthly_sip_trend(
        PreaggregatedMart(tables, reports.LEDGER_GROUPINGS)
    )
    assert collect_rows(sip_trend) == collect_rows(
        reports.monthly_sip_trend(StarMart(tables))
    )


def test_published_warehouse_passes_key_checks_and_stores_the_results(spark, warehouse):
    checks = collect_rows(quality.warehouse_key_check(spark, warehouse))
    assert len(checks) == 14 and all(row[3] > 0 and row[4:] == (0, 0) for row in checks)
    release = refresh.find_latest_release(spark, warehouse)
    assert_rows(spark.read.parquet(f"{release}/key_checks"), checks)


def test_failing_report_does_not_block_other_reports(spark, warehouse, tmp_path):
    def failing(mart):
        return mart.funds().select("no_such_column")

    mart = refresh.open_mart(spark, warehouse)
    assert refresh.save_reports(
        mart, str(tmp_path), [failing, reports.tx_by_gender]
    ) == ["failing"]
    assert list(read_csv_rows(tmp_path / "reports" / "tx_by_gender"))


def test_dashboard_files_are_sorted_in_chart_order(spark, warehouse, tmp_path):
    reporting.dashboard_refresh(spark, warehouse, str(tmp_path))
    for page, sort_key in {
        "aum_trend": lambda row: row["aum_date"],
        "sip_trend": lambda row: row["period"],
        "top_states": lambda row: -float(row["total_amount"]),
    }.items():
        sort_values = list(map(sort_key, read_csv_rows(tmp_path / "dashboard" / page)))
        assert len(sort_values) > 1 and sort_values == sorted(sort_values)


def test_year_filter_prunes_transaction_partitions(spark, warehouse):
    cards = reporting.kpi_cards(
        spark, warehouse, ["total_investment"], where={"year": [2024]}
    )
    scans = cards._jdf.queryExecution().sparkPlan().collectLeaves()
    filters = [
        scans.apply(index).partitionFilters().toString()
        for index in range(scans.size())
    ]
    assert any("2024" in partition_filter for partition_filter in filters)


@pytest.fixture(scope="module")
def little_dir(tmp_path_factory):
    aum_report = {
        "fund_house": "H",
        "aum_date": date(2021, 3, 31),
        "aum_crore": 9.0,
        "num_schemes": 2,
    }
    equity_fund = {"amfi_code": 1, "category": "Equity"}
    return write_raw(
        tmp_path_factory.mktemp("little"),
        fund_master=[
            equity_fund,
            {"amfi_code": 2},
            equity_fund,
            {**equity_fund, "fund_manager": "New"},
        ],
        nav_history=[],
        investor_transactions=[
            make_transaction("SIP", 100, on="2021-05-01"),
            make_transaction("SIP", 150, on="2022-05-01"),
            make_transaction("SIP", 300, on="2024-05-01", code=2),
            make_transaction("Lumpsum", 40, on="2021-05-01"),
            make_transaction("SIP", 1, on="2019-09-09", code=404),
        ],
        scheme_performance=[
            {"amfi_code": 1, "beta": "2"},
            {"amfi_code": 2, "beta": "1"},
        ],
        aum_by_fund_house=[
            aum_report,
            {**aum_report, "aum_date": None},
            {**aum_report, "num_schemes": None},
        ],
    )


@pytest.fixture
def mart(spark, little_dir):
    return RawMart(RawData(spark, little_dir))


def test_orphan_transaction_is_dropped_but_counted_and_its_date_stays_in_dim_date(
    spark, little_dir, tmp_path
):
    assert loading.fact_transactions_load(spark, little_dir, str(tmp_path)).count() == 4
    [summary] = read_csv_rows(tmp_path / "load_summaries" / "fact_transactions")
    assert list(summary.values()) == ["fact_transactions", "5", "4", "590.0"]
    assert spark.read.parquet(f"{tmp_path}/dim_date").filter("year = 2019").count() == 1
    conflicts = spark.read.parquet(f"{tmp_path}/refused/fund_master")
    assert_rows(conflicts.select("src_seq", "fund_manager"), [(4, "New")])


def test_invalid_aum_reports_are_quarantined_with_reason(spark, little_dir, tmp_path):
    assert loading.fact_aum_load(spark, little_dir, str(tmp_path)).count() == 1
    quarantined = spark.read.parquet(f"{tmp_path}/refused/aum_by_fund_house")
    assert_rows(
        quarantined.select("src_seq", "reason"),
        [(2, "no_date"), (3, "no_scheme_count")],
    )


def test_growth_is_null_after_a_year_without_sips(mart):
    growth = reports.sip_yoy_growth(mart).select("year", "yoy_growth_pct")
    assert collect_rows(growth) == [(2021, None), (2022, 50.0), (2024, None)]


@pytest.mark.parametrize(
    ("amount", "growth"), [(2000.1, 0.01), (1999.9, -0.01), (2e20, 1e19)]
)
def test_growth_rounds_half_away_from_zero(spark, tmp_path, amount, growth):
    sips = [
        make_transaction(amount=2000, on="2021-05-01"),
        make_transaction(amount=amount, on="2022-05-01"),
    ]
    data_dir = write_raw(
        tmp_path, fund_master=[{"amfi_code": 1}], investor_transactions=sips
    )
    result = reporting.sip_yoy_growth(spark, data_dir)
    assert_rows(result.select("yoy_growth_pct"), [(None,), (growth,)])


@pytest.mark.parametrize(
    "job",
    [loading.warehouse_refresh, loading.fact_nav_load, loading.fact_transactions_load],
)
def test_load_scans_large_inputs_once(spark, little_dir, large_scale, job):
    with recorded_scans(spark) as scans:
        job(spark, little_dir)
    for name in ("nav_history.parquet", "investor_transactions.parquet"):
        assert sum(name in location for location in scans) == 1


def test_refresh_scans_large_fact_tables_once_each_for_key_checks_summary_and_reports(
    spark, little_dir
):
    with recorded_scans(spark) as scans:
        loading.warehouse_refresh(spark, little_dir)
    for name in ("fact_nav", "fact_transactions"):
        assert sum(location.endswith(name) for location in scans) == 3


def test_refresh_computes_fund_date_ranges_once(spark, little_dir):
    with recorded_plans(spark) as plans:
        loading.warehouse_refresh(spark, little_dir)
    assert sum("min(nav_date" in plan for plan in plans) == 1


def test_release_records_failed_reports(spark, little_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "save_reports", lambda mart, folder: ["tx_by_state"])
    loading.warehouse_refresh(spark, little_dir, str(tmp_path))
    release = refresh.find_latest_release(spark, str(tmp_path))
    assert Path(release, "failed_reports.txt").read_text() == "tx_by_state\n"


def test_tables_are_not_published_when_export_fails(
    spark, little_dir, tmp_path, monkeypatch
):
    def raise_disk_full(df, folder, dataset):
        raise OSError("No space left")

    monkeypatch.setattr(refresh, "save_cleaned", raise_disk_full)
    with pytest.raises(OSError, match="No space left"):
        loading.warehouse_refresh(spark, little_dir, str(tmp_path))
    assert refresh.find_latest_release(spark, str(tmp_path)) is None


def test_type_specific_measure_overrides_transaction_type_filter(mart):
    measures = ["total_investment", "sip_amount"]
    lumpsum_filter = {"transaction_type": ["Lumpsum"]}
    assert_rows(compute_kpis(mart, measures, where=lumpsum_filter), [(40.0, 550.0)])
    assert_rows(
        compute_kpis(mart, measures, ["transaction_type"], lumpsum_filter),
        [("Lumpsum", 40.0, 550.0)],
    )


def test_filter_propagates_only_to_related_tables(mart):
    measures = ["total_aum", "total_schemes", "total_transactions", "avg_beta"]
    assert_rows(
        compute_kpis(mart, measures, where={"category": [None]}), [(9.0, 1, 1, 1.0)]
    )
    assert_rows(
        compute_kpis(mart, measures, where={"year": [2030]}), [(None, 2, 0, 1.5)]
    )
    expected_by_category = [("Equity", 9.0, 1, 3, 2.0), (None, 9.0, 1, 1, 1.0)]
    assert_rows(compute_kpis(mart, measures, ["category"]), expected_by_category)
    assert_rows(
        compute_kpis(mart, ["total_aum"], ["reporting_house", "quarter"]),
        [("H", 1, 9.0)],
    )


def test_only_tables_needed_by_requested_measures_are_read(mart):
    assert "transaction_date" not in executed_plan(
        compute_kpis(mart, ["avg_beta"], ["category"])
    )


@pytest.mark.parametrize(
    "choice",
    [
        {"measures": ["profit"]},
        {"by": ["colour"]},
        {"by": ["gender", "reporting_house"]},
    ],
)
def test_invalid_measures_and_groupings_are_rejected(mart, choice):
    with pytest.raises(ValueError):
        compute_kpis(mart, **choice)
