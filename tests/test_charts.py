from datetime import date

import pytest

from fundspark.plans import charts, fund_ranges
from tests.support import assert_rows, day, make_nav_rows, collect_rows, write_raw


def test_category_month_matrix_writes_csv_pivoted_by_month(spark, tmp_path):
    rows = [
        ("B", "2024-02", 1.0),
        ("B", "2024-02", 1.0),
        ("A", "2023-12", -3.0),
        ("A", "no", 9.0),
    ]
    columns = ("category", "inflow_month", "net_inflow")
    data_dir = write_raw(
        tmp_path / "data", category_inflows=[dict(zip(columns, row)) for row in rows]
    )
    charts.category_month_matrix(spark, data_dir, str(tmp_path))
    pivoted_df = spark.read.csv(
        f"{tmp_path}/inflow_grid_wide", header=True, inferSchema=True
    )
    assert pivoted_df.columns == ["category", "2023-12", "2024-02"]
    assert collect_rows(pivoted_df) == [("A", -3.0, 0.0), ("B", 0.0, 2.0)]


def test_footer_row_is_quarantined_and_excluded_from_peak(spark, tmp_path):
    inflows = {"2024-01": 5.0, "2024-02": 7.0, "Total": 12.0}
    rows = [
        {"inflow_month": month, "sip_inflow": inflow}
        for month, inflow in inflows.items()
    ]
    data_dir = write_raw(tmp_path / "data", monthly_sip_inflows=rows)
    peaks_df = charts.sip_inflow_peak(spark, data_dir, str(tmp_path)).filter("is_peak")
    assert_rows(peaks_df, [(date(2024, 2, 1), 7.0, True)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/refused/monthly_sip_inflows"), [("Total", 12.0)]
    )


def test_overlapping_regimes_do_not_duplicate_nav_rows(spark, tmp_path):
    regimes = {
        "Rise": ("2024-01-01", "2024-01-02"),
        "Fall": ("2024-01-02", "2024-01-03"),
    }
    data_dir = write_raw(tmp_path, nav_history=make_nav_rows(1, [1] * 4))
    labelled_df = charts.nav_regimes(spark, data_dir, regimes)
    expected = [(day(1), "Rise"), (day(2), "Rise"), (day(3), "Fall"), (day(4), None)]
    assert_rows(labelled_df.select("nav_date", "regime"), expected)


def test_highlighted_fund_house_is_configurable(spark, tmp_path):
    rows = [
        {"fund_house": house, "aum_date": day(1), "aum_crore": 1.0} for house in "AB"
    ]
    mean_aum_df = charts.aum_by_house_year(
        spark, write_raw(tmp_path, aum_by_fund_house=rows), "B"
    )
    assert_rows(mean_aum_df, [("A", 2024, 1.0, False), ("B", 2024, 1.0, True)])


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (charts.nav_wide, "nav_panel"),
        (fund_ranges.return_correlation, "correlation_matrix"),
    ],
)
def test_writes_one_column_per_requested_code(spark, tmp_path, job, output):
    nav_rows = (
        make_nav_rows(1, [1, 2, 1])
        + make_nav_rows(2, [2, 1, 2])
        + make_nav_rows(3, [1, 2, 3])
    )
    data_dir = write_raw(tmp_path / "data", fund_master=[], nav_history=nav_rows)
    job(spark, data_dir, str(tmp_path), codes=[2, 1])
    assert spark.read.csv(f"{tmp_path}/{output}", header=True).columns[1:] == ["1", "2"]
