"""Return and risk tests on small series with hand-computed expected values."""

import statistics

import pytest

from fundspark.analytics import charts, fund_ranges, returns, scorecard
from fundspark.analytics.cleaning import get_nav_observations
from fundspark.plans import performance
from tests.support import (
    assert_rows,
    day,
    make_nav_rows,
    create_raw_df,
    collect_rows,
    write_raw,
)

NAVS = [100, 110, 99, 99, 118.8, 112.86]
MARKET_CLOSES = [1000, 1050, 997.5, 997.5, 1097.25, 1069.81875]


def create_nav_observations_df(spark, rows):
    return get_nav_observations(create_raw_df(spark, "nav_history", rows))


def test_panel_returns_are_zero_on_missing_days_even_after_last_nav(spark):
    panel = returns.panel_returns(
        create_nav_observations_df(
            spark, make_nav_rows(1, [1] * 4) + make_nav_rows(2, [10, None, 11])
        )
    )
    expected = [(2, day(2), 0.0), (2, day(3), 0.1), (2, day(4), 0.0)]
    assert_rows(panel.filter("amfi_code = 2"), expected)


def test_spike_detection_flags_decimal_error_but_not_level_shift(spark):
    rows = (
        make_nav_rows(1, [10, 100, 11, 12])
        + make_nav_rows(2, [1] * 5 + [2] * 5)
        + make_nav_rows(3, [1, 50])
    )
    assert_rows(
        returns.detect_price_spikes(create_nav_observations_df(spark, rows)),
        [(1, day(2), 100.0, 11.5, 100 / 11.5)],
    )


@pytest.mark.parametrize(
    ("best_first", "expected"),
    [
        (False, [(2, 1.9, 1), (1, 1.1, 2), (3, None, 3)]),
        (True, [(1, 1.0, 1), (2, 2.0, 2), (3, None, 3)]),
    ],
)
def test_scorecard_ranking_direction(spark, best_first, expected):
    metrics = spark.createDataFrame(
        [
            (1, 0.2, 2.0, 0.1, 0.5, -0.1),
            (2, 0.1, 1.0, 0.0, 1.5, -0.3),
            (3, *[None] * 5),
        ],
        """amfi_code long, cagr_3y double, sharpe double, alpha double, expense_ratio_pct double,
        max_drawdown double""",
    )
    ranked = scorecard.build_scorecard(metrics, best_first)
    assert_rows(ranked.select("amfi_code", "score", "position"), expected)
    assert scorecard.get_top_fund_codes(metrics, 1, best_first) == [expected[0][0]]


def test_correlation_matrix_and_nav_pivot_have_one_column_per_requested_fund(spark):
    rows = (
        make_nav_rows(1, [1, 2, 1, 2])
        + make_nav_rows(2, [2, 1, 2])
        + make_nav_rows(3, [5, 5, 5])
        + make_nav_rows(4, [1, 3])
    )
    observations = create_nav_observations_df(spark, rows)
    matrix = fund_ranges.correlation_matrix(observations, [3, 1, 2])
    assert matrix.columns == ["amfi_code", "1", "2", "3"]
    assert_rows(
        matrix, [(1, 1.0, -1.0, None), (2, -1.0, 1.0, None), (3, None, None, None)]
    )
    expected_pivot = [(day(1), 2.0, 1.0), (day(2), 1.0, 3.0), (day(3), 2.0, None)]
    assert collect_rows(charts.nav_panel(observations, [4, 2])) == expected_pivot


def test_nav_prepare_sorts_output_and_quarantines_invalid_dates(
    spark, large_scale, tmp_path
):
    rows = [row for code in range(30) for row in make_nav_rows(code, [1, 2, 3])][::-1]
    data_dir = write_raw(
        tmp_path / "data", nav_history=[*rows, {"nav_date": "soon", "nav": "1"}]
    )
    prepared = collect_rows(performance.nav_prepare(spark, data_dir, str(tmp_path)))
    assert len(prepared) == 90 and prepared == sorted(prepared)
    assert (
        spark.read.parquet(f"{tmp_path}/refused/nav_history").first().nav_date == "soon"
    )
