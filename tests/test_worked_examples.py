"""Small test cases with hand-computed expected results, independent of the reference SQL."""

import math
from datetime import date

import pytest

from fundspark.jobs import JOBS
from tests.support import (
    assert_rows,
    make_index_rows,
    day,
    make_nav_rows,
    collect_rows,
    make_transaction,
    write_raw,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
ONE_FUND = [{"amfi_code": 1}]
TWO_FUNDS = [{"amfi_code": 2}, {"amfi_code": 1}]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_raw(tmp_path, **tables))


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_monthly_avg_nav_groups_by_scheme_name_and_includes_forward_filled_days(run):
    funds = make_records("amfi_code scheme_name", (1, "B"), (2, "B"), (3, "A"))
    navs = (
        make_nav_rows(1, [10, None, 13], 30)
        + make_nav_rows(2, [20], 31)
        + make_nav_rows(3, [5], 60)
    )
    assert collect_rows(
        run("monthly_avg_nav", fund_master=funds, nav_history=navs)
    ) == [
        ("A", 2024, 2, 5.0),
        ("B", 2024, 1, 13.3333),
        ("B", 2024, 2, 13.0),
    ]


def test_categories_are_sorted_by_expense_ratio_desc_nulls_last(run):
    funds = make_records("amfi_code category", (1, "Debt"), (2, "Equity"), (3, "Cash"))
    expense_ratios = make_records(
        "amfi_code expense_ratio_pct", (1, "1"), (1, "1.01"), (2, "2"), (3, "N.A.")
    )
    result = run(
        "expense_by_category", fund_master=funds, scheme_performance=expense_ratios
    )
    assert collect_rows(result) == [
        ("Equity", 1, 2.0),
        ("Debt", 2, 1.01),
        ("Cash", 1, None),
    ]


def test_kyc_statuses_are_sorted_by_tier_then_count_desc(run, either_scale):
    cases = [
        ("T30", "pending"),
        ("T30", "VERIFIED"),
        ("T30", "unverified"),
        ("B30", None),
    ]
    transactions = [
        make_transaction(city_tier=tier, kyc_status=status) for tier, status in cases
    ]
    result = run(
        "kyc_by_city_tier", fund_master=ONE_FUND, investor_transactions=transactions
    )
    assert collect_rows(result) == [
        ("B30", "Unknown", 1),
        ("T30", "Verified", 2),
        ("T30", "Pending", 1),
    ]


def test_investor_mix_excludes_nulls_and_sorts_by_count_desc(run):
    transactions = [make_transaction(gender=gender) for gender in "FMMM"] + [
        make_transaction(age_group="18-25")
    ]
    assert collect_rows(
        run("investor_mix", fund_master=ONE_FUND, investor_transactions=transactions)
    ) == [
        ("age_group", "18-25", 1, 1.0),
        ("gender", "M", 3, 0.75),
        ("gender", "F", 1, 0.25),
    ]


def test_beta_is_two_when_fund_returns_are_double_the_benchmark(run):
    result = run(
        "own_benchmark_stats",
        fund_master=make_records("amfi_code benchmark_name", (1, "X"), (2, "unknown")),
        nav_history=make_nav_rows(1, [10, 12, 9.6]) + make_nav_rows(2, [1, 2]),
        benchmark_indices=make_index_rows("X", [100, 110, 99]),
    )
    tracking_error = math.sqrt(0.02 * 252)
    assert_rows(
        result, [(1, "X", 2, 0.0, 2.0, tracking_error), (2, "unknown", 0, *[None] * 3)]
    )


def test_top_peer_ranks_first_on_every_metric_except_expense_ratio(run):
    def make_nav_history(code, *navs):
        return make_nav_rows(code, navs[:1], first_day=-1200) + make_nav_rows(
            code, navs[1:]
        )

    columns = "amfi_code sub_category benchmark_name expense_ratio_pct"
    result = run(
        "peer_scorecard",
        fund_master=make_records(columns, (1, "Gilt", "X", 0.5), (2, "Gilt", "X", 2.0)),
        nav_history=make_nav_history(1, 10, 9, 7) + make_nav_history(2, 10, 12, 13),
        benchmark_indices=make_index_rows("X", [100], first_day=-1200)
        + make_index_rows("X", [110, 99]),
    )
    assert_rows(result, [(2, "Gilt", 2, 1.15, 1), (1, "Gilt", 2, 1.85, 2)])


def test_benchmark_comparison_uses_three_year_lookback_and_forward_fills_indices(run):
    navs = [(7, "2021-02-27", "1"), (7, "2021-02-28", "2"), (7, "2024-02-29", "3")]
    indices = [("NIFTY50", date(2021, 2, 27), 50.0), ("OTHER", date(2021, 2, 28), 9.0)]
    result = run(
        "top_funds_vs_benchmark",
        nav_history=make_records("amfi_code nav_date nav", *navs),
        benchmark_indices=make_records("index_name index_date close_value", *indices),
        scheme_performance=[],
    )
    start_date = date(2021, 2, 28)
    end_date = date(2024, 2, 29)
    expected_fund_rows = [("fund", "7", start_date, 2.0), ("fund", "7", end_date, 3.0)]
    assert_rows(
        result,
        expected_fund_rows
        + [("index", "NIFTY50", nav_date, 50.0) for nav_date in (start_date, end_date)],
    )


def test_return_histogram_counts_missing_days_as_zero_returns(run):
    result = run(
        "return_histogram",
        nav_history=make_nav_rows(1, [8, 12, None, 6]) + make_nav_rows(2, [1] * 4),
    )
    volatile_fund_bins = [
        (1, 1, -0.5, -0.49, 1),
        (1, 51, 0.0, 0.01, 1),
        (1, 100, 0.49, 0.5, 1),
    ]
    assert_rows(result, [*volatile_fund_bins, (2, 1, 0.0, 0.0, 3)])


def test_investor_cohort_includes_transactions_from_later_years(run):
    transactions = [
        make_transaction("Redemption", 30, "2024-05-01"),
        make_transaction("SIP", 10, "2023-05-01", code=2),
    ]
    transactions += [
        make_transaction("SIP", 5, "2024-01-01", "B"),
        make_transaction(investor=None),
    ]
    result = run(
        "investor_cohorts", fund_master=TWO_FUNDS, investor_transactions=transactions
    )
    assert_rows(result, [(2023, 20.0, 40.0, 1), (2024, 5.0, 5.0, 2)])


def test_retention_includes_inactive_months_and_reactivated_investors(run):
    transactions = [
        make_transaction(),
        make_transaction(investor="B"),
        make_transaction(on=MARCH),
        make_transaction(on=MARCH),
    ]
    result = run(
        "sip_cohort_retention", fund_master=ONE_FUND, investor_transactions=transactions
    )
    assert_rows(
        result,
        [(JANUARY, 0, 2, 2, 1.0), (JANUARY, 1, 2, 0, 0.0), (JANUARY, 2, 2, 1, 0.5)],
    )


HOLDINGS = make_records(
    "amfi_code portfolio_date security_id sector weight",
    (1, day(1), 1, "Old", 20.0),
    (1, day(2), 1, "IT", 30.0),
    (1, day(2), 1, "IT", 30.0),
    (1, day(2), 2, None, 20.0),
    (2, day(2), 1, "IT", 60.0),
)


def test_look_through_exposure_uses_latest_holdings(run):
    result = run(
        "investor_sector_exposure",
        fund_master=TWO_FUNDS,
        investor_transactions=[make_transaction(), make_transaction(code=2)],
        nav_history=make_nav_rows(1, [10, 20]) + make_nav_rows(2, [5]),
        portfolio_holdings=HOLDINGS,
    )
    assert_rows(result, [("A", "IT", 120.0, 0.75), ("A", "Unclassified", 40.0, 0.25)])


def test_sector_allocation_sums_all_holding_rows_of_equity_funds(run):
    funds = make_records(
        "amfi_code category", (1, "Equity"), (1, "Equity"), (2, "Debt")
    )
    result = run("sector_allocation", fund_master=funds, portfolio_holdings=HOLDINGS)
    assert_rows(result, [("IT", 60.0, 0.75), ("Old", 20.0, 0.25)])


def test_monthly_flows_subtract_redemptions_and_keep_a_running_total(run):
    transactions = [
        make_transaction("Redemption", 30, MARCH),
        make_transaction(),
        make_transaction("Lumpsum", 50, investor="B"),
    ]
    result = run(
        "fund_monthly_flows", fund_master=ONE_FUND, investor_transactions=transactions
    )
    january_row = (1, JANUARY, 100.0, 50.0, 0.0, 150.0, 150.0, 2)
    assert_rows(result, [january_row, (1, MARCH, 0.0, 0.0, 30.0, -30.0, 120.0, 1)])


def test_fund_range_summary_distinguishes_null_category_from_subtotal(run):
    columns = "amfi_code fund_house category risk_category expense_ratio_pct"
    funds = make_records(
        columns, (1, "H", "Debt", "Low", 1.0), (2, "H", None, "Low", 2.0)
    )
    performance_rows = make_records("amfi_code aum_crore", (1, 7.0), (1, 99.0))
    result = run(
        "fund_range_summary", fund_master=funds, scheme_performance=performance_rows
    )
    expected = []
    for level, house, risk in [
        (0, "H", "Low"),
        (1, "H", None),
        (4, None, "Low"),
        (5, None, None),
    ]:
        expected += [(level, house, "Debt", risk, 1, 1.0, 7.0)]
        expected += [(level, house, None, risk, 1, 2.0, None)]
        expected += [(level + 2, house, None, risk, 2, 1.5, 7.0)]
    assert_rows(result, expected)


def test_inflow_matrix_rejects_cells_with_duplicate_rows(run):
    january_rows = [
        ("Gilt", "2024-01", 1.0),
        ("Gilt", "2024-01", 1.0),
        ("Index", "2024-01", -2.0),
    ]
    inflows = make_records(
        "category inflow_month net_inflow", *january_rows, ("Other", "2024-02", 3.0)
    )
    result = run("month_category_matrix", category_inflows=inflows)
    columns = [
        "inflow_month",
        "gilt_inflow",
        "index_inflow",
        "liquid_inflow",
        "refused_cells",
    ]
    assert_rows(result.select(columns), [(JANUARY, None, -2.0, None, 1)])


def test_nav_fill_audit_counts_match_forward_filled_series(run):
    navs = (
        make_nav_rows(1, [10, None, "junk", 13])
        + make_nav_rows(1, [11])
        + make_nav_rows(2, [0])
        + make_nav_rows(None, [1])
    )
    audit = run("nav_fill_audit", nav_history=navs)
    assert_rows(
        audit, [(1, 4, 1, 1, 2, 4, 0), (2, 1, 1, 0, 0, 0, 0), (None, 1, 1, 0, 0, 0, 0)]
    )
    expected_filled = [
        (1, day(day_number), nav)
        for day_number, nav in enumerate([10.0, 10.0, 10.0, 13.0], start=1)
    ]
    assert_rows(run("nav_history_clean"), expected_filled)


def test_duplicate_json_key_is_ignored_and_payload_cannot_escape_json_wrapper(run):
    # The malformed payloads are synthetic test data.
    record = '{"date": "01-01-2024", "nav": "5", "x": 1, "x": 2}'
    payloads = ['{"data": []}],"x":[1', '{"data": 5}', f'{{"data": [{record}]}}', None]
    rows = [(fetch_id, 1, 200, payload) for fetch_id, payload in enumerate(payloads)]
    responses = make_records("fetch_id amfi_code http_status payload", *rows)
    assert_rows(
        run("nav_payload_flatten", nav_payloads=responses), [(2, 1, 1, JANUARY, 5.0)]
    )
    assert_rows(
        run("nav_fetch_failures").select(
            "fetch_id", "status", "reason", "recovered_by"
        ),
        [
            (0, "error", "malformed_payload", 2),
            (1, "no_data", "no_data_array", 2),
            (3, "error", "empty_payload", None),
        ],
    )


def test_aum_rollforward_splits_growth_into_flows_and_market_effect_across_inactive_months(
    run,
):
    transactions = [
        make_transaction(),
        make_transaction(investor=None),
        make_transaction("Redemption", 120, MARCH),
        make_transaction(code=2),
    ]
    navs = (
        make_nav_rows(1, [10])
        + make_nav_rows(1, [12], 45)
        + make_nav_rows(1, [99], 100)
        + make_nav_rows(2, [4], -90)
    )
    tables = {
        "fund_master": TWO_FUNDS,
        "investor_transactions": transactions,
        "nav_history": navs,
    }
    assert_rows(
        run("fund_aum_rollforward", **tables),
        [
            (1, JANUARY, 0.0, 200.0, 0.0, 200.0, 1),
            (1, FEBRUARY, 200.0, 0.0, 40.0, 240.0, 1),
            (1, MARCH, 240.0, -120.0, 0.0, 120.0, 0),
            (2, JANUARY, 0.0, 100.0, 0.0, 100.0, 1),
            (2, FEBRUARY, 100.0, 0.0, 0.0, 100.0, 1),
            (2, MARCH, 100.0, 0.0, 0.0, 100.0, 1),
        ],
    )


def test_portfolio_risk_simulation_uses_dates_common_to_all_held_funds(run):
    transactions = [
        make_transaction(amount=300, on=day(4)),
        make_transaction(on=day(4), code=2),
    ]
    result = run(
        "investor_portfolio_risk",
        fund_master=[*TWO_FUNDS, {"amfi_code": 3}],
        investor_transactions=[
            *transactions,
            make_transaction(on=day(4), investor="B", code=3),
        ],
        nav_history=make_nav_rows(1, [5, 10, 12, 6])
        + make_nav_rows(2, [10, None, 20], 2)
        + make_nav_rows(3, [1], 4),
    )
    # Investor A's two scenario returns are 0.75 * 0.2 = 0.15 and 0.75 * -0.5 + 0.25 * 1 = -0.125.
    risk_metrics = (0.275 * math.sqrt(252 / 2), -0.125 + 0.05 * 0.275, -0.125)
    assert_rows(
        result,
        [("A", 2, 400.0, 2, *risk_metrics), ("B", 1, 100.0, 0, None, None, None)],
    )


def test_investor_scd2_creates_a_version_per_change_and_ignores_nulls(run):
    updates = [(4, "Goa", None), (1, "Goa", None), (2, None, "?"), (3, "Goa", None)]
    updates += [(3, "Assam", "pending")]
    transactions = [
        make_transaction(on=day(day_number), state=state, kyc_status=kyc)
        for day_number, state, kyc in updates
    ]
    result = run(
        "dim_investor_history", fund_master=ONE_FUND, investor_transactions=transactions
    )
    assert_rows(
        result.select(
            "version_no", "valid_from", "valid_to", "state", "kyc_status", "tx_count"
        ),
        [
            (1, day(1), day(3), "Goa", None, 2),
            (2, day(3), day(4), "Assam", "Pending", 2),
            (3, day(4), None, "Goa", "Pending", 1),
        ],
    )
