import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque

import pytest

from fundspark.analytics import flows
from fundspark.analytics.cleaning import clean_transactions, get_nav_observations
from fundspark.analytics.investors import compute_sip_continuity
from fundspark.plans import investors, loading, performance
from tests.support import (
    assert_rows,
    day,
    create_raw_df,
    recorded_plans,
    collect_rows,
    get_sql_records,
    make_transaction,
)


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def create_ledger_df(spark, rows):
    return clean_transactions(create_raw_df(spark, "investor_transactions", rows))


def load_sorted_trades(data_dir):
    priced = get_sql_records(investors.transaction_units, data_dir)
    trades = [
        row for row in priced if row.investor_id is not None and row.units is not None
    ]
    return sorted(trades, key=lambda row: (row.transaction_date, row.src_seq))


def test_sip_continuity_requires_six_payments_and_rounds_half_to_even(spark):
    sip_plans = {"exact": (6, 175), "late": (6, 176), "half": (9, 381), "few": (5, 400)}
    rows = [
        make_transaction(investor=name, on=day(1 + span_days * (payment == 0)))
        for name, (payment_count, span_days) in sip_plans.items()
        for payment in range(payment_count)
    ]
    expected = [
        ("exact", 35.0, "ACTIVE"),
        ("late", 35.2, "AT_RISK"),
        ("half", 47.62, "AT_RISK"),
    ]
    assert_rows(compute_sip_continuity(create_ledger_df(spark, rows)), expected)


def test_sip_forecast_extrapolates_trend_and_clips_at_zero(spark):
    series = {
        1: [50] * 6,
        2: [10, 20, 30, 40, 50, 60],
        3: [900],
        4: [None, 5, 5, 5, 5, 5],
    }
    rows = [
        make_transaction(amount=amount, on=f"2024-0{month}-15", code=code)
        for code, amounts in series.items()
        for month, amount in enumerate(amounts, start=1)
    ]
    forecasts = flows.forecast_sip_inflows(create_ledger_df(spark, rows), horizon=2)
    expected = [(1, 50.0), (1, 50.0), (2, 70.0), (2, 80.0), (3, 0.0), (3, 0.0)]
    assert_rows(forecasts.select("amfi_code", "forecast"), expected)


def reference_fifo_gains(trades):
    lots_by_account = defaultdict(deque)
    for row in trades:
        lots = lots_by_account[row.investor_id, row.amfi_code]
        if row.units > 0:
            lots.append((row.units, row.nav))
            continue
        unmatched, cost = -row.units, 0.0
        while unmatched and lots:
            units, nav = lots.popleft()
            if units > unmatched:
                lots.appendleft((units - unmatched, nav))
            cost = cost + min(units, unmatched) * nav
            unmatched = max(unmatched - units, 0.0)
        matched = -row.units - unmatched
        yield row.src_seq, matched, unmatched, cost, matched * row.nav - cost


def assert_gains(gains_df, data_dir):
    expected = list(reference_fifo_gains(load_sorted_trades(data_dir)))
    units_df = gains_df.select("src_seq", "matched_units", "unmatched_units")
    assert_rows(units_df, [row[:3] for row in expected], tolerance=0.501e-6)
    amounts_df = gains_df.select("src_seq", "cost", "gain")
    assert_rows(amounts_df, [(row[0], *row[3:]) for row in expected], tolerance=0.00501)


def test_fifo_gains_match_reference_implementation(spark, folder):
    assert_gains(investors.redemption_gains_fifo(spark, folder), folder)


def test_fifo_gains_do_not_materialize_priced_trades_without_hot_account(
    spark, tiny_dir
):
    with recorded_plans(spark) as plans:
        investors.redemption_gains_fifo(spark, tiny_dir).collect()
    [write_plan] = [
        plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan
    ]
    assert "nav_history" not in write_plan


def test_aum_rollforward_does_not_read_back_account_level_units(spark, tiny_dir):
    with recorded_plans(spark) as plans:
        investors.fund_aum_rollforward(spark, tiny_dir).collect()
    read_schemas = re.findall(r"ReadSchema: (.*)", "".join(plans))
    assert any("units:" in schema for schema in read_schemas)
    assert not any(
        "units:" in schema and "investor_id:" in schema for schema in read_schemas
    )


def test_xirr_gives_zero_npv_for_each_investor(spark, folder):
    trades = load_sorted_trades(folder)
    cash_flows = defaultdict(list)
    final_values = defaultdict(float)
    for row in trades:
        amount = row.amount_inr if row.units < 0 else -row.amount_inr
        cash_flows[row.investor_id].append((row.transaction_date, amount))
    for row in get_sql_records(investors.investor_positions, folder):
        final_values[row.investor_id] += row.market_value
    last_nav_date = max(
        row.as_of for row in get_sql_records(performance.trailing_returns, folder)
    )
    valuation_date = max(last_nav_date, trades[-1].transaction_date)

    def npv(investor, rate):
        schedule = [*cash_flows[investor], (valuation_date, final_values[investor])]
        return sum(
            flow / (1 + rate) ** ((dt - schedule[0][0]).days / 365)
            for dt, flow in schedule
        )

    result = collect_rows(investors.investor_xirr(spark, folder))
    assert sorted(row[0] for row in result) == sorted(cash_flows)
    for investor, paid_in, paid_out, final_value, rate in result:
        amounts = [amount for _, amount in cash_flows[investor]]
        assert paid_in == pytest.approx(-sum(min(amount, 0) for amount in amounts))
        assert paid_out == pytest.approx(sum(max(amount, 0) for amount in amounts))
        assert final_value == pytest.approx(final_values[investor])
        npv_at_bounds = npv(investor, -0.99), npv(investor, 10)
        assert (rate is not None) == (
            min(npv_at_bounds) < -0.01 and max(npv_at_bounds) > 0.01
        )
        if rate is not None:
            assert npv(investor, rate - 1e-7) * npv(investor, rate + 1e-7) <= 0


def load_known_fund_transactions(data_dir):
    codes = {
        int(row.amfi_code) for row in get_sql_records(loading.dim_fund_build, data_dir)
    }
    cleaned = get_sql_records(loading.transactions_clean, data_dir)
    return [row for row in cleaned if row.amfi_code in codes]


def test_approx_active_investors_within_tolerance_for_all_grouping_sets(spark, folder):
    groups = defaultdict(list)
    for row in load_known_fund_transactions(folder):
        if row.investor_id is not None:
            for code in (row.amfi_code, None):
                for month in (row.transaction_date.replace(day=1), None):
                    groups[code, month].append(row.investor_id)
    result = collect_rows(investors.approx_active_investors(spark, folder))
    assert len(result) == len(groups)
    for code, month, tx_count, estimate in result:
        assert tx_count == len(groups[code, month])
        assert estimate == pytest.approx(len(set(groups[code, month])), rel=0.03, abs=1)


def assert_approx_quantile(values, quantile, estimate):
    values, rank_error = sorted(values), 0.001 * len(values) + 1
    first = bisect_left(values, estimate) + 1
    last = bisect_right(values, estimate)
    assert (
        first <= last
        and first - rank_error <= quantile * len(values) <= last + rank_error
    )


def test_approx_sip_quantiles_within_rank_error(spark, folder):
    amounts = defaultdict(list)
    for row in load_known_fund_transactions(folder):
        if row.transaction_type == "SIP" and row.age_group is not None:
            amounts[row.age_group].append(row.amount_inr)
    result = collect_rows(investors.approx_sip_quantiles(spark, folder))
    assert {row[0]: row[1] for row in result} == {
        age: len(vals) for age, vals in amounts.items()
    }
    for age, _, *estimates in result:
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), estimates):
            assert_approx_quantile(amounts[age], quantile, estimate)


def test_approx_category_var_within_rank_error(spark, folder):
    funds = get_sql_records(loading.dim_fund_build, folder)
    sub_categories = {int(row.amfi_code): row.sub_category for row in funds}
    returns = defaultdict(list)
    for code, nav_date, daily_return in get_sql_records(
        performance.daily_returns, folder
    ):
        if code in sub_categories and daily_return is not None:
            returns[sub_categories[code], nav_date.year].append(daily_return)
    result = collect_rows(performance.approx_category_var(spark, folder))
    assert {row[:2]: row[2] for row in result} == {
        key: len(vals) for key, vals in returns.items()
    }
    for sub_category, year, _, var_95, var_99 in result:
        assert_approx_quantile(returns[sub_category, year], 0.05, var_95)
        assert_approx_quantile(returns[sub_category, year], 0.01, var_99)
