"""Evaluate the models on held-out data and check for data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from fundspark.plans import loading, predictions
from tests.support import (
    assert_rows,
    make_nav_rows,
    read_raw,
    collect_rows,
    get_sql_records,
    make_transaction,
    write_raw,
)


def read_model_quality(spark, out_dir, model):
    return spark.read.csv(
        f"{out_dir}/model_quality/{model}", header=True, inferSchema=True
    ).first()


def write_transactions_up_to(source_dir, cutoff_date, target_dir):
    ledger = read_raw(source_dir, "investor_transactions")
    filtered = [
        row for row in ledger if (row["transaction_date"] or "").strip() <= cutoff_date
    ]
    master = read_raw(source_dir, "fund_master")
    return write_raw(target_dir, fund_master=master, investor_transactions=filtered)


def test_risk_classifier_beats_majority_class_baseline(spark, medium_dir, tmp_path):
    funds = predictions.risk_grade_classifier(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    train = funds[funds.split == "train"]
    test = funds[funds.split == "test"]
    accuracy = (test.predicted_grade == test.given_grade).mean()
    assert accuracy > (test.given_grade == train.given_grade.mode()[0]).mean() + 0.4
    assert set(funds.predicted_grade) <= set(train.given_grade)
    assert read_model_quality(spark, tmp_path, "risk_grades") == pytest.approx(
        (len(test), accuracy)
    )


def test_held_out_labels_do_not_leak_into_risk_predictions(spark, odd_dir, tmp_path):
    master = [
        {**row, "risk_category": "Low"} if (row["amfi_code"] or 1) % 5 == 0 else row
        for row in read_raw(odd_dir, "fund_master")
    ]
    relabelled_dir = write_raw(
        tmp_path, fund_master=master, nav_history=read_raw(odd_dir, "nav_history")
    )
    before, after = (
        predictions.risk_grade_classifier(spark, data_dir).select(
            "amfi_code", "predicted_grade"
        )
        for data_dir in (odd_dir, relabelled_dir)
    )
    assert_rows(after, collect_rows(before))


@pytest.mark.parametrize(("given", "predicted"), [("High", "High"), ("high", None)])
def test_risk_classifier_handles_one_or_no_valid_labels(
    spark, tmp_path, given, predicted
):
    data_dir = write_raw(
        tmp_path,
        fund_master=[
            {"amfi_code": 1, "risk_category": given},
            {"amfi_code": 2},
            {"amfi_code": 3},
        ],
        nav_history=make_nav_rows(1, [10] * 21)
        + make_nav_rows(2, range(1, 22))
        + make_nav_rows(3, [10] * 20),
    )
    grades = predictions.risk_grade_classifier(spark, data_dir).select(
        "amfi_code", "predicted_grade"
    )
    assert_rows(grades, [(1, predicted), (2, predicted)])


def test_sip_lapse_model_exceeds_minimum_auc(spark, medium_dir, tmp_path):
    accounts = predictions.sip_lapse_model(spark, medium_dir, str(tmp_path)).toPandas()
    test = accounts[accounts.split == "test"]
    lapsed_ranks = test.lapse_probability.rank()[test.lapsed == 1]
    auc = (lapsed_ranks.mean() - (len(lapsed_ranks) + 1) / 2) / (
        len(test) - len(lapsed_ranks)
    )
    assert auc > 0.65 and accounts.lapse_probability.between(0, 1).all()
    assert read_model_quality(
        spark, tmp_path, "sip_lapses"
    ).area_under_roc == pytest.approx(auc)


def test_active_and_lapsed_sip_date_boundaries(spark, tmp_path):
    payments = {
        "too old": ["2025-05-26"],
        "just running": ["2025-05-27"],
        "just in time": ["2025-06-30", "2025-09-28", "2025-12-30"],
        "too late": ["2025-06-30", "2025-09-29", "2025-12-29"],
    }
    ledger = [
        make_transaction(investor=name, on=dt)
        for name, dates in payments.items()
        for dt in dates
    ]
    data_dir = write_raw(
        tmp_path, fund_master=[{"amfi_code": 1}], investor_transactions=ledger
    )
    expected = [
        ("train", "just running", 1),
        ("train", "just in time", 0),
        ("train", "too late", 1),
        ("test", "just in time", 1),
        ("test", "too late", 0),
    ]
    labels = predictions.sip_lapse_model(spark, data_dir).select(
        "split", "investor_id", "lapsed"
    )
    assert_rows(labels, expected)


def test_future_payments_do_not_leak_into_lapse_probabilities(spark, odd_dir, tmp_path):
    truncated_dir = write_transactions_up_to(odd_dir, "2025-09-30", tmp_path)
    before, after = (
        predictions.sip_lapse_model(spark, path) for path in (odd_dir, truncated_dir)
    )
    assert_rows(after.drop("lapsed"), collect_rows(before.drop("lapsed")))


@pytest.mark.parametrize("sample", ["odd_dir", "small_dir"])
def test_segments_form_compact_clusters(spark, request, sample):
    result = predictions.investor_segments(
        spark, request.getfixturevalue(sample)
    ).toPandas()
    log_totals = np.log(result[["tx_count", "total_amount"]])
    features = np.column_stack([log_totals, result.sip_share, result.redemption_share])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.95
    assert ((features - centroids[result.segment]) ** 2).sum() < 0.45 * (
        features**2
    ).sum()


def test_identical_investors_get_same_segment(spark, tmp_path):
    ledger = [make_transaction(investor=name) for name in "ABC"]
    data_dir = write_raw(
        tmp_path, fund_master=[{"amfi_code": 1}], investor_transactions=ledger
    )
    expected = [(name, 1, 100.0, 1.0, 0.0, 0) for name in "ABC"]
    assert_rows(predictions.investor_segments(spark, data_dir), expected)


def check_suggestions(spark, data_dir, out_dir):
    """Validate each investor's recommendations; return model and popularity baseline hit counts."""
    codes = {
        int(row.amfi_code) for row in get_sql_records(loading.dim_fund_build, data_dir)
    }
    owned = defaultdict(set)
    holdout_purchases = set()
    recent_funds = set()
    for row in get_sql_records(loading.transactions_clean, data_dir):
        is_purchase = (
            row.transaction_type in ("SIP", "Lumpsum") and row.investor_id is not None
        )
        if not is_purchase or row.amfi_code not in codes:
            continue
        if row.transaction_date >= date(2025, 7, 1):
            holdout_purchases.add((row.investor_id, row.amfi_code))
            continue
        owned[row.investor_id].add(row.amfi_code)
        if row.transaction_date >= date(2025, 6, 1):
            recent_funds.add(row.amfi_code)

    result = predictions.fund_recommendations(spark, data_dir, out_dir)
    recommended = defaultdict(dict)
    for investor, rank, code in collect_rows(result):
        recommended[investor][code] = rank
    assert recommended.keys() <= owned.keys()
    buyer_counts = Counter(code for funds in owned.values() for code in funds)
    popular = sorted(recent_funds, key=lambda code: (-buyer_counts[code], code))
    hits = 0
    baseline_hits = 0
    for investor, funds in owned.items():
        baseline = list(islice((code for code in popular if code not in funds), 5))
        assert sorted(recommended[investor].values()) == list(
            range(1, len(baseline) + 1)
        )
        assert all(
            code in recent_funds and code not in funds for code in recommended[investor]
        )
        hits += sum(
            (investor, code) in holdout_purchases for code in recommended[investor]
        )
        baseline_hits += sum((investor, code) in holdout_purchases for code in baseline)
    assert read_model_quality(spark, out_dir, "recommendations") == (
        hits,
        baseline_hits,
    )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, medium_dir, tmp_path):
    hits, baseline_hits = check_suggestions(spark, medium_dir, str(tmp_path))
    assert hits > 1.2 * baseline_hits


def test_recommends_all_candidates_when_fewer_than_top_k(
    spark, odd_dir, large_scale, tmp_path
):
    check_suggestions(spark, odd_dir, str(tmp_path))


def test_future_purchases_do_not_leak_into_recommendations(spark, small_dir, tmp_path):
    truncated_dir = write_transactions_up_to(small_dir, "2025-06-30", tmp_path)
    before, after = (
        predictions.fund_recommendations(spark, path)
        for path in (small_dir, truncated_dir)
    )
    assert_rows(after, collect_rows(before))


def test_recommends_same_fund_house_despite_outlier_investor(spark, tmp_path):
    master = [{"amfi_code": code, "fund_house": str(code // 3)} for code in range(60)]
    portfolios = {f"client {code}": [code, code + 1] for code in range(0, 60, 3)}
    ledger = [
        make_transaction(investor=investor, code=code, on="2025-06-15")
        for investor, codes in {**portfolios, "huge": range(60)}.items()
        for code in codes
    ]
    data_dir = write_raw(tmp_path, fund_master=master, investor_transactions=ledger)
    expected = [(investor, 1, codes[-1] + 1) for investor, codes in portfolios.items()]
    assert_rows(predictions.fund_recommendations(spark, data_dir, count=1), expected)
