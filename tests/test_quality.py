import json
import shutil
from collections import Counter
from pathlib import Path

import pytest

from fundspark.analytics import profiling
from fundspark.plans import ingestion, quality
from tests.support import assert_rows, collect_rows, sql_result


def read_saved_report(out_dir):
    [report_path] = Path(out_dir, "data_quality_report").glob("*.json")
    return json.loads(report_path.read_text(encoding="utf-8"))


def test_duplicate_count_treats_nulls_as_equal(spark):
    rows = [(1, 1, None), (2, 1, None), (3, 2, "a")]
    df = spark.createDataFrame(rows, "src_seq long, `a.b` int, c string")
    assert_rows(profiling.table_profile(df), [(3, 2, 2, 1)])


def test_master_summary_uses_first_matching_column_or_null(spark):
    master = spark.createDataFrame(
        [(2, "Gilt", "Debt", 5), (1, "Index", "Debt", 9)],
        "src_seq long, Sub_Category string, category string, SchemeCode int",
    )
    summary = profiling.master_summary(master).first()
    assert summary.categories_sample == ["Index", "Gilt"]
    assert (summary.code_column, summary.sample_codes) == ("SchemeCode", ["9", "5"])
    assert summary.unique_fund_houses is None and summary.risk_grades is None


def test_code_reconcile_compares_and_sorts_codes_as_strings(spark):
    master = spark.createDataFrame([(1,), (2,), (10,), (None,)], "amfi_code long")
    history = spark.createDataFrame([("1",), ("3",), ("3",)], "scheme_code string")
    assert_rows(
        profiling.code_reconcile(master, history), [(1, 2, 1, ["10", "2"], ["3"])]
    )


def test_code_reconcile_requires_code_column(spark):
    with pytest.raises(ValueError, match="nav_history"):
        profiling.code_reconcile(spark.range(1).toDF("amfi_code"), spark.range(1))


def test_report_propagates_cluster_failures(spark, tiny_dir, monkeypatch):
    def failing_summary(df):
        return spark.range(1).selectExpr("raise_error('executor lost')")

    monkeypatch.setattr(profiling, "master_summary", failing_summary)
    with pytest.raises(Exception, match="executor lost"):
        quality.ingest_quality_report(spark, tiny_dir)


def test_report_records_missing_and_unreadable_datasets_and_continues(
    spark, tiny_dir, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    data_dir.mkdir()
    for name in ("fund_master", "nav_payloads"):
        shutil.copyfile(f"{tiny_dir}/{name}.parquet", data_dir / f"{name}.parquet")
    # Simulate a corrupt Parquet file.
    (data_dir / "category_inflows.parquet").write_text("not a table")

    result = quality.ingest_quality_report(
        spark, str(data_dir), out_dir, fetch_nav=True
    )
    counts = {(row[0], row[1]): row[2] for row in collect_rows(result)}
    report = read_saved_report(out_dir)
    assert report["available_datasets"] == ["fund_master", "category_inflows"]
    assert len(report["missing_datasets"]) == 8
    assert "error" in report["profiles"]["category_inflows"]
    assert "nav_history" in report["code_reconciliation"]["error"]
    assert (
        counts["fund_master", "rows"] == report["profiles"]["fund_master"]["rows"] > 0
    )
    assert counts["codes", "matched"] is None
    statuses = Counter(
        row[2] for row in sql_result(ingestion.nav_fetch_ingest, tiny_dir)[1]
    )
    assert {
        name: stats["responses"] for name, stats in report["fetch_statuses"].items()
    } == statuses

    shutil.copyfile(f"{tiny_dir}/nav_history.parquet", data_dir / "nav_history.parquet")
    quality.ingest_quality_report(spark, str(data_dir), out_dir)
    assert read_saved_report(out_dir)["code_reconciliation"]["matched"] > 0
