"""Check that large inputs get more partitions, not larger ones, and produce the same results."""

import re

import pytest

from fundspark.jobs import JOBS
from fundspark.operators import parts
from fundspark.sources.folders import materialize
from tests.support import assert_rows, recorded_plans, collect_rows, settings


def assert_repartitioned_by_keys(spark, data_dir, job_name, *keys):
    """Assert that with a small PART_BYTES the job repartitions by each key, with the same rows."""
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        expected = collect_rows(JOBS[job_name](spark, data_dir))
        with pytest.MonkeyPatch.context() as patch, recorded_plans(spark) as plans:
            patch.setattr(parts, "PART_BYTES", 8192)
            assert_rows(JOBS[job_name](spark, data_dir), expected, tolerance=2e-6)
    plan_text = re.sub(r"#\d+L?| ASC NULLS FIRST", "", "".join(plans))
    repartitions = re.findall(
        r"partitioning\(([\w, ]+), (\d+)\), REPARTITION_BY_NUM", plan_text
    )
    assert set(keys) <= {
        key for key, num_partitions in repartitions if int(num_partitions) > 1
    }


def test_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_BYTES", 8192)

    def get_max_partition_size(num_rows):
        df = materialize(
            spark.range(num_rows, numPartitions=1).selectExpr("xxhash64(id) AS key")
        )
        partition_ids = parts.repartition_by_key(df, "key").selectExpr(
            "spark_partition_id() AS part"
        )
        return max(
            size for _, size in collect_rows(partition_ids.groupBy("part").count())
        )

    assert get_max_partition_size(40_000) < 1.3 * get_max_partition_size(10_000)


def test_skips_repartition_when_input_size_is_small_or_unknown(spark):
    for df in (spark.range(5), spark.createDataFrame([(1,)], "id long")):
        assert parts.repartition_by_key(df, "id") is df


def test_nav_incremental_fill_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "nav_incremental_fill", "amfi_code, nav_date", "amfi_code"
    )


def test_rolling_risk_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "rolling_risk", "amfi_code, nav_date", "amfi_code"
    )


def test_monthly_avg_nav_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "monthly_avg_nav", "amfi_code, nav_date", "amfi_code"
    )


def test_ingest_quality_report_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "ingest_quality_report", "amfi_code, nav_date, nav"
    )


def test_sip_lapse_model_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "sip_lapse_model", "investor_id, amfi_code"
    )


def test_fund_aum_rollforward_repartitions_by_key(spark, tiny_dir):
    keys = ("amfi_code, _salt", "amfi_code, investor_id")
    assert_repartitioned_by_keys(spark, tiny_dir, "fund_aum_rollforward", *keys)


def test_nav_payload_upsert_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "nav_payload_upsert", "month, amfi_code, nav_date"
    )


def test_redemption_gains_fifo_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "redemption_gains_fifo", "investor_id, amfi_code"
    )


def test_investor_xirr_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "investor_xirr", "investor_id, transaction_date"
    )


def test_investor_sector_exposure_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "investor_sector_exposure", "investor_id"
    )


def test_nav_prepare_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "nav_prepare", "amfi_code, nav_date", "amfi_code"
    )


def test_approx_category_var_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "approx_category_var", "amfi_code, nav_date", "amfi_code"
    )


def test_daily_returns_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "daily_returns", "amfi_code, nav_date", "amfi_code"
    )


def test_nav_history_clean_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "nav_history_clean", "amfi_code, nav_date", "amfi_code"
    )


def test_nav_regimes_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(spark, tiny_dir, "nav_regimes", "amfi_code, nav_date")


def test_nav_spike_flags_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "nav_spike_flags", "amfi_code, nav_date", "amfi_code"
    )


def test_nav_wide_repartitions_by_key(spark, tiny_dir):
    assert_repartitioned_by_keys(
        spark, tiny_dir, "nav_wide", "amfi_code, nav_date", "fund_house, nav_date"
    )
