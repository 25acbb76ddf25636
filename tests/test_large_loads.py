"""Check that large loads minimize shuffles and output size and write the same rows as small ones."""

import csv
import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fundspark.operators import ordering, parts
from fundspark.plans import loading
from fundspark.sources import sinks
from fundspark.sources.folders import materialize
from fundspark.warehouse import refresh
from tests.support import (
    assert_rows,
    day,
    executed_plan,
    make_nav_rows,
    recorded_plans,
    settings,
    sql_result,
    make_transaction,
    write_raw,
)

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(scope="module", autouse=True)
def every_input_is_large():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(parts, "PART_BYTES", 128)
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    # Synthetic city names containing characters that require CSV quoting.
    cities = [None, "", 'New "Town"', "Upper,\nLower"]
    return write_raw(
        tmp_path_factory.mktemp("raw"),
        fund_master=[{"amfi_code": 3}, {"amfi_code": 1}],
        nav_history=[
            row
            for code in (1, 2, 3)
            for row in make_nav_rows(code, [5, None, None, 7], -1)
        ],
        investor_transactions=[
            make_transaction(amount=i, on=day(i), code=i % 3 + 1, city=cities[i % 4])
            for i in range(1500)
        ],
        scheme_performance=[{"amfi_code": code, "beta": "1"} for code in (1, 2, 3)],
        aum_by_fund_house=[{"aum_date": day(1), "aum_crore": 9.0, "num_schemes": 2}],
    )


@pytest.fixture(scope="module")
def load(spark, data_dir, tmp_path_factory):
    """Run a warehouse refresh and return the release path and the final executed plans."""
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    with recorded_plans(spark) as plans:
        loading.warehouse_refresh(spark, data_dir, warehouse_dir)
    final_plans = [plan.partition("== Initial Plan ==")[0] for plan in plans]
    return Path(refresh.find_latest_release(spark, warehouse_dir)), final_plans


@pytest.mark.parametrize("fact", ["fact_nav", "fact_transactions", "fact_performance"])
def test_fact_tables_are_complete_and_zstd_compressed(spark, data_dir, load, fact):
    table_dir = load[0] / fact
    columns, expected = sql_result(getattr(loading, f"{fact}_load"), data_dir)
    assert_rows(spark.read.parquet(str(table_dir)).select(*columns), expected)
    footers = [pq.read_metadata(path) for path in table_dir.rglob("*.parquet")]
    assert {
        meta.row_group(0).column(0).compression for meta in footers if meta.num_rows
    } == {"ZSTD"}


def test_fact_transactions_write_avoids_shuffle_and_sort(load):
    [plan] = [
        p for p in load[1] if re.search(r"RelationCommand \S+/fact_transactions,", p)
    ]
    assert not re.findall(r"(?:Sort \[|partitioning\().*\b(?:src_seq|year)#", plan)


def test_nav_forward_fill_runs_once_for_table_and_export(load):
    assert sum("lead(nav_date" in plan for plan in load[1]) == 1


@pytest.mark.parametrize(
    ("dataset", "job"),
    [
        ("nav_history", loading.nav_history_clean),
        ("investor_transactions", loading.transactions_clean),
    ],
)
def test_large_exports_round_trip_as_gzipped_csv(spark, data_dir, load, dataset, job):
    columns, expected = sql_result(job, data_dir)
    exported = []
    for path in (load[0] / "cleaned" / dataset).glob("part-*"):
        with gzip.open(path, "rt", newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == columns
        exported += records
    expected_text = (
        ["" if value is None else str(value) for value in row] for row in expected
    )
    assert sorted(exported) == sorted(expected_text)
    assert_rows(job(spark, data_dir), expected)


def test_large_export_compression_can_be_disabled(spark, data_dir, tmp_path):
    spark.conf.set("spark.fundspark.cleaned.compression", "none")
    try:
        loading.nav_history_clean(spark, data_dir, str(tmp_path))
    finally:
        spark.conf.unset("spark.fundspark.cleaned.compression")
    assert {path.suffix for path in tmp_path.rglob("part-*")} == {".csv"}


def test_unsorted_writes_restores_session_config(spark):
    with sinks.unsorted_writes(spark):
        with settings(spark, {MAX_CONCURRENT_WRITERS_KEY: "2"}), sinks.unsorted_writes(
            spark
        ):
            assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "2"
        assert int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)) > 2
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None


def check_numbering_uses_bitmap(spark, keys):
    """Verify numbering of sorted `keys` stored out of order; return whether a bitmap was used."""
    df = materialize(
        spark.createDataFrame([(key,) for key in keys[1::2] + keys[::2]], "k long")
    )
    numbered = ordering.number_without_shuffle(df, "n", "k")
    assert numbered.dtypes == [("k", "bigint"), ("n", "bigint")]
    assert_rows(numbered, [(key, number) for number, key in enumerate(keys, start=1)])
    return "_mask_" in executed_plan(numbered)


def test_numbering_uses_bitmap_for_unique_keys(spark):
    keys = [-(2**63), *range(-1100, 1100), *range(1100, 5000, 7), 2**40, 2**63 - 1]
    assert check_numbering_uses_bitmap(spark, keys)


@pytest.mark.parametrize("keys", [[1, 2, 2, 70], [None, 0, 1]])
def test_duplicate_and_null_keys_get_unique_row_numbers_without_bitmap(spark, keys):
    assert not check_numbering_uses_bitmap(spark, keys)


def test_bitmap_size_is_limited_by_broadcast_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500"}):
        assert check_numbering_uses_bitmap(spark, list(range(200)))
        assert not check_numbering_uses_bitmap(spark, list(range(0, 200 * 5000, 5000)))
