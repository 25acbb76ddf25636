"""Streaming results match batch results regardless of batch boundaries, row order or restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundspark.sources import batch_tables
from fundspark.sources.folders import get_shared_folder
from fundspark.sources.intake import InputChangedError
from fundspark.streaming import ledger
from fundspark.streaming import prices as price_streams
from tests.support import (
    assert_rows,
    day,
    make_nav_rows,
    create_raw_table,
    read_raw,
    recorded_scans,
    sql_result,
    write_csv,
    write_raw,
)

STREAMS = [
    (ledger.stream_transactions_load, "investor_transactions"),
    (ledger.stream_daily_flows, "investor_transactions"),
    (ledger.stream_sip_continuity, "investor_transactions"),
    (price_streams.stream_latest_nav, "nav_payloads"),
    (price_streams.stream_drawdown_monitor, "nav_history"),
]


def write_landing_file(data_dir, dataset, rows):
    folder = Path(data_dir, f"{dataset}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    # Spark ignores names with a leading underscore, so it only sees the file once fully written.
    temp_file = folder / "_arriving"
    pq.write_table(create_raw_table(dataset, rows), temp_file)
    temp_file.rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize(("job", "dataset"), STREAMS)
def test_stream_with_out_of_order_rows_resumes_after_failure(
    spark, odd_dir, tmp_path, monkeypatch, job, dataset
):
    rows = read_raw(odd_dir, dataset)
    output_dir = str(tmp_path / "out")
    data_dir = write_raw(
        tmp_path / "data", fund_master=read_raw(odd_dir, "fund_master")
    )
    write_landing_file(data_dir, dataset, rows[0::3])
    write_landing_file(data_dir, dataset, rows[1::3])
    write_marker = batch_tables.write_marker

    def write_marker_then_fail_on_second_batch(session, path):
        write_marker(session, path)
        if "batch_1/" in path:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            batch_tables, "write_marker", write_marker_then_fail_on_second_batch
        )
        job(spark, data_dir, output_dir)
    write_landing_file(data_dir, dataset, rows[2::3])
    assert_rows(job(spark, data_dir, output_dir), sql_result(job, odd_dir)[1])


def test_single_file_is_split_into_batches_and_processed_exactly_once(
    spark, tiny_dir, tmp_path
):
    for _ in range(2):
        latest_navs = price_streams.stream_latest_nav(spark, tiny_dir, str(tmp_path))
    assert len(list(tmp_path.glob("price_board/table/batch_*"))) == 3
    assert_rows(latest_navs, sql_result(price_streams.stream_latest_nav, tiny_dir)[1])


def test_stream_with_processing_time_trigger_picks_up_new_files(
    spark, tiny_dir, tmp_path
):
    data_dir = str(tmp_path / "data")
    rows = read_raw(tiny_dir, "nav_payloads")
    write_landing_file(data_dir, "nav_payloads", rows[:5])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            price_streams.stream_latest_nav, spark, data_dir, every="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                write_landing_file(data_dir, "nav_payloads", rows[5:])
                query.processAllAvailable()
            finally:
                query.stop()
    assert_rows(
        future.result(), sql_result(price_streams.stream_latest_nav, tiny_dir)[1]
    )


def test_late_arriving_row_can_lower_the_peak_nav(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    write_landing_file(data_dir, "nav_history", make_nav_rows(1, [10, 100, 9.5]))
    assert (
        price_streams.stream_drawdown_monitor(spark, data_dir, output_dir).first().alert
    )
    write_landing_file(
        data_dir,
        "nav_history",
        [{**row, "src_seq": 0} for row in make_nav_rows(1, [10], first_day=2)],
    )
    drawdowns = price_streams.stream_drawdown_monitor(spark, data_dir, output_dir)
    assert_rows(drawdowns, [(1, 3, day(3), 9.5, day(1), 10.0, -0.05, False)])


def test_batch_scans_only_affected_month_partitions_and_cleans_up_temp_files(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "out")
    work_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    write_landing_file(
        data_dir,
        "nav_history",
        make_nav_rows(1, [20], first_day=-700)
        + make_nav_rows(1, [10, 11], first_day=40),
    )
    price_streams.stream_drawdown_monitor(spark, data_dir, output_dir)
    restated_row = {**make_nav_rows(1, [19], first_day=41)[0], "src_seq": 0}
    write_landing_file(
        data_dir, "nav_history", [restated_row, *make_nav_rows(1, [5], first_day=39)]
    )
    paths_before = set(work_dir.iterdir())
    with recorded_scans(spark) as scans:
        drawdowns = price_streams.stream_drawdown_monitor(spark, data_dir, output_dir)
    assert set(re.findall(r"month=(\d+)", " ".join(scans))) == {"202402"}
    assert set(work_dir.iterdir()) == paths_before
    assert_rows(drawdowns, [(1, 4, day(41), 19.0, day(-700), 20.0, -0.05, False)])


def test_resumed_stream_picks_up_new_csv_file(spark, tmp_path):
    for name, line in {"b.csv": "1,2024-01-01,10", "a.csv": "1,2024-01-02,8"}.items():
        write_csv(tmp_path / "02_nav_history.csv" / name, "amfi_code,date,nav", line)
        drawdowns = price_streams.stream_drawdown_monitor(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_rows(drawdowns.select("obs_count", "latest_nav"), [(2, 8.0)])


def test_single_file_source_allows_appends_but_rejects_rewrites_and_polling(
    spark, tmp_path
):
    def run_stream(navs, **options):
        data_dir = write_raw(tmp_path, nav_history=make_nav_rows(1, navs))
        return price_streams.stream_drawdown_monitor(
            spark, data_dir, f"{tmp_path}/out", **options
        )

    run_stream([10])
    assert_rows(run_stream([10, 8]).select("obs_count", "latest_nav"), [(2, 8.0)])
    with pytest.raises(InputChangedError):
        run_stream([11, 8, 7])
    with pytest.raises(ValueError, match="followed"):
        run_stream([10, 8], every="1 second")
