import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from fundspark.plans import loading, performance, quality
from fundspark.sources.batch_tables import AppendTable, UpsertTable
from fundspark.sources.csv_files import UnreadableFileError
from fundspark.sources.folders import materialize, new_work_folder
from fundspark.sources.raw import RawData
from fundspark.sources.schemas import DATASETS, NULL_STRINGS
from fundspark.sources.sinks import save_csv
from tests.support import (
    assert_rows,
    executed_plan,
    read_raw,
    collect_rows,
    settings,
    sql_result,
    write_csv,
    write_raw,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_save_csv_round_trips_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ₹ ",
        'say "hi"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#",
        "NA",
    ]
    rows = [(text, 1 / 3, date(2024, 2, 29), text) for text in texts] + [(None,) * 4]
    df = spark.createDataFrame(rows, "first string, x double, day date, last string")
    assert_rows(save_csv(df, str(tmp_path), "table"), rows, tolerance=0)


def test_save_csv_overwrites_only_its_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    save_csv(spark.range(5), str(tmp_path), "table")
    assert_rows(save_csv(spark.range(1), str(tmp_path), "table"), [(0,)])
    assert (tmp_path / "notes.txt").exists()


def test_csv_headers_are_matched_by_name_or_alias(spark, tmp_path):
    (tmp_path / "03_aum_by_fund_house.csv").write_text(
        'note,num_schemes,date,fund_house\nx,3.0,2024-03-31,"A, ""B""\nC"\ny,N/A,junk,NULL\n'
    )
    reports = RawData(spark, str(tmp_path))["aum_by_fund_house"]
    assert dict(reports.dtypes) == DATASETS["aum_by_fund_house"].types
    assert_rows(
        reports, [(1, date(2024, 3, 31), 'A, "B"\nC', None, 3), (2, *[None] * 4)]
    )


def test_csv_row_order_is_preserved_across_files_and_splits(spark, tmp_path):
    folder = tmp_path / "02_nav_history.csv"
    folder.mkdir()
    for name, codes in {
        "a": range(100),
        "b": range(100, 3000),
        "c": range(3000, 3500),
    }.items():
        lines = "".join(f"{code},2024-01-01,1\n" for code in codes)
        (folder / f"{name}.csv").write_text(f"amfi_code,date,nav\n{lines}")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        rows = collect_rows(
            RawData(spark, str(tmp_path))["nav_history"].select("src_seq", "amfi_code")
        )
    assert sorted(rows) == list(enumerate(range(3500), start=1))


# Synthetic malformed CSV lines, keyed by a fragment of the expected error message.
MALFORMED_LEDGERS = {
    "quote open": ["1,a", '2,"b', *["3,c"] * 98],
    "longer than its header": ["1,a", "2,b,"],
    "leaves a quote": ['1,"a', 'b"', '2,5" pipe', '"'],
    "record longer": ['1,"a', 'b",c', "2,d"],
}


@pytest.mark.parametrize("problem", MALFORMED_LEDGERS)
def test_malformed_csv_file_is_rejected(spark, tmp_path, problem):
    folder = tmp_path / "08_investor_transactions.csv"
    write_csv(folder / "good.csv", "amfi_code,city", "1,a")
    write_csv(folder / "worse.csv", "amfi_code,city", *MALFORMED_LEDGERS[problem])
    with pytest.raises(UnreadableFileError, match=f"worse.csv.*{problem}"):
        RawData(spark, str(tmp_path))["investor_transactions"]


def test_short_records_and_quoted_line_breaks_are_read(spark, tmp_path, large_scale):
    lines = ["1", '2,"a,', '""b""', '"', "", '3,5" pipe', '"4,,"']
    write_csv(tmp_path / "08_investor_transactions.csv", "amfi_code,city", *lines)
    transactions = RawData(spark, str(tmp_path))["investor_transactions"]
    expected = [(1, 1, None), (2, 2, 'a,\n"b"\n'), (3, 3, '5" pipe'), (4, None, None)]
    assert_rows(transactions.select("src_seq", "amfi_code", "city"), expected)


def test_malformed_csv_file_is_reported_and_fails_the_load(spark, tmp_path):
    other_datasets = {name: [] for name in DATASETS if name != "nav_history"}
    data_dir = write_raw(tmp_path, **other_datasets)
    output_dir = tmp_path / "out"
    write_csv(
        tmp_path / "02_nav_history.csv", "amfi_code,date,nav", "1,2024-01-01,1,024.5"
    )
    null_row_counts = quality.ingest_quality_report(spark, data_dir).filter(
        "metric = 'rows' AND value IS NULL"
    )
    assert_rows(null_row_counts.select("subject"), [("nav_history",)])
    with pytest.raises(UnreadableFileError):
        loading.warehouse_refresh(spark, data_dir, str(output_dir))
    assert not list(output_dir.rglob("_PUBLISHED"))


def test_csv_files_in_a_dataset_must_have_matching_headers(spark, tmp_path):
    folder = tmp_path / "02_nav_history.csv"
    folder.mkdir()
    (folder / "a.csv").write_text("amfi_code,date,nav\n1,2024-01-01,10\n")
    (folder / "b.csv").write_text("nav,date,amfi_code\n10,2024-01-02,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        RawData(spark, str(tmp_path))["nav_history"].collect()


def test_job_results_match_for_csv_and_parquet_inputs(spark, tiny_dir, tmp_path):
    for name, dataset in DATASETS.items():
        rows = sorted(read_raw(tiny_dir, name), key=lambda row: row.get("src_seq", 0))
        columns = [column for column in dataset.types if column != "src_seq"]
        with open(
            tmp_path / dataset.file_name, "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(rows)
        # The CSV reader treats empty strings and the other NULL_STRINGS as null.
        normalized_rows = [
            {key: value for key, value in row.items() if value not in NULL_STRINGS}
            for row in rows
        ]
        parquet_dir = write_raw(tmp_path / "tables", **{name: normalized_rows})
    for job in (loading.warehouse_refresh, performance.fund_scorecard):
        assert_rows(job(spark, str(tmp_path)), sql_result(job, parquet_dir)[1])


def test_missing_input_error_names_the_dataset(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nav_history"):
        RawData(spark, str(tmp_path))["nav_history"]


SCHEMA = "key int, value string"


def test_committed_batch_is_not_rewritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.last_batch() is None and table.read().isEmpty()
    for batch_id, value in [(-2, "a"), (7, "b"), (7, "again"), (-2, "again")]:
        table.write(spark.createDataFrame([(1, value)], SCHEMA), batch_id)
    assert_rows(table.read(), [(1, "a"), (1, "b")])


def test_uncommitted_batch_is_ignored_and_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    spark.createDataFrame([(1, "half")], SCHEMA).write.parquet(f"{tmp_path}/batch_0")
    assert table.read().isEmpty()
    table.write(spark.createDataFrame([(1, "whole")], SCHEMA), table.next_batch())
    assert_rows(table.read(), [(1, "whole")])


def test_upserts_replace_rows_and_reads_skip_batches_before_snapshot(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    batches = [
        [(1, "a"), (None, "b")],
        [(2, "c"), (None, "d")],
        [(2, None)],
        [(3, "e")],
    ]
    for batch_id, rows in enumerate(batches):
        table.write(spark.createDataFrame(rows, SCHEMA), batch_id)
    assert_rows(table.read(), [(1, "a"), (None, "d"), (2, None), (3, "e")])
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch_2",
        "batch_3",
    }


def test_only_frequently_updated_month_partitions_are_compacted(spark, tmp_path):
    schema = "day date, value int"
    days = [date(2020, 1, 1), date(2024, 5, 1)]
    table = UpsertTable(
        spark, str(tmp_path), schema, ["day"], snapshot_every=2, by_month="day"
    )
    for batch_id, changed_days in enumerate([days, days[1:], days[1:]]):
        table.write(
            spark.createDataFrame([(day, batch_id) for day in changed_days], schema),
            batch_id,
        )
    assert_rows(table.read(), zip(days, [0, 2]))
    partition_dirs = {
        "/".join(Path(file).parts[-3:-1]) for file in table.read().inputFiles()
    }
    assert partition_dirs == {"batch_0/month=202001", "batch_2/month=202405"}


def test_small_upsert_to_large_table_is_read_with_broadcast_anti_join(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    base_rows = {key: f"value {key}" for key in [None, *range(5000)]}
    changes = {None: "new", 7: None, -1: "added"}
    for batch_id, batch_rows in enumerate([base_rows, changes]):
        table.write(
            spark.createDataFrame(list(batch_rows.items()), SCHEMA).coalesce(1),
            batch_id,
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        assert_rows(table.read(), (base_rows | changes).items())
        assert "LeftAnti, BuildRight" in executed_plan(table.read())
