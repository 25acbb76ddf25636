"""Tests for ingesting delivered CSV files, using Python's csv module as the reference parser."""

import csv
import io
import random
import re
from datetime import date
from decimal import Decimal

import pytest

from fundspark.analytics import deliveries
from fundspark.analytics.cleaning import TRANSACTION_COLUMNS
from fundspark.plans import ingestion, loading
from fundspark.sources.batch_tables import AppendTable
from fundspark.sources.csv_text import explode_records, parse_files
from fundspark.warehouse.landing import processed_files_table, load_ledger_files
from tests.support import (
    assert_rows,
    create_raw_df,
    read_raw,
    collect_rows,
    sql_result,
    write_raw,
)

LEDGER_FILE = "08_investor_transactions.csv"
NULL_TOKENS = {"", "NA", "N/A", "NaN", "null", "NULL"}
EOF_MARKER = "end of file"


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_file(text):
    """Parse CSV text into a header and null-padded records, or return None if it is unreadable.

    An unclosed quote is detected because it consumes the appended `EOF_MARKER` line.
    """
    *lines, last_line = filter(
        None, csv.reader(io.StringIO(f"{text or ''}\n{EOF_MARKER}", newline=""))
    )
    if last_line != [EOF_MARKER] or not lines or max(map(len, lines)) > len(lines[0]):
        return None
    header, *records = lines
    padded_records = (record + [""] * (len(header) - len(record)) for record in records)
    return header, [
        tuple(None if field in NULL_TOKENS else field for field in record)
        for record in padded_records
    ]


def as_day(text):
    try:
        return date.fromisoformat(re.fullmatch(r" *(\d{4}-\d\d-\d\d) *", text)[1])
    except (TypeError, ValueError):
        return None


def as_number(text):
    is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
    return Decimal(text) if is_number else None


def test_parser_matches_csv_module_on_random_input(spark):
    rng = random.Random(6)
    tokens = ["a", "NA", " ", ",", ",", '"', '""', "\n", "\r\n", "é"]
    texts = [
        rng.choice(["", "x,y,z\n"]) + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(3000)
    ]
    files_df = spark.createDataFrame(
        list(enumerate(texts)), "file_id long, file_text string"
    )
    parsed_df = parse_files(files_df)
    expected_contents = dict(enumerate(map(read_file, texts)))
    expected_headers = [
        (file_id, content and content[0])
        for file_id, content in expected_contents.items()
    ]
    assert_rows(parsed_df.select("file_id", "header"), expected_headers)
    expected_records = [
        (file_id, record_no, list(record))
        for file_id, content in expected_contents.items()
        for record_no, record in enumerate(content[1] if content else [], start=1)
    ]
    assert_rows(
        explode_records(parsed_df).select("file_id", "record_no", "fields"),
        expected_records,
    )


def test_catalog_matches_reference(spark, folder):
    files = sorted(read_raw(folder, "landed_files"), key=lambda file: file["file_id"])
    latest_texts = {
        (file["delivery_id"], file["file_name"]): file["file_text"] for file in files
    }

    def build_expected_entry(key):
        if key not in latest_texts:
            return "missing", None, None, None, None
        if not (content := read_file(latest_texts[key])):
            return "unreadable", None, None, None, None
        header, records = content
        null_count = sum(record.count(None) for record in records)
        return (
            "available",
            len(records),
            len(header),
            null_count,
            len(records) - len(set(records)),
        )

    expected_keys = {
        (delivery_id, name)
        for delivery_id, _ in latest_texts
        for name in deliveries.EXPECTED_FILES
    }
    assert_rows(
        ingestion.csv_catalog_load(spark, folder),
        [(*key, *build_expected_entry(key)) for key in expected_keys],
    )


def test_date_scan_matches_reference(spark, folder):
    expected = []
    for file in read_raw(folder, "landed_files"):
        header, records = read_file(file["file_text"]) or ([], [])
        for index, name in enumerate(header):
            if re.search("date|dt", name.lower()):
                dates = [
                    as_day(record[index])
                    for record in records
                    if record[index] is not None
                ]
                invalid_count = dates.count(None)
                date_range = (
                    (min(dates), max(dates))
                    if dates and not invalid_count
                    else (None, None)
                )
                expected.append(
                    (
                        file["file_id"],
                        index + 1,
                        name,
                        len(dates),
                        invalid_count,
                        not invalid_count,
                        *date_range,
                    )
                )
    assert_rows(ingestion.csv_date_scan(spark, folder), expected)


def test_dated_load_matches_reference(spark, folder):
    expected = []
    for file in read_raw(folder, "landed_files"):
        header, records = read_file(file["file_text"]) or ([], [])
        for position, (name, *texts) in enumerate(zip(header, *records), start=1):
            is_date_column = re.search("date|dt", name.lower()) and all(
                map(as_day, filter(None, texts))
            )
            for record_no, text in enumerate(texts, start=1):
                value = (
                    ("date", as_day(text), None)
                    if is_date_column
                    else ("string", None, text)
                )
                expected.append((file["file_id"], record_no, position, name, *value))
    assert_rows(ingestion.csv_dated_load(spark, folder), expected)


def test_single_file_loads_with_its_header_columns(spark, tmp_path):
    texts = ["date,date,a.b\n2024-01-01,soon,1\n,2024-01-02", 'a\n"open']
    files = [{"file_id": i, "file_text": text} for i, text in enumerate(texts)]
    data_dir = write_raw(tmp_path, landed_files=files)
    df = ingestion.csv_dated_load(spark, data_dir, file_id=0)
    assert df.columns == ["date", "date", "a.b"]
    assert_rows(
        df.toDF(*"xyz"), [(date(2024, 1, 1), "soon", "1"), (None, "2024-01-02", None)]
    )
    for file_id, error_message in [(1, "quote left open"), (2, "no such file")]:
        with pytest.raises(ValueError, match=error_message):
            ingestion.csv_dated_load(spark, data_dir, file_id=file_id)


def test_column_is_cast_to_date_only_if_all_non_null_values_parse(spark):
    rows = [("2024-01-01",) * 3, (None, "soon", "2024-01-02")]
    parsed_df = deliveries.with_parsed_dates(
        spark.createDataFrame(rows, ["End.DT", "date", "note"])
    )
    assert parsed_df.dtypes == [
        ("End.DT", "date"),
        ("date", "string"),
        ("note", "string"),
    ]


def test_transactions_load_matches_reference(spark, folder, tmp_path):
    source_keys, rows = [], []
    for file in read_raw(folder, "landed_files"):
        content = (
            read_file(file["file_text"]) if file["file_name"] == LEDGER_FILE else None
        )
        header, records = content or ([], [])
        for record_no, record in enumerate(records, start=1):
            row = {
                column: record[header.index(column)]
                for column in TRANSACTION_COLUMNS
                if column in header
            }
            code, income = map(
                as_number, map(row.get, ("amfi_code", "annual_income_lakh"))
            )
            row["amfi_code"] = (
                int(code) if code is not None and abs(code) < 2**63 else None
            )
            row["annual_income_lakh"] = None if income is None else float(income)
            source_keys.append((file["file_id"], record_no))
            rows.append(row)
    combined_ledger_dir = write_raw(tmp_path, investor_transactions=rows)
    _, cleaned_rows = sql_result(loading.transactions_clean, combined_ledger_dir)
    expected = [
        (*source_keys[src_seq - 1], *values) for src_seq, *values in cleaned_rows
    ]
    assert_rows(ingestion.csv_transactions_load(spark, folder), expected)


def test_large_file_with_large_field_is_not_truncated(spark):
    text = "a,b\n" + '"' + 'x""\n' * 100_000 + '",1\n' + '"y",2\n' * 100_000
    files_df = create_raw_df(
        spark, "landed_files", [{"file_id": 1, "file_name": "f", "file_text": text}]
    )
    catalog_df = deliveries.build_delivery_catalog(files_df, ["f"])
    assert_rows(catalog_df.select("row_count", "duplicate_rows"), [(100_001, 99_999)])


def create_ledger_files_df(spark, *records):
    files = [
        {
            "file_id": file_id,
            "file_name": LEDGER_FILE,
            "file_text": f"amfi_code,transaction_date,amount_inr\n{record}",
        }
        for file_id, record in enumerate(records)
    ]
    return create_raw_df(spark, "landed_files", files)


def test_rerun_loads_only_new_files_and_quarantines_unreadable_files(spark, tmp_path):
    initial_records = ["1,2024-01-01,5", '1,"open']
    load_ledger_files(create_ledger_files_df(spark, *initial_records), str(tmp_path))
    ledger_df = load_ledger_files(
        create_ledger_files_df(spark, *initial_records, "2,2024-01-01,7"), str(tmp_path)
    )
    assert_rows(ledger_df.select("file_id", "amount_inr"), [(0, 5.0), (2, 7.0)])
    rejected_df = processed_files_table(spark, str(tmp_path)).read().dropna()
    [(file_id, error_message, text)] = collect_rows(rejected_df)
    assert (file_id, error_message) == (1, "quote left open") and text.endswith('"open')


def test_retry_after_failure_between_writes_is_idempotent(spark, tmp_path, monkeypatch):
    files_df = create_ledger_files_df(spark, "1,2024-01-01,5")
    original_write = AppendTable.write

    def fail_on_processed_files_write(table, rows, batch):
        if table.path.endswith("delivered_files"):
            raise InterruptedError
        original_write(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "write", fail_on_processed_files_write)
        load_ledger_files(files_df, str(tmp_path))
    assert load_ledger_files(files_df, str(tmp_path)).count() == 1
