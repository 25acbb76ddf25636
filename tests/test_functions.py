import itertools
import math
import statistics
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fundspark.functions import labels, parsing
from fundspark.functions.cash_flows import xirr
from fundspark.functions.exact import exact_mean, exact_sum
from fundspark.functions.moments import Moments
from tests.support import collect_rows


def apply_to_texts(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", function("text").alias("result"))))


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parsing.to_day,
            {"2024-02-29": date(2024, 2, 29), "  2020-01-05 ": date(2020, 1, 5)},
            [
                "2023-02-29",
                "2024-1-5",
                "2024-01-05T10",
                "2024-01-05\n",
                "0000-01-01",
                "2024",
                "",
            ],
        ),
        (
            parsing.day_first_to_day,
            {"29-02-2024": date(2024, 2, 29), " 01-12-2025 ": date(2025, 12, 1)},
            ["2024-02-29", "30-02-2024", "1-12-2025", "01/12/2025"],
        ),
        (
            parsing.to_month,
            {"2024-02": date(2024, 2, 1), " 2020-12 ": date(2020, 12, 1)},
            ["2024-13", "2024-2", "2024-02-01", "All months"],
        ),
        (
            parsing.to_number,
            {"-500": -500.0, "2.5E+4": 25000.0, " +.5 ": 0.5, "7.": 7.0},
            [
                "NaN",
                "Infinity",
                "1e999",
                "-1e999",
                "1,000",
                "7.5%",
                "12d",
                "0x1p3",
                ".",
                "",
            ],
        ),
        (
            parsing.to_whole_number,
            {
                "7.9": 7,
                "-7.9": -7,
                "7." + "9" * 30: 7,
                "1.29e1": 12,
                ".5": 0,
                "9223372036854775807.9": 2**63 - 1,
            },
            ["9223372036854775808", "1e40", "1e999999999999", "tbd"],
        ),
    ],
)
def test_parsers(spark, function, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, None])
    assert apply_to_texts(spark, function, expected) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("0123456789.+-eE dx", max_size=6), min_size=150, max_size=150))
def test_to_number_matches_python_finite_float_parsing(spark, texts):
    def parse_finite_float(text):
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert apply_to_texts(spark, parsing.to_number, texts) == {
        text: parse_finite_float(text) for text in texts
    }


def test_parsers_reject_malformed_single_character_edits(spark):
    def generate_typos(text):
        edits = itertools.product(range(len(text) + 1), (0, 1), ["", *"019- \tTdfx.+:"])
        return {
            text[:i] + inserted + text[i + n_deleted :]
            for i, n_deleted, inserted in edits
        }

    parsed_dates = apply_to_texts(
        spark,
        parsing.to_day,
        generate_typos("2024-10-15") | generate_typos("2024-1-15"),
    )
    assert all(
        text.strip(" ") == str(value) for text, value in parsed_dates.items() if value
    )
    parsed_numbers = apply_to_texts(
        spark, parsing.to_number, generate_typos("10.25") | generate_typos("0x1p3")
    )
    assert all(
        set(text) <= set("0123456789+-. ")
        for text, value in parsed_numbers.items()
        if value is not None
    )


def test_standard_type_uses_first_matching_rule(spark):
    expected = {
        "SIP redemption": "SIP",
        "One Time": "Lumpsum",
        "onetime": "Lumpsum",
        "credit": "Redemption",
        "one-time": "Unknown",
        None: None,
    }
    assert apply_to_texts(spark, labels.standard_type, expected) == expected


def test_standard_kyc_uses_first_matching_rule(spark):
    expected = {
        "unverified": "Verified",
        "verification pending": "Pending",
        "suspended": "Pending",
        "FAILED": "Rejected",
        "ok": "Unknown",
        None: "Unknown",
    }
    assert apply_to_texts(spark, labels.standard_kyc, expected) == expected


def test_standard_kyc_accepts_custom_rules(spark):
    strict_rules = {"Rejected": ("unverified",), "Verified": ("verified",)}
    result = apply_to_texts(
        spark, lambda text: labels.standard_kyc(text, strict_rules), ["Unverified"]
    )
    assert result == {"Unverified": "Rejected"}


def aggregate_values(spark, values, *aggregates):
    df = spark.createDataFrame([(value,) for value in values], "x double")
    return tuple(df.agg(*aggregates).first())


def test_exact_sum_avoids_floating_point_error(spark):
    assert aggregate_values(spark, [0.1, 0.2], exact_sum("x")) == (0.3,)
    assert aggregate_values(
        spark, [0.1] * 1000 + [None], exact_sum("x"), exact_mean("x")
    ) == (100.0, 0.1)


def test_large_exact_sum_is_independent_of_partitioning(spark):
    for num_partitions in (1, 7):
        amounts_df = spark.range(300_000, numPartitions=num_partitions).select(
            col("id") * 997 / 100
        )
        total = amounts_df.toDF("x").agg(exact_sum("x")).first()[0]
        assert total == sum(range(300_000)) * 997 / 100


def test_exact_mean_rounds_half_up(spark):
    assert aggregate_values(spark, [1.0, 1.01], F.round(exact_mean("x"), 2)) == (1.01,)


def test_exact_sum_handles_extreme_magnitudes_and_nulls(spark):
    assert aggregate_values(spark, [1e300, 1e300], exact_sum("x")) == (2e300,)
    assert aggregate_values(spark, [1e-12, 1e-12], exact_sum("x")) == (2e-12,)
    assert aggregate_values(spark, [None], exact_sum("x"), exact_mean("x")) == (
        None,
        None,
    )


@pytest.mark.parametrize(
    ("values", "zeros"), [([1.5, -2.0, 7.0], 4), ([3.0, 4.0], 0), ([], 3)]
)
def test_merged_moments_match_combined_sample(spark, values, zeros):
    merged = Moments.of("x").merge(Moments.zeros(lit(zeros)))
    sample = values + [0.0] * zeros
    expected = (statistics.mean(sample), statistics.stdev(sample))
    assert aggregate_values(
        spark, values, merged.mean, merged.deviation()
    ) == pytest.approx(expected)


def test_xirr_returns_expected_rates(spark):
    cases = [
        ([(0, -100.0), (365, 110.0)], 0.1),
        ([(730, 25.0), (0, -100.0)], -0.5),
        ([(0, 100.0), (365, -120.0)], 0.2),
        ([(0, -1.0), (365 * 900, 1.01**900)], 0.01),
        ([(0, -100.0), (365, 0.0)], None),
        ([(0, -100.0), (0, 100.0)], None),
        ([(0, -100.0), (1, 1000.0)], None),
        ([(5, 0.0)], None),
    ]
    schema = "flows array<struct<day: int, amount: double>>, rate double"
    df = spark.createDataFrame(cases, schema)
    rates = [rate for (rate,) in collect_rows(df.select(xirr(col("flows"))))]
    assert rates == [pytest.approx(rate, abs=1e-9) for _, rate in cases]
