"""Data quality profiling of raw tables: shapes, nulls, ranges, value counts and fund codes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fundspark.analytics.cleaning import parse_nav
from fundspark.functions.parsing import to_number
from fundspark.operators.parts import repartition_by_key
from fundspark.operators.rows import alias_columns, named, union_all
from fundspark.operators.series import forward_fill
from fundspark.sources.folders import materialize
from fundspark.sources.schemas import SEQUENCE_COLUMN

SAMPLE_SIZE = 10

# Column name substrings that identify the metric columns of the performance table.
METRIC_KEYWORDS = (
    "expense_ratio",
    "return",
    "alpha",
    "beta",
    "sharpe",
    "sortino",
    "std_dev",
    "max_drawdown",
)

# A column matches a role if its name contains every substring in any one of the role's tuples.
COLUMN_ROLES = {
    "house": [("fund", "house")],
    "category": [("category",)],
    "sub_category": [("sub", "cat")],
    "risk": [("risk",)],
    "code": [("amfi",), ("scheme", "code")],
}


def find_column(table: DataFrame, role: str) -> str | None:
    """Return the first column whose lowercased name matches `role` in `COLUMN_ROLES`, or None."""
    for name in table.columns:
        if any(
            all(keyword in name.lower() for keyword in keywords)
            for keywords in COLUMN_ROLES[role]
        ):
            return name
    return None


def _total(value: Column) -> Column:
    return zeroifnull(F.sum(value))


def table_profile(table: DataFrame) -> DataFrame:
    """Return one row counting rows, columns, null cells and duplicate rows, ignoring `src_seq`."""
    data_df = table.drop(SEQUENCE_COLUMN)
    columns = [named(name) for name in data_df.columns]
    # Spark groups by normalised floats, so repartitioning by raw floats would add a second shuffle.
    partition_keys = [
        named(name)
        for name, dtype in data_df.dtypes
        if dtype not in ("float", "double")
    ]
    occurrences = col("_copies")
    nulls_per_row = sum(column.isNull().cast("bigint") for column in columns)
    return (
        repartition_by_key(data_df, *(partition_keys or columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .agg(
            _total(occurrences).alias("rows"),
            lit(len(columns)).cast("bigint").alias("columns"),
            _total(occurrences * nulls_per_row).alias("nulls"),
            _total(occurrences - 1).alias("duplicates"),
        )
    )


def _aggregate_column_stats(
    table: DataFrame, column_stats: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute all column statistics in a single pass and return one row per column."""
    stat_structs = [
        struct(lit(name).alias("column_name"), *alias_columns(stats))
        for name, stats in column_stats.items()
    ]
    return table.agg(array(*stat_structs).alias("columns")).select(inline("columns"))


def profile_nulls(table: DataFrame) -> DataFrame:
    """Return the data type, row count and null count of each column except `src_seq`."""
    column_stats = {
        name: {
            "data_type": lit(dtype),
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(named(name)),
        }
        for name, dtype in table.drop(SEQUENCE_COLUMN).dtypes
    }
    return _aggregate_column_stats(table, column_stats)


def profile_metric_ranges(
    table: DataFrame, keywords: Sequence[str] = METRIC_KEYWORDS
) -> DataFrame:
    """Return the null or non-numeric count, min and max of each column matching a keyword."""
    metric_columns = [
        name
        for name in table.columns
        if any(keyword in name.lower() for keyword in keywords)
    ]
    if not metric_columns:
        raise ValueError(f"No column is named after any of {', '.join(keywords)}")
    numeric_df = table.select(
        *(to_number(named(name)).alias(name) for name in metric_columns)
    )
    column_stats = {
        name: {
            "null_count": F.count("*") - F.count(named(name)),
            "min_value": F.min(named(name)),
            "max_value": F.max(named(name)),
        }
        for name in metric_columns
    }
    return _aggregate_column_stats(numeric_df, column_stats)


def count_column_values(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each distinct raw value of the given string columns, including null."""
    unpivoted = table.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )


def count_rule_violations(nav_history: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row counting NAV rows, funds, non-positive NAVs and non-positive amounts."""
    nav_counts = nav_history.groupBy("amfi_code").agg(
        F.count("*").alias("prices"),
        count_if(to_number("nav") <= 0).alias("nonpositive"),
    )
    amount_counts = transactions.agg(
        count_if(to_number("amount_inr") <= 0).alias("bad_amounts")
    )
    return union_all(nav_counts, amount_counts).agg(
        _total(col("prices")).alias("nav_rows"),
        F.count("amfi_code").alias("nav_funds"),
        _total(col("nonpositive")).alias("nonpositive_navs"),
        _total(col("bad_amounts")).alias("nonpositive_amounts"),
    )


def _collect_top_n(
    df: DataFrame, order_by: str, limit: int | None = SAMPLE_SIZE
) -> Column:
    """Collect the first `limit` values into an ordered array. Each task keeps only its top N."""
    top_rows = df.orderBy(order_by).limit(limit) if limit else df
    entries = collect_list(struct(col(order_by).alias("order"), "value"))
    return top_rows.agg(sort_array(entries)["value"]).scalar()


def master_summary(fund_master: DataFrame) -> DataFrame:
    """Return one row of house, category and code distinct counts and samples, plus all risk grades.

    Columns are matched by name. Statistics are null for a role with no matching column.
    """
    role_columns = {role: find_column(fund_master, role) for role in COLUMN_ROLES}
    string_columns = {
        role: (named(name) if name else lit(None)).cast("string")
        for role, name in role_columns.items()
    }
    unpivoted = fund_master.select(
        SEQUENCE_COLUMN, *alias_columns(string_columns)
    ).unpivot(SEQUENCE_COLUMN, None, "role", "value")
    role_values = unpivoted.dropna(subset="value").groupBy("role", "value")
    role_values = materialize(
        role_values.agg(F.min(SEQUENCE_COLUMN).alias("first_seen"))
    )

    def get_distinct_values(role: str) -> DataFrame:
        return role_values.filter(col("role") == role)

    def count_distinct(role: str) -> Column:
        count = (
            get_distinct_values(role).agg(F.count("*")).scalar()
            if role_columns[role]
            else lit(None)
        )
        return count.cast("bigint")

    def collect_sample(role: str, limit: int | None = SAMPLE_SIZE) -> Column:
        values = (
            _collect_top_n(get_distinct_values(role), "first_seen", limit)
            if role_columns[role]
            else lit(None)
        )
        return values.cast("array<string>")

    return fund_master.agg(F.count("*").alias("row_count")).withColumns(
        {
            "unique_fund_houses": count_distinct("house"),
            "fund_houses_sample": collect_sample("house"),
            "unique_categories": count_distinct("category"),
            "categories_sample": collect_sample("category"),
            "unique_subcategories": count_distinct("sub_category"),
            "risk_grades": collect_sample("risk", limit=None),
            "code_column": lit(role_columns["code"]).cast("string"),
            "sample_codes": collect_sample("code"),
            "total_codes": count_distinct("code"),
        }
    )


def code_reconcile(fund_master: DataFrame, nav_history: DataFrame) -> DataFrame:
    """Return one row counting matched and unmatched fund codes, with unmatched samples as strings.

    Raises ValueError if a table has no code column.
    """

    def get_distinct_codes(table: DataFrame, table_name: str, side: int) -> DataFrame:
        column = find_column(table, "code")
        if column is None:
            raise ValueError(f"{table_name} has no fund code column")
        distinct_codes = table.select(named(column).alias("value")).dropna().distinct()
        return distinct_codes.select(
            col("value").cast("string"), lit(side).alias("side")
        )

    tagged_codes = union_all(
        get_distinct_codes(fund_master, "fund_master", 1),
        get_distinct_codes(nav_history, "nav_history", -1),
    )
    merged = tagged_codes.groupBy("value").agg(F.sum("side").alias("balance"))
    balance = col("balance")
    return merged.agg(
        count_if(balance == 0).alias("matched"),
        count_if(balance > 0).alias("missing_in_nav_count"),
        count_if(balance < 0).alias("extra_in_nav_count"),
    ).withColumns(
        {
            "missing_sample": _collect_top_n(merged.filter(balance > 0), "value"),
            "extra_sample": _collect_top_n(merged.filter(balance < 0), "value"),
        }
    )


def audit_forward_fill(nav_history: DataFrame) -> DataFrame:
    """Count, per fund, rows dropped by cleaning, rows added by forward fill and null NAVs left."""
    # Group each fund's invalid rows under a null day, which sorts first and is not forward-filled.
    daily_navs = (
        parse_nav(nav_history)
        .groupBy("amfi_code", when(col("valid"), col("nav_date")).alias("day"))
        .agg(F.count("*").alias("rows"), min_by("nav", SEQUENCE_COLUMN).alias("nav"))
    )
    is_invalid = col("day").isNull()
    is_observed = col("day") == col("observed_date")
    return (
        forward_fill(daily_navs, "amfi_code", "day", origin="observed_date")
        .groupBy("amfi_code")
        .agg(
            _total(when(is_invalid | is_observed, col("rows"))).alias("rows_before"),
            _total(when(is_invalid, col("rows"))).alias("invalid_rows"),
            _total(when(is_observed, col("rows") - 1)).alias("duplicate_rows"),
            count_if(~is_observed).alias("added_rows"),
            F.count("day").alias("rows_after"),
            count_if(~is_invalid & col("nav").isNull()).alias("null_navs"),
        )
    )
