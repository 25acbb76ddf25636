"""Count key constraint violations before and after the load, since Parquet enforces no keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, posexplode, zeroifnull

from fundspark.analytics.cleaning import (
    clean_transactions,
    get_fund_date_ranges,
    filter_valid_nav,
    drop_null_fund_codes,
)
from fundspark.operators.rows import alias_columns, union_all
from fundspark.sources.raw import RawData

PRIMARY_KEYS = {
    "dim_fund": "fund_id",
    "dim_date": "date_id",
    "fact_nav": "nav_id",
    "fact_transactions": "tx_id",
    "fact_performance": "perf_id",
    "fact_aum": "aum_id",
}
UNIQUE_KEYS = {"dim_fund": "amfi_code", "dim_date": "date"}
# Maps each dimension to the fact tables that reference its primary key.
FOREIGN_KEYS = {
    "dim_fund": ("fact_nav", "fact_transactions", "fact_performance"),
    "dim_date": ("fact_nav", "fact_transactions", "fact_aum"),
}


class KeyViolation(Exception):
    """Raised when loaded tables violate a key constraint and cannot be published."""


def _sum_constraint_metrics(
    rows: DataFrame, metrics: Sequence[str], **labels: str
) -> DataFrame:
    """Sum a constraint's metrics and prepend its label columns. Empty input yields zeros."""
    totals = rows.agg(*(zeroifnull(F.sum(name)).alias(name) for name in metrics))
    return totals.select(
        *(lit(label).alias(name) for name, label in labels.items()), "*"
    )


def _flag_row_violations(rows: DataFrame, broken: str) -> DataFrame:
    return rows.selectExpr("1 AS checked", f"int({broken}) AS violations")


def _with_parent_exists(counts: DataFrame, parents: DataFrame, *key: str) -> DataFrame:
    """Flag keys that exist in `parents`. Joining pre-aggregated counts avoids skew on hot keys."""
    return counts.join(
        parents.selectExpr(*key, "true AS known").distinct(), list(key), "left"
    )


def _count_orphans(counts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    joined = _with_parent_exists(counts, parents, key)
    return joined.selectExpr("count AS checked", "if(known, 0, count) AS violations")


def _check_nullable_key(counts: DataFrame, key: str, violations_expr: str) -> DataFrame:
    return counts.selectExpr(
        "*",
        "count AS checked",
        f"if({key} IS NULL, count, 0) AS null_keys",
        f"if({key} IS NULL, 0, {violations_expr}) AS violations",
    )


def _count_key_values(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per `value` of each key column, where `place` is the column's index in `keys`.

    The first key is the primary key. Its IDs are mostly dense, so they are grouped into buckets of
    64 to reduce the shuffle. A bitmask gives the number of distinct IDs per bucket as `used`.
    """
    ids = table.select(posexplode(array(*keys)).alias("place", "id"))
    value = expr("if(place = 0, shiftright(id, 6), id) AS value")
    distinct_count = expr("bit_count(bit_or(shiftleft(1L, int(id & 63))))")
    return ids.groupBy("place", value).agg(
        *alias_columns({"count": count("*"), "used": distinct_count})
    )


def _check_id_keys(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Compute partial metrics for a table's primary and foreign keys in a single scan."""
    parents = [parent for parent, children in FOREIGN_KEYS.items() if name in children]
    keys = [PRIMARY_KEYS[table_name] for table_name in (name, *parents)]
    counts = _count_key_values(tables[name], keys)
    violations_expr = "count - used"
    if parents:
        parent_keys = (
            tables[parent].selectExpr(
                f"{position} AS place", f"{keys[position]} AS value"
            )
            for position, parent in enumerate(parents, start=1)
        )
        counts = _with_parent_exists(counts, union_all(*parent_keys), "place", "value")
        violations_expr = f"if(place = 0, {violations_expr}, if(known, 0, count))"
    # Emit a row for every key, even if the table is empty.
    key_positions = counts.sparkSession.range(len(keys), numPartitions=1).toDF("place")
    return union_all(
        _check_nullable_key(counts, "value", violations_expr), key_positions
    ).select(
        lit(name).alias("table_name"),
        lit(keys)[col("place")].alias("column_name"),
        expr("if(place = 0, 'primary', 'foreign') AS kind"),
        "checked",
        "null_keys",
        expr("violations + if(place = 0, null_keys, 0) AS violations"),
    )


def check_keys(
    tables: Mapping[str, DataFrame], unique_keys: Mapping[str, str] = UNIQUE_KEYS
) -> DataFrame:
    """Return `checked`, `null_keys` and `violations` counts for each of the star schema's 14 keys.

    Nulls violate primary keys, but not unique or foreign keys. For duplicate values, every row
    beyond the first counts as a violation.
    """
    labels = ("table_name", "column_name", "kind")
    metrics = ("checked", "null_keys", "violations")
    id_checks = union_all(*(_check_id_keys(tables, name) for name in PRIMARY_KEYS))
    checks = [
        id_checks.groupBy(*labels).agg(
            *(zeroifnull(F.sum(metric)).alias(metric) for metric in metrics)
        )
    ]
    for name, key in unique_keys.items():
        rows = _check_nullable_key(tables[name].groupBy(key).count(), key, "count - 1")
        checks.append(
            _sum_constraint_metrics(
                rows, metrics, table_name=name, column_name=key, kind="unique"
            )
        )
    return union_all(*checks)


def check_exported_star(raw: RawData) -> DataFrame:
    """Run `check_keys` on a star schema exported as two dimensions and a combined fact table."""
    tables = {"dim_fund": raw["star_dim_fund"], "dim_date": raw["star_dim_date"]}
    facts = raw["star_facts"]
    for name in PRIMARY_KEYS.keys() - tables.keys():
        rows = facts.filter(col("fact_name") == name)
        tables[name] = rows.withColumnRenamed("row_id", PRIMARY_KEYS[name])
    return check_keys(tables, UNIQUE_KEYS | {"dim_date": "calendar_date"})


def check_raw_keys(raw: RawData) -> DataFrame:
    """Count key violations in the raw data, before the load resolves conflicts and drops orphans."""
    fund_key = "amfi_code"
    master = drop_null_fund_codes(raw["fund_master"])
    fund_counts = {
        "nav_fund": get_fund_date_ranges(
            filter_valid_nav(raw["nav_history"])
        ).withColumnRenamed("days", "count"),
        "transactions_fund": clean_transactions(raw["investor_transactions"])
        .groupBy(fund_key)
        .count(),
        "performance_fund": raw["scheme_performance"].groupBy(fund_key).count(),
    }
    version_counts = master.drop("src_seq").distinct().groupBy(fund_key).count()
    checks = {
        "fund_code_unique": _flag_row_violations(version_counts, broken="count > 1"),
        **{
            name: _count_orphans(counts, master, fund_key)
            for name, counts in fund_counts.items()
        },
        "aum_date": _flag_row_violations(
            raw["aum_by_fund_house"], broken="aum_date IS NULL"
        ),
    }
    metrics = ("checked", "violations")
    return union_all(
        *(
            _sum_constraint_metrics(rows, metrics, constraint_name=name)
            for name, rows in checks.items()
        )
    )
