"""The dashboard's twelve measures, with configurable grouping and filters.

Each table is aggregated separately before joining, to avoid fan-out between facts. A grouping or
filter applies only to tables related to its column: AUM reports have no fund dimension, and funds
and their performance metrics have no date dimension. The three per-type transaction measures
override any grouping or filter on transaction type with their own type.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, when, zeroifnull

from fundspark.analytics.cleaning import INVESTOR_ATTRIBUTES
from fundspark.analytics.flows import type_total_aggs
from fundspark.functions.exact import exact_sum
from fundspark.functions.labels import TYPE_TOTALS
from fundspark.operators.joins import join_group_aggregates
from fundspark.operators.rows import alias_columns
from fundspark.warehouse.mart import Mart, with_date_parts
from fundspark.warehouse.star import DATE_PARTS

Filters = Mapping[str, Sequence[object]]

_TYPE_COLUMN = "transaction_type"

FUND_DIMENSIONS = (
    "amfi_code",
    "scheme_name",
    "fund_house",
    "category",
    "sub_category",
    "plan_type",
    "benchmark_name",
    "fund_manager",
    "risk_grade",
    "sebi_category_code",
)
DATE_DIMENSIONS = ("date", *DATE_PARTS)
LEDGER_DIMENSIONS = ("investor_id", _TYPE_COLUMN, "kyc_status", *INVESTOR_ATTRIBUTES)
AUM_DIMENSIONS = ("reporting_house",)

# Maps each average measure to its source column. All averages are unweighted.
_AVERAGE_MEASURES = {
    "avg_return": "return_3yr_pct",
    "avg_risk": "std_dev_ann_pct",
    "avg_sharpe": "sharpe_ratio",
    "avg_alpha": "alpha",
    "avg_beta": "beta",
}
_COUNT_MEASURES = ("total_schemes", "total_transactions")
TRANSACTION_MEASURES = ("total_transactions", "total_investment", *TYPE_TOTALS)
MEASURES = ("total_aum", "total_schemes", *TRANSACTION_MEASURES, *_AVERAGE_MEASURES)


@dataclass(frozen=True)
class _Context:
    """The grouping columns and filters that apply to one table."""

    by: Sequence[str]
    where: Filters

    def limited_to(self, columns: Iterable[str]) -> "_Context":
        allowed = set(columns)
        where = {name: values for name, values in self.where.items() if name in allowed}
        return _Context([name for name in self.by if name in allowed], where)

    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.by, *self.where]))

    def selects(self) -> Column:
        condition = lit(True)
        for name, values in self.where.items():
            matches = col(name).isin([value for value in values if value is not None])
            condition &= (matches | col(name).isNull()) if None in values else matches
        return condition

    def aggregate(self, rows: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
        return (
            rows.filter(self.selects()).groupBy(*self.by).agg(*alias_columns(measures))
        )


def _compute_aum_measures(mart: Mart, context: _Context) -> DataFrame:
    reports = mart.aum().withColumnRenamed("fund_house", "reporting_house")
    dated_reports = with_date_parts(reports, "aum_date")
    return context.aggregate(dated_reports, {"total_aum": exact_sum("aum_crore")})


def _compute_fund_measures(mart: Mart, context: _Context) -> DataFrame:
    return context.aggregate(mart.funds(), {"total_schemes": count("*")})


def _compute_performance_measures(mart: Mart, context: _Context) -> DataFrame:
    performance = mart.performance(*context.limited_to(FUND_DIMENSIONS).columns())
    return context.aggregate(
        performance, {name: avg(metric) for name, metric in _AVERAGE_MEASURES.items()}
    )


def _compute_transaction_measures(mart: Mart, context: _Context) -> DataFrame:
    """Aggregate all transaction types in one pass, applying type filters only to overall totals."""
    ledger = mart.ledger_totals(*dict.fromkeys([_TYPE_COLUMN, *context.columns()]))
    type_filter = context.limited_to([_TYPE_COLUMN]).selects()
    measures = {
        "total_transactions": F.sum(when(type_filter, col("tx_count"))),
        "total_investment": exact_sum(when(type_filter, col("amount_inr"))),
        **type_total_aggs(),
    }
    other_filters = {
        name: values for name, values in context.where.items() if name != _TYPE_COLUMN
    }
    aggregated = _Context(context.by, other_filters).aggregate(ledger, measures)
    if _TYPE_COLUMN not in context.by:
        return aggregated
    all_types_window = Window.partitionBy(
        *(name for name in context.by if name != _TYPE_COLUMN)
    )
    type_totals = {name: F.sum(name).over(all_types_window) for name in TYPE_TOTALS}
    return aggregated.withColumns(type_totals).filter(type_filter)


@dataclass(frozen=True)
class _MeasureGroup:
    measures: Sequence[str]
    slices: Sequence[str]
    compute: Callable[[Mart, _Context], DataFrame]


_MEASURE_GROUPS = (
    _MeasureGroup(
        TRANSACTION_MEASURES,
        FUND_DIMENSIONS + DATE_DIMENSIONS + LEDGER_DIMENSIONS,
        _compute_transaction_measures,
    ),
    _MeasureGroup(("total_schemes",), FUND_DIMENSIONS, _compute_fund_measures),
    _MeasureGroup(
        tuple(_AVERAGE_MEASURES), FUND_DIMENSIONS, _compute_performance_measures
    ),
    _MeasureGroup(
        ("total_aum",), DATE_DIMENSIONS + AUM_DIMENSIONS, _compute_aum_measures
    ),
)


def compute_kpis(
    mart: Mart,
    measures: Sequence[str] = MEASURES,
    by: Sequence[str] = (),
    where: Filters | None = None,
) -> DataFrame:
    """Compute the requested measures, grouped by the `by` columns.

    `where` maps each column to its allowed values, with None matching null. Output groups come from
    the first table that has a requested measure and supports all `by` columns, starting with the
    ledger. With no matching rows, counts are 0 and other measures are null. `total_aum` sums every
    report in scope, so it represents actual AUM only when grouped by date.
    """
    context = _Context(list(by), where or {})
    dimensions = {name for group in _MEASURE_GROUPS for name in group.slices}
    if unknown := (set(measures) - set(MEASURES)) | (
        set(context.columns()) - dimensions
    ):
        raise ValueError(f"Unknown measures or columns: {', '.join(sorted(unknown))}")

    requested_groups = [
        group for group in _MEASURE_GROUPS if set(group.measures) & set(measures)
    ]
    base_group = next(
        (
            group
            for group in (*requested_groups, *_MEASURE_GROUPS)
            if set(by) <= set(group.slices)
        ),
        None,
    )
    if base_group is None:
        raise ValueError(f"No table can be sliced by all of {', '.join(by)}")

    result = base_group.compute(mart, context.limited_to(base_group.slices))
    for group in requested_groups:
        if group is not base_group:
            group_context = context.limited_to(group.slices)
            result = _join_measures(
                result, group.compute(mart, group_context), group_context.by
            )
    counts = {name: zeroifnull(name) for name in _COUNT_MEASURES if name in measures}
    return result.withColumns(counts).select(*by, *measures)


def _join_measures(
    result: DataFrame, aggregates: DataFrame, key: Sequence[str]
) -> DataFrame:
    if key:
        return join_group_aggregates(result, aggregates, key, "left")
    scalar_subquery = aggregates.select(struct(*aggregates.columns)).scalar()
    return result.withColumn("_part", scalar_subquery).select(
        *result.columns, "_part.*"
    )
