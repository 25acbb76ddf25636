"""Business-level views of the warehouse, backed by raw inputs or the stored star schema.

Reports and measures are written once against the `Mart` interface. Raw inputs need no surrogate
keys, and the stored star schema needs no cleaning. Both backends return the same rows.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    grouping,
    lit,
    when,
    year,
)

from fundspark.analytics import cleaning
from fundspark.functions.exact import exact_sum
from fundspark.operators.joins import join_group_aggregates, lookup_join
from fundspark.operators.rows import is_broadcastable
from fundspark.sources.folders import materialize
from fundspark.sources.raw import RawData
from fundspark.warehouse import star


def with_date_parts(df: DataFrame, date_column: str) -> DataFrame:
    """Copy `date_column` to `date`, and add year, month, day and quarter columns if missing."""
    missing_parts = {
        name: extract(date_column)
        for name, extract in star.DATE_PARTS.items()
        if name not in df.columns
    }
    return df.withColumns({"date": col(date_column), **missing_parts})


class Mart(ABC):
    """Interface to known funds' facts and dates. `fund_columns` selects fund attributes to join.

    Transactions and performance rows have a unique `src_seq` that follows their order of arrival.
    """

    @abstractmethod
    def funds(self) -> DataFrame:
        """Return one row per fund, with a numeric `amfi_code` and the fund dimension attributes."""

    @abstractmethod
    def daily_nav(self, *fund_columns: str) -> DataFrame:
        """Return each fund's `nav` for every `nav_date` in its date range, with the `year`."""

    @abstractmethod
    def transactions(self, *fund_columns: str) -> DataFrame:
        """Return the cleaned ledger, with `transaction_date` and `year`."""

    def ledger_totals(self, *columns: str) -> DataFrame:
        """Return ledger rows to aggregate by `columns`: ledger columns, fund columns or date parts.

        Rows may be pre-aggregated: each represents `tx_count` transactions totalling `amount_inr`.
        """
        ledger = self.transactions(
            *(name for name in columns if name in star.FUND_COLUMNS)
        )
        with_dates = with_date_parts(ledger, "transaction_date")
        return with_dates.select(*columns, lit(1).alias("tx_count"), "amount_inr")

    @abstractmethod
    def performance(self, *fund_columns: str) -> DataFrame:
        """Return the rating vendor's measures and flags, which have no date dimension."""

    @abstractmethod
    def aum(self) -> DataFrame:
        """Return AUM reports per fund house (not per fund), with `aum_date` and `year`."""


class RawMart(Mart):
    """Mart that cleans raw inputs on the fly, reading only the datasets a query needs."""

    def __init__(self, raw: RawData):
        self.raw = raw

    def funds(self) -> DataFrame:
        return star.with_dimension_names(
            cleaning.deduplicate_fund_master(self.raw["fund_master"])
        )

    def daily_nav(self, *fund_columns: str) -> DataFrame:
        cleaned = cleaning.clean_nav_history(self.raw["nav_history"])
        matched = cleaned.join(self._keyed_funds(fund_columns), "amfi_code")
        return matched.withColumn("year", year("nav_date"))

    def transactions(self, *fund_columns: str) -> DataFrame:
        return self.as_ledger(self.raw["investor_transactions"], *fund_columns)

    def as_ledger(self, df: DataFrame, *fund_columns: str) -> DataFrame:
        """Apply the `transactions` transformations to any raw ledger rows, batch or streaming."""
        cleaned = cleaning.clean_transactions(df)
        funds = self._keyed_funds(fund_columns)
        if df.isStreaming:
            funds = materialize(funds)
        join_type = "inner" if len(funds.columns) > 1 else "left_semi"
        matched = lookup_join(
            cleaned, funds, ["amfi_code"], join_type, spread_by="src_seq"
        )
        return matched.withColumn("year", year("transaction_date"))

    def ledger_totals(self, *columns: str) -> DataFrame:
        funds = self._keyed_funds(
            [name for name in columns if name in star.FUND_COLUMNS]
        )
        if is_broadcastable(funds):
            return super().ledger_totals(*columns)
        # Pre-aggregate per fund before joining the fund master to avoid shuffling the full ledger.
        cleaned = cleaning.clean_transactions(self.raw["investor_transactions"])
        fund_totals = (
            with_date_parts(cleaned, "transaction_date")
            .groupBy(
                "amfi_code",
                *(name for name in columns if name not in star.FUND_COLUMNS)
            )
            .agg(
                count("*").alias("tx_count"),
                exact_sum("amount_inr").alias("amount_inr"),
            )
        )
        return join_group_aggregates(fund_totals, funds, ["amfi_code"]).select(
            *columns, "tx_count", "amount_inr"
        )

    def performance(self, *fund_columns: str) -> DataFrame:
        cleaned = cleaning.clean_performance(self.raw.as_stored("scheme_performance"))
        funds = self._keyed_funds(fund_columns)
        return join_group_aggregates(
            star.select_performance_measures(cleaned), funds, ["amfi_code"]
        )

    def aum(self) -> DataFrame:
        reports = star.filter_valid_aum(self.raw["aum_by_fund_house"])
        return reports.withColumn("year", year("aum_date"))

    def _keyed_funds(self, fund_columns: Sequence[str]) -> DataFrame:
        master = star.with_dimension_names(self.raw["fund_master"])
        projected = master.select(
            *dict.fromkeys(("src_seq", "amfi_code", *fund_columns))
        )
        return cleaning.deduplicate_fund_master(projected).drop("src_seq")


class StarMart(Mart):
    """Mart over the six stored tables. A `year` filter prunes partitions of the two large facts."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = tables

    def funds(self) -> DataFrame:
        return self.tables["dim_fund"].withColumn(
            "amfi_code", col("amfi_code").cast("bigint")
        )

    def daily_nav(self, *fund_columns: str) -> DataFrame:
        return self._dated(
            self._described("fact_nav", "nav_id", fund_columns), "nav_date"
        )

    def transactions(self, *fund_columns: str) -> DataFrame:
        facts = self._described("fact_transactions", "tx_id", fund_columns)
        return self._dated(facts, "transaction_date").withColumnRenamed(
            "tx_id", "src_seq"
        )

    def performance(self, *fund_columns: str) -> DataFrame:
        facts = self.tables["fact_performance"].withColumnRenamed("perf_id", "src_seq")
        return join_group_aggregates(
            facts, self.funds().select("fund_id", *fund_columns), ["fund_id"]
        )

    def aum(self) -> DataFrame:
        reports = self._dated(self.tables["fact_aum"], "aum_date")
        return reports.withColumn("year", year("aum_date"))

    def _described(
        self, table_name: str, id_column: str, fund_columns: Sequence[str]
    ) -> DataFrame:
        if not fund_columns:
            return self.tables[table_name]
        funds = self.funds().select("fund_id", *fund_columns)
        return lookup_join(
            self.tables[table_name], funds, ["fund_id"], spread_by=id_column
        )

    def _dated(self, facts: DataFrame, date_column: str) -> DataFrame:
        dates = self.tables["dim_date"].select(
            "date_id", col("date").alias(date_column)
        )
        return facts.join(broadcast(dates), "date_id")


class PreaggregatedMart(StarMart):
    """Star schema mart that lazily pre-aggregates the ledger by all `groupings` in one scan.

    Worthwhile when several groupings are queried. Other groupings scan the ledger as usual.
    """

    def __init__(
        self, tables: Mapping[str, DataFrame], groupings: Sequence[Sequence[str]]
    ):
        super().__init__(tables)
        self.groupings = {",".join(sorted(columns)): columns for columns in groupings}
        self._totalling = threading.Lock()

    def ledger_totals(self, *columns: str) -> DataFrame:
        grouping_key = ",".join(sorted(columns))
        if grouping_key not in self.groupings:
            return super().ledger_totals(*columns)
        with self._totalling:
            totals = self._totals.filter(col("grouped_by") == grouping_key)
        return totals.select(*columns, "tx_count", "amount_inr")

    @cached_property
    def _totals(self) -> DataFrame:
        columns = sorted(set().union(*self.groupings.values()))
        grouped_by = concat_ws(
            ",", *(when(grouping(name) == 0, name) for name in columns)
        )
        grouped = (
            super()
            .ledger_totals(*columns)
            .groupingSets([*self.groupings.values()], *columns)
        )
        aggregates = F.sum("tx_count").alias("tx_count"), exact_sum("amount_inr").alias(
            "amount_inr"
        )
        return materialize(grouped.agg(grouped_by.alias("grouped_by"), *aggregates))
