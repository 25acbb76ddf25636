"""The full load: clean the raw inputs, build the star schema, verify it and publish it.

Each load builds a new release under `<folder>/warehouse`: six tables, the cleaned datasets and the
reports. One marker file publishes them together once the keys hold. Readers open the latest
published release, so they never see parts of two loads, whenever one fails or stops. Earlier
releases may be expired.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from fundspark.analytics import cleaning
from fundspark.functions.exact import exact_sum
from fundspark.operators.parts import needs_repartition
from fundspark.operators.rows import union_all
from fundspark.session import run_concurrently
from fundspark.sources.folders import (
    exists,
    materialize,
    list_folder_numbers,
    write_marker,
    write_text_file,
)
from fundspark.sources.raw import RawData
from fundspark.sources.sinks import save_csv, save_table, set_aside, unsorted_writes
from fundspark.warehouse import star
from fundspark.warehouse.integrity import KeyViolation, check_keys
from fundspark.warehouse.mart import Mart, RawMart, StarMart, PreaggregatedMart
from fundspark.warehouse.reports import LEDGER_GROUPINGS, STANDARD_REPORTS

log = logging.getLogger(__name__)

_RELEASE_PREFIX = "release_"
_PUBLISHED_MARKER = "_PUBLISHED"
_CLEANED_COMPRESSION_SETTING = "spark.fundspark.cleaned.compression"

# The column of each fact whose sum is recorded, to compare a load with its source or another load.
CONTROL_COLUMNS = {
    "fact_nav": "nav",
    "fact_transactions": "amount_inr",
    "fact_performance": "aum_crore",
    "fact_aum": "aum_crore",
}
# The tables that refuse rows of their dataset, with the function that picks those rows.
_REJECTED_ROWS = {
    "dim_fund": ("fund_master", star.conflicting_master_rows),
    "fact_aum": ("aum_by_fund_house", star.refused_aum),
}


class StarLoader:
    """Writes tables of the star schema into `folder`. Each is written once, when first needed.

    The cleaned inputs of the large facts among `wanted` are stored, since much derives from each.
    So a raw input is scanned and parsed once.
    """

    def __init__(
        self, raw: RawData, folder: str, wanted: Collection[str] = tuple(star.SCHEMAS)
    ):
        self.raw = raw
        self.folder = folder
        self.wanted = wanted
        self._written: dict[str, DataFrame] = {}

    @cached_property
    def daily_nav(self) -> DataFrame:
        """The gap-free daily prices, orphans included."""
        rows = cleaning.clean_nav_history(self.raw["nav_history"])
        return materialize(rows, star.CODEC) if "fact_nav" in self.wanted else rows

    @cached_property
    def transactions(self) -> DataFrame:
        """The cleaned ledger, orphans included."""
        rows = cleaning.clean_transactions(self.raw["investor_transactions"])
        return (
            materialize(rows, star.CODEC)
            if "fact_transactions" in self.wanted
            else rows
        )

    @cached_property
    def performance(self) -> DataFrame:
        """The cleaned performance rows, orphans included."""
        return cleaning.clean_performance(self.raw.as_stored("scheme_performance"))

    @cached_property
    def _lives(self) -> DataFrame:
        """Each fund's first and last day, which give the calendar and number the prices."""
        rows = cleaning.get_fund_date_ranges(self._dated_prices())
        return materialize(rows, star.CODEC) if "fact_nav" in self.wanted else rows

    @cached_property
    def _coverage(self) -> DataFrame:
        cleaning_steps = {
            "prices": lambda: self._lives,
            "ledger": lambda: self.transactions,
        }
        cleaned = run_concurrently(self.raw.spark, cleaning_steps).values()
        return materialize(
            star.compute_date_coverage(*cleaned, self.raw["aum_by_fund_house"])
        )

    def table(self, name: str) -> DataFrame:
        """The stored table. A fact first writes the dimensions that it refers to."""
        if name not in self._written:
            with unsorted_writes(self.raw.spark):
                self._written[name] = self._write(name)
        return self._written[name]

    def all_tables(self) -> dict[str, DataFrame]:
        """All six stored tables: the dimensions side by side, then the facts side by side."""
        with unsorted_writes(self.raw.spark):
            return self._dimensions() | self._together(*CONTROL_COLUMNS)

    def summary(self, *names: str) -> DataFrame:
        """Per table, its source rows, stored rows and control total. Dropped orphans show here."""
        parts = []
        for name in names:
            control = (
                exact_sum(CONTROL_COLUMNS[name])
                if name in CONTROL_COLUMNS
                else lit(None)
            )
            loaded = self.table(name).agg(
                count("*").alias("loaded_rows"),
                control.cast("double").alias("control_total"),
            )
            both = union_all(self._count_source(name).toDF("source_rows"), loaded)
            parts.append(both.withColumn("table_name", lit(name)))
        figures = (
            F.max(it).alias(it)
            for it in ("source_rows", "loaded_rows", "control_total")
        )
        return union_all(*parts).groupBy("table_name").agg(*figures)

    def _dated_prices(self) -> DataFrame:
        if "fact_nav" in self.wanted:
            return self.daily_nav
        return cleaning.get_nav_observations(self.raw["nav_history"])

    def _together(self, *names: str) -> dict[str, DataFrame]:
        return run_concurrently(
            self.raw.spark, {name: partial(self.table, name) for name in names}
        )

    def _dimensions(self) -> dict[str, DataFrame]:
        return self._together("dim_fund", "dim_date")

    def _write(self, name: str) -> DataFrame:
        layout = {
            "partition_by": star.PARTITION_COLUMNS.get(name),
            "compression": star.CODEC,
        }
        writes = {
            name: lambda: save_table(self._build(name), self.folder, name, **layout)
        }
        if name in _REJECTED_ROWS:
            dataset, refused = _REJECTED_ROWS[name]
            writes[dataset] = partial(
                set_aside, refused(self.raw[dataset]), self.folder, dataset
            )
        return run_concurrently(self.raw.spark, writes)[name]

    def _build(self, name: str) -> DataFrame:
        match name:
            case "dim_fund":
                return star.dim_fund(self.raw["fund_master"])
            case "dim_date":
                return star.dim_date(self._coverage)
            case "fact_nav":
                return star.fact_nav(
                    self.daily_nav, self._lives, *self._dimensions().values()
                )
            case "fact_transactions":
                return star.fact_transactions(
                    self.transactions, *self._dimensions().values()
                )
            case "fact_performance":
                return star.fact_performance(self.performance, self.table("dim_fund"))
            case "fact_aum":
                return star.fact_aum(
                    self.raw["aum_by_fund_house"], self.table("dim_date")
                )
        raise ValueError(f"The star schema has no table {name}")

    def _count_source(self, name: str) -> DataFrame:
        if name in star.DATED_FACTS:
            return self._coverage.agg(zeroifnull(F.sum(name)))
        sources = {
            "dim_fund": lambda: self.raw["fund_master"],
            "dim_date": lambda: self.table("dim_date"),
            "fact_performance": lambda: self.performance,
        }
        return sources[name]().agg(count("*"))


def refresh_warehouse(raw: RawData, folder: str) -> DataFrame:
    """Run the full load, and return the source rows, loaded rows and control total per table.

    Raises KeyViolation, and publishes no table, cleaned dataset or report, if the new tables break
    a key or leave one null. Beside its tables a release holds `cleaned` and `reports` as CSV, its
    `key_checks` and a list of `failed_reports`.
    """
    spark, home = raw.spark, f"{folder}/warehouse"
    number = max(list_folder_numbers(spark, home, _RELEASE_PREFIX), default=0) + 1
    release = f"{home}/{_RELEASE_PREFIX}{number}"
    loader = StarLoader(raw, release)
    tables = loader.all_tables()
    cleaned = {
        "nav_history": loader.daily_nav,
        "investor_transactions": loader.transactions,
        "scheme_performance": loader.performance,
    }
    # Nobody reads an unpublished release, so its exports needn't wait for the key check.
    steps = {
        "summary": partial(_verify, loader, tables),
        "failed_reports": partial(
            save_reports, PreaggregatedMart(tables, LEDGER_GROUPINGS), release
        ),
        **{
            name: partial(save_cleaned, rows, release, name)
            for name, rows in cleaned.items()
        },
    }
    done = run_concurrently(spark, steps)
    failed = "".join(f"{name}\n" for name in done["failed_reports"])
    write_text_file(spark, f"{release}/failed_reports.txt", failed)
    write_marker(spark, f"{release}/{_PUBLISHED_MARKER}")
    _register_temp_views(tables)
    return done["summary"]


def _verify(loader: StarLoader, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Store the key checks and the load summary in the release, and return the summary."""
    checks = {
        "keys": lambda: save_table(check_keys(tables), loader.folder, "key_checks"),
        "summary": lambda: save_table(
            loader.summary(*tables), loader.folder, "load_summary"
        ),
    }
    keys, summary = run_concurrently(loader.raw.spark, checks).values()
    if broken := keys.filter("violations > 0 OR null_keys > 0").collect():
        raise KeyViolation([row.asDict() for row in broken])
    return summary


def save_cleaned(rows: DataFrame, folder: str, dataset: str) -> DataFrame:
    """Replace the CSV copy of a cleaned dataset under `<folder>/cleaned`.

    Plain text takes some ten times the space of its table, so the files of a large dataset are
    gzipped. The setting `spark.fundspark.cleaned.compression` fixes `gzip` or `none` for any size.
    """
    by_size = "gzip" if needs_repartition(rows) else "none"
    compression = rows.sparkSession.conf.get(_CLEANED_COMPRESSION_SETTING, by_size)
    return save_csv(rows, f"{folder}/cleaned", dataset, compression)


def save_reports(
    mart: Mart,
    folder: str,
    reports: Sequence[Callable[[Mart], DataFrame]] = STANDARD_REPORTS,
) -> list[str]:
    """Write each report as CSV under `<folder>/reports`; returns the names of those that failed."""

    def attempt(report: Callable[[Mart], DataFrame]) -> bool:
        try:
            save_csv(report(mart), f"{folder}/reports", report.__name__)
        except Exception:
            log.exception("Report %s failed; the others go on", report.__name__)
            return False
        return True

    attempts = {report.__name__: partial(attempt, report) for report in reports}
    succeeded = run_concurrently(mart.funds().sparkSession, attempts)
    return [name for name in succeeded if not succeeded[name]]


def find_latest_release(spark: SparkSession, folder: str) -> str | None:
    """The path of the latest published release under `folder`, if there is one."""
    home = f"{folder}/warehouse"
    for number in reversed(list_folder_numbers(spark, home, _RELEASE_PREFIX)):
        release = f"{home}/{_RELEASE_PREFIX}{number}"
        if exists(spark, f"{release}/{_PUBLISHED_MARKER}"):
            return release
    return None


def open_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six published tables, which also become views of their names for `spark.sql`."""
    release = find_latest_release(spark, folder)
    if release is None:
        raise FileNotFoundError(f"{folder} holds no published warehouse")
    tables = _read_release(spark, release)
    _register_temp_views(tables)
    return tables


def open_mart(spark: SparkSession, folder: str) -> Mart:
    """The warehouse published in `folder` if there is one, or else the raw inputs in it."""
    release = find_latest_release(spark, folder)
    return (
        StarMart(_read_release(spark, release))
        if release
        else RawMart(RawData(spark, folder))
    )


def _read_release(spark: SparkSession, release: str) -> dict[str, DataFrame]:
    return {
        name: spark.read.schema(schema).parquet(f"{release}/{name}")
        for name, schema in star.SCHEMAS.items()
    }


def _register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    for name, rows in tables.items():
        rows.createOrReplaceTempView(name)
