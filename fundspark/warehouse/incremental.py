"""Incremental merges that update stored tables without a full rebuild.

Every merge is idempotent: the table skips batch IDs it has already committed, and rows replayed
under another ID have no effect. Prices are partitioned by month, and a merge reads only the months
its input affects, regardless of their age.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from fundspark.analytics.cleaning import get_nav_observations, drop_null_fund_codes
from fundspark.operators.joins import salted_join
from fundspark.operators.ordering import assign_key_blocks, number_by_key
from fundspark.operators.parts import repartition_by_key
from fundspark.operators.rows import union_all, with_missing_columns
from fundspark.operators.series import expand_steps, with_last_step
from fundspark.sources.batch_tables import UpsertTable
from fundspark.sources.folders import (
    materialize,
    list_folder_numbers,
    read_text_file,
    temporary_work,
    write_text_file,
)
from fundspark.sources.intake import InputChangedError, read_with_arrival_order
from fundspark.sources.payloads import get_latest_quotes
from fundspark.sources.raw import RawData
from fundspark.sources.schemas import DATASETS, column_types
from fundspark.warehouse.star import FUND_ATTRIBUTES

_FUND_DAY_KEY = ["amfi_code", "nav_date"]
_WATERMARK_PREFIX = "merged_up_to_"
_MERGED_PRICES_SCHEMA = """amfi_code bigint, nav_date date, nav double, history_nav double,
    fetched_at timestamp, fetch_id bigint"""


def iter_pending_batches(
    raw: RawData,
    name: str,
    table: UpsertTable,
    num_batches: int = 1,
    any_order: bool = False,
) -> Iterator[DataFrame]:
    """Yield an input's unmerged rows in batches of consecutive sequence ranges.

    The input's first column, such as `src_seq`, is its arrival order, so range filters are pushed
    down to the scan. The watermark advances when the caller requests the next batch. New rows at or
    below the watermark raise `InputChangedError`, or trigger a full replay if `any_order` marks the
    merge as order-independent.
    """
    spark = raw.spark
    folder = f"{table.path}/progress/{name}"
    rows = read_with_arrival_order(raw, name, folder)
    seq_col = col(rows.columns[0])
    pending, processed_count = rows, 0
    if watermarks := list_folder_numbers(spark, folder, _WATERMARK_PREFIX):
        new_rows = rows.filter(seq_col > watermarks[-1])
        # The total count comes from Parquet metadata, without scanning rows.
        prior_count = rows.count() - new_rows.count()
        if prior_count <= int(
            read_text_file(spark, f"{folder}/{_WATERMARK_PREFIX}{watermarks[-1]}")
            or prior_count
        ):
            pending, processed_count = new_rows, prior_count
        elif not any_order:
            raise InputChangedError(
                f"{name} has new rows at or below {rows.columns[0]} {watermarks[-1]}"
            )

    min_seq, max_seq = pending.agg(F.min(seq_col), F.max(seq_col)).first()
    if min_seq is None:
        return
    bounds = {
        min_seq + (max_seq - min_seq + 1) * i // num_batches
        for i in range(num_batches + 1)
    }
    for start, next_start in pairwise(sorted(bounds)):
        batch = rows.filter(seq_col.between(start, next_start - 1))
        processed_count += batch.count()
        yield batch
        write_text_file(
            spark, f"{folder}/{_WATERMARK_PREFIX}{next_start - 1}", str(processed_count)
        )


def current_funds_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the SCD Type 1 fund dimension, which holds the latest fund master attributes."""
    types = DATASETS["fund_master"].types
    attributes = ", ".join(f"{name} {types[name]}" for name in FUND_ATTRIBUTES)
    schema = f"""fund_id bigint, amfi_code bigint, {attributes},
        last_src_seq bigint, change_count bigint"""
    return UpsertTable(spark, f"{folder}/dim_fund_current", schema, ["amfi_code"])


def _merge_runs(runs: DataFrame, *key: str) -> DataFrame:
    """Merge consecutive runs of rows per key, counting attribute changes at run boundaries."""
    previous = lag("closing").over(Window.partitionBy(*key).orderBy("first_src_seq"))
    changed = zeroifnull((previous != col("opening")).cast("bigint"))
    return (
        runs.withColumn("change_count", col("change_count") + changed)
        .groupBy(*key)
        .agg(
            F.max("fund_id").alias("fund_id"),
            F.min("first_src_seq").alias("first_src_seq"),
            F.max("last_src_seq").alias("last_src_seq"),
            min_by("opening", "first_src_seq").alias("opening"),
            max_by("closing", "last_src_seq").alias("closing"),
            F.sum("change_count").alias("change_count"),
        )
    )


@temporary_work()
def merge_fund_updates(table: UpsertTable, master_rows: DataFrame, batch: int) -> None:
    """Upsert master rows in order. Existing funds keep their surrogate key; new ones get the next."""
    updates = drop_null_fund_codes(master_rows)
    existing = table.read().join(
        updates.select("amfi_code").distinct(), "amfi_code", "left_semi"
    )
    watermarks = existing.select("amfi_code", col("last_src_seq").alias("seen_up_to"))
    pending = (
        salted_join(updates, watermarks, ["amfi_code"], "left", spread_by="src_seq")
        .filter(col("seen_up_to").isNull() | (col("src_seq") > col("seen_up_to")))
        .withColumns({"last_src_seq": col("src_seq"), "change_count": lit(0)})
    )
    attributes = struct(*FUND_ATTRIBUTES)
    single_row_runs = union_all(existing, pending).withColumns(
        {
            "first_src_seq": col("last_src_seq"),
            "opening": attributes,
            "closing": attributes,
        }
    )
    # Merge runs hierarchically, from fine to coarse blocks, to spread a skewed key across tasks.
    runs, block_columns = assign_key_blocks(single_row_runs, "last_src_seq")
    for depth in reversed(range(len(block_columns) + 1)):
        runs = _merge_runs(runs, "amfi_code", *block_columns[:depth])
    merged = materialize(runs.select("*", "closing.*").drop("opening", "closing"))

    is_new = col("fund_id").isNull()
    max_fund_id = zeroifnull(table.versions().agg(F.max("fund_id")).scalar())
    inserts = number_by_key(merged.filter(is_new), "fund_id", "first_src_seq")
    inserts = inserts.withColumn("fund_id", col("fund_id") + max_fund_id)
    table.write(union_all(merged.filter(~is_new), inserts), batch)


def daily_nav_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the forward-filled NAV table. Each row has its observation date and fill end date."""
    schema = "amfi_code bigint, nav_date date, nav double, observed_date date, carried_until date"
    return UpsertTable(
        spark, f"{folder}/daily_nav", schema, _FUND_DAY_KEY, by_month="nav_date"
    )


def _fund_bounds_table(nav_table: UpsertTable) -> UpsertTable:
    """Return the table of each fund's first and last observation, to merge out-of-range prices."""
    schema = "amfi_code bigint, first_day date, last_day date, last_nav double"
    return UpsertTable(
        nav_table.spark, f"{nav_table.path}/fund_ends", schema, ["amfi_code"]
    )


@temporary_work()
def merge_nav_rows(table: UpsertTable, nav_rows: DataFrame, batch: int) -> None:
    """Merge raw NAV rows, rewriting only the date ranges adjacent to new observations."""
    bounds_table = _fund_bounds_table(table)
    incoming = materialize(get_nav_observations(nav_rows).drop("src_seq"))
    existing = materialize(_find_stored_neighbours(table, bounds_table, incoming))
    combined = union_all(incoming, existing.withColumn("stored", lit(True)))
    # Rows per fund are now bounded by the date range, so the groupBy and window can share a shuffle.
    observations = (
        repartition_by_key(combined, "amfi_code")
        .groupBy(*_FUND_DAY_KEY)
        .agg(
            coalesce(F.max("stored_nav"), F.max("nav")).alias("nav"),
            F.max("stored").isNull().alias("is_new"),
        )
    )

    window = Window.partitionBy("amfi_code").orderBy("nav_date")
    spans = with_last_step(observations, "amfi_code", "nav_date").withColumns(
        {
            "changed": col("is_new") | lead("is_new").over(window),
            "carried_until": col("last_step"),
        }
    )
    table.write(
        expand_steps(spans.filter("changed"), "nav_date", "observed_date"), batch
    )
    # If the job fails here, the same rows are replayed with their dates already stored.
    source_priority = when(col("stored_nav").isNotNull(), 2).when(
        col("nav").isNotNull(), 1
    )
    precedence = unix_date("nav_date") * 3 + zeroifnull(source_priority)
    fund_bounds = combined.groupBy("amfi_code").agg(
        F.min("nav_date").alias("first_day"),
        F.max("nav_date").alias("last_day"),
        max_by(coalesce("stored_nav", "nav"), precedence).alias("last_nav"),
    )
    bounds_table.write(fund_bounds, batch)


def _find_stored_neighbours(
    table: UpsertTable, bounds_table: UpsertTable, incoming: DataFrame
) -> DataFrame:
    """Return the stored observation on or before each incoming row, and the date of the next one."""
    matched = table.read_keys(incoming)
    forward_filled = matched.filter("nav_date > observed_date")
    fund_bounds = bounds_table.read().join(
        incoming.select("amfi_code").distinct(), "amfi_code", "left_semi"
    )
    return union_all(
        matched.selectExpr(
            "amfi_code", "observed_date AS nav_date", "nav AS stored_nav"
        ),
        forward_filled.selectExpr("amfi_code", "carried_until + 1 AS nav_date"),
        fund_bounds.selectExpr(
            "amfi_code", "last_day AS nav_date", "last_nav AS stored_nav"
        ),
        fund_bounds.selectExpr("amfi_code", "first_day AS nav_date"),
    )


def merged_prices_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Return the daily fund price table: the original `history_nav` and `nav` after downloads."""
    path = f"{folder}/merged_prices"
    return UpsertTable(
        spark, path, _MERGED_PRICES_SCHEMA, _FUND_DAY_KEY, by_month="nav_date"
    )


def merge_history(table: UpsertTable, observations: DataFrame) -> None:
    """Merge historical NAVs, preserving each day's first observation and any downloaded price."""
    _merge_prices(
        table, observations.selectExpr(*_FUND_DAY_KEY, "nav", "nav AS history_nav")
    )


def merge_responses(table: UpsertTable, responses: DataFrame) -> None:
    """Upsert downloaded prices, keeping the latest fetch per fund and day in any merge order."""
    _merge_prices(table, get_latest_quotes(responses, *_FUND_DAY_KEY))


@temporary_work()
def _merge_prices(table: UpsertTable, offers: DataFrame) -> None:
    offers = with_missing_columns(offers, column_types(_MERGED_PRICES_SCHEMA))
    if table.last_batch() is not None:
        offers = _get_price_upserts(table, materialize(offers))
    table.write(offers, table.next_batch())


def _get_price_upserts(table: UpsertTable, offers: DataFrame) -> DataFrame:
    """Return rows where an incoming price takes precedence or supplies the first `history_nav`."""
    existing = table.versions(table.months_of(offers)).join(
        offers, _FUND_DAY_KEY, "left_semi"
    )
    stored_history = F.max(when(col("stored"), col("history_nav")))
    # Ties on the same fetch go to the stored row, so replaying a response is a no-op.
    latest_record = F.max(struct("fetched_at", "fetch_id", "stored", "nav"))
    merged = (
        union_all(offers, existing.withColumn("stored", lit(True)))
        .groupBy(*_FUND_DAY_KEY)
        .agg(
            latest_record.alias("winner"),
            coalesce(stored_history, F.max("history_nav")).alias("history_nav"),
            stored_history.alias("stored_history"),
        )
        .select("*", "winner.*")
    )
    return merged.filter(
        "stored IS NULL OR history_nav IS DISTINCT FROM stored_history"
    )


def read_merged_prices(table: UpsertTable) -> DataFrame:
    """Read prices with an `action` relative to the history: inserted, updated or unchanged."""
    history_nav = col("history_nav")
    action = (
        when(history_nav.isNull(), "inserted")
        .when(history_nav != col("nav"), "updated")
        .otherwise("unchanged")
    )
    return table.read().select(
        *_FUND_DAY_KEY, "nav", action.alias("action"), "fetch_id"
    )
