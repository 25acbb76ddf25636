"""Streaming jobs for prices.

Rerunning a job with the same `out_dir` resumes from its checkpoint. A job processes the backlog
and returns its stored result, or keeps running if `every` sets a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from fundspark.analytics.cleaning import filter_valid_nav
from fundspark.operators.rows import alias_columns, first_per_key, union_all
from fundspark.sources.batch_tables import UpsertTable
from fundspark.sources.folders import materialize
from fundspark.sources.payloads import get_latest_quotes
from fundspark.streaming.runner import StreamRunner

_FUND_DAY_KEY = ["amfi_code", "nav_date"]


def stream_latest_nav(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest NAV per scheme. Failed or stale responses never overwrite it."""
    runner = StreamRunner(spark, "price_board", data_dir, out_dir, every)
    latest_quotes = get_latest_quotes(runner.read("nav_payloads"), "amfi_code")
    stored_quotes = runner.keep_current(latest_quotes, ["amfi_code"])
    return stored_quotes.select("amfi_code", "nav_date", "nav", "fetch_id")


def _as_summaries(observations: DataFrame, obs_count: str = "1") -> DataFrame:
    """Convert observations to one-day summaries, flagged `newer` to break ties with stored ones."""
    return observations.selectExpr(
        "amfi_code",
        f"{obs_count} AS obs_count",
        "true AS newer",
        "nav_date AS latest_date",
        "nav AS latest_nav",
        "nav_date AS peak_date",
        "nav AS peak_nav",
    )


def _merge_summaries(summaries: DataFrame, alert_below: float) -> DataFrame:
    """Aggregate partial summaries into one row per fund, with its drawdown and alert flag."""
    latest = max_by("latest_nav", struct("latest_date", "newer"))
    peak = F.max("peak_nav")
    drawdown = latest / peak - 1
    return summaries.groupBy("amfi_code").agg(
        F.sum("obs_count").alias("obs_count"),
        F.max("latest_date").alias("latest_date"),
        latest.alias("latest_nav"),
        min_by("peak_date", struct(-col("peak_nav"), "peak_date")).alias("peak_date"),
        peak.alias("peak_nav"),
        drawdown.alias("drawdown"),
        (drawdown < alert_below).alias("alert"),
    )


def _find_changed_days(prices: UpsertTable, rows: DataFrame) -> DataFrame:
    """Return the prices in `rows` to upsert, flagged `restated` if they replace a stored price."""
    incoming = materialize(first_per_key(rows, _FUND_DAY_KEY))
    existing = prices.versions(prices.months_of(incoming)).join(
        incoming, _FUND_DAY_KEY, "left_semi"
    )
    candidates = union_all(incoming, existing.withColumn("stored", lit(True)))
    earliest_aggs = {
        name: min_by(name, "src_seq") for name in ("src_seq", "nav", "stored")
    }
    restated = F.max("stored").isNotNull().alias("restated")
    deduplicated = candidates.groupBy(*_FUND_DAY_KEY).agg(
        *alias_columns(earliest_aggs), restated
    )
    return deduplicated.filter(col("stored").isNull()).drop("stored")


def _get_summaries_to_merge(
    monitor: UpsertTable, prices: UpsertTable, changes: DataFrame
) -> DataFrame:
    """Union stored summaries with changes, using a fund's full history if its peak is restated."""
    existing = monitor.read().join(changes, "amfi_code", "left_semi")
    summaries = union_all(
        existing, _as_summaries(changes, obs_count="int(NOT restated)")
    )
    peaks = monitor.read().selectExpr("amfi_code", "peak_date AS nav_date")
    restated_peaks = changes.filter("restated").join(peaks, _FUND_DAY_KEY, "left_semi")
    if restated_peaks.isEmpty():
        return summaries
    histories = union_all(prices.versions(), changes).join(
        restated_peaks, "amfi_code", "left_semi"
    )
    recomputed = _as_summaries(first_per_key(histories, _FUND_DAY_KEY))
    return union_all(
        summaries.join(restated_peaks, "amfi_code", "left_anti"), recomputed
    )


def stream_drawdown_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    alert_below: float = -0.1,
) -> DataFrame:
    """Maintain each fund's drawdown from its all-time peak, flagging values below `alert_below`.

    A late-arriving row can restate the peak price, so a running maximum is not enough. The
    deduplicated prices are also stored in a table, where each batch looks up the months it affects.
    """
    runner = StreamRunner(spark, "drawdown_monitor", data_dir, out_dir, every)
    stream = filter_valid_nav(runner.read("nav_history"))
    prices = UpsertTable(
        spark,
        f"{runner.folder}/prices",
        stream.schema,
        _FUND_DAY_KEY,
        by_month="nav_date",
    )
    schema = _merge_summaries(_as_summaries(stream), alert_below).schema
    monitor = UpsertTable(spark, f"{runner.folder}/table", schema, ["amfi_code"])

    def upsert_batch(rows: DataFrame, batch_id: int) -> None:
        changes = materialize(_find_changed_days(prices, rows))
        summaries = _get_summaries_to_merge(monitor, prices, changes)
        monitor.write(_merge_summaries(summaries, alert_below), batch_id)
        # Write prices last so a batch replayed after a restart is compared with the same prices.
        prices.write(changes, batch_id)

    runner.run(stream, upsert_batch)
    return monitor.read()
