"""Streaming jobs for the investor ledger. Each uses a fund master snapshot taken at startup.

Rerunning a job with the same `out_dir` resumes from its checkpoint. A job processes the backlog
and returns its stored result, or keeps running if `every` sets a trigger interval.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from fundspark.analytics import cleaning, flows, investors
from fundspark.operators.joins import lookup_join
from fundspark.operators.rows import alias_columns, union_all
from fundspark.session import run_concurrently
from fundspark.sources.batch_tables import AppendTable
from fundspark.sources.folders import materialize
from fundspark.streaming.runner import StreamRunner
from fundspark.warehouse import star
from fundspark.warehouse.mart import RawMart

_LEDGER_DATASET = "investor_transactions"
_VALIDATED_COLUMNS = (
    "src_seq",
    "transaction_date",
    "amfi_code",
    "transaction_type",
    "amount_inr",
)


def sort_transactions(
    rows: DataFrame, fund_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split raw transactions into cleaned rows to load and raw rows to quarantine."""
    validated = cleaning.validate_transactions(
        rows.withColumn("raw", struct(*rows.columns))
    )
    joined = lookup_join(
        validated, fund_ids, ["amfi_code"], "left", spread_by="src_seq"
    )
    reason = coalesce("refusal", when(col("fund_id").isNull(), "unknown_fund"))
    return (
        joined.filter(reason.isNull()).select(
            "src_seq", "fund_id", *cleaning.TRANSACTION_COLUMNS
        ),
        joined.filter(reason.isNotNull()).select("raw.*", reason.alias("reason")),
    )


def stream_transactions_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean and load incoming transactions, quarantining invalid rows with a rejection reason."""
    runner = StreamRunner(spark, "transactions_load", data_dir, out_dir, every)
    fund_ids = materialize(star.fund_ids(star.dim_fund(runner.raw["fund_master"])))
    stream = runner.read(_LEDGER_DATASET)
    loaded_table, quarantine_table = (
        AppendTable(spark, f"{runner.folder}/{name}", df.schema)
        for name, df in zip(
            ("loaded", "quarantine"), sort_transactions(stream, fund_ids)
        )
    )

    def load_batch(rows: DataFrame, batch_id: int) -> None:
        accepted, rejected = sort_transactions(rows, fund_ids)
        writes = {
            "loaded": partial(loaded_table.write, accepted, batch_id),
            "quarantine": partial(quarantine_table.write, rejected, batch_id),
        }
        run_concurrently(spark, writes)

    runner.run(stream, load_batch)
    output_columns = [
        "fund_id",
        "transaction_date",
        "transaction_type",
        "amount_inr",
        "kyc_status",
    ]
    return union_all(
        loaded_table.read().select(
            "src_seq", lit("loaded").alias("outcome"), *output_columns
        ),
        quarantine_table.read().select("src_seq", col("reason").alias("outcome")),
    )


def stream_daily_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily transaction totals per fund category, including late-arriving rows."""
    runner = StreamRunner(spark, "daily_flows", data_dir, out_dir, every)
    ledger = RawMart(runner.raw).as_ledger(
        runner.read(_LEDGER_DATASET, _VALIDATED_COLUMNS), "category"
    )
    key = ["transaction_date", "category"]
    totals = ledger.groupBy(*key).agg(
        *flows.volume_aggs(), *alias_columns(flows.type_total_aggs())
    )
    return runner.keep_current(totals, key)


def stream_sip_continuity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each SIP investor's status: NEW, ACTIVE, or AT_RISK of lapsing."""
    runner = StreamRunner(spark, "sip_continuity", data_dir, out_dir, every)
    ledger = RawMart(runner.raw).as_ledger(
        runner.read(_LEDGER_DATASET, [*_VALIDATED_COLUMNS, "investor_id"])
    )
    return runner.keep_current(investors.compute_sip_cadence(ledger), ["investor_id"])
