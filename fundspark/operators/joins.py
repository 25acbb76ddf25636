"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_get,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fundspark.operators.parts import repartition_by_key, estimate_partition_count
from fundspark.operators.rows import alias_columns, is_broadcastable, union_all

# Split hot keys into salt buckets this many times smaller than a task to balance the load.
_SALTS_PER_TASK = 16
# The salts used by each key are tracked in a single bigint bitmask.
_SALTS_PER_KEY = 64


def _hash_salt(spread_by: Column | str, salts: int) -> Column:
    return pmod(xxhash64(spread_by), lit(salts)).cast("int")


def _explode_salts(salts: int) -> Column:
    return explode(sequence(lit(0), lit(salts - 1)))


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    salts: int = 32,
) -> DataFrame:
    """Join a fact table to a much smaller lookup table, such as a ledger to its funds.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise it is replicated
    `salts` times and the fact rows are salted by the hash of `spread_by`; adaptive query execution
    (AQE) splits any partitions that remain too large. Salting is deterministic across task retries.
    """
    if is_broadcastable(lookup_df):
        return fact_df.join(broadcast(lookup_df), list(join_keys), how)
    salted = fact_df.withColumn("_salt", _hash_salt(spread_by, salts))
    replicated = lookup_df.withColumn("_salt", _explode_salts(salts))
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, group_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each group's aggregates back to its rows using null-safe key equality.

    A window would put a whole group in one task. A plain join would reuse the aggregate's
    partitioning, which prevents AQE from splitting a hot key. Null-safe keys force Spark to
    reshuffle both sides, so AQE can handle the skew.
    """
    key_aliases = {name: f"_group_{name}" for name in group_keys}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _used_salts_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def _replicate_to_salts(df: DataFrame) -> DataFrame:
    all_salts = sequence(lit(0), lit(_SALTS_PER_KEY - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("_salts", salt) == 1)
    return df.withColumn("_salt", explode(used_salts)).drop("_salts")


def with_group_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    spread_by: Column | str,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's `aggregates` to its rows, keeping the groups that satisfy `having`.

    Equivalent to a window over the whole group, without sending the group to a single task: the
    values are pre-aggregated and then replicated only to the salts that the group's rows use.
    """
    salted = df.withColumn("_salt", _hash_salt(spread_by, _SALTS_PER_KEY))
    agg_df = salted.groupBy(*group_keys).agg(
        *alias_columns(aggregates), _used_salts_bitmask()
    )
    if having is not None:
        agg_df = agg_df.filter(having)
    return join_group_aggregates(
        salted, _replicate_to_salts(agg_df), [*group_keys, "_salt"]
    ).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str,
    may_broadcast: bool = True,
) -> DataFrame:
    """Like `lookup_join`, but for a lookup table too large to replicate to every salt.

    An extra pass over the keys of `df` finds the salts each key uses, so only lookup rows for
    frequent keys are replicated. `how` must be inner, left, left_semi or left_anti.
    """
    if may_broadcast and is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    salted = df.withColumn("_salt", _hash_salt(spread_by, _SALTS_PER_KEY))
    matched_lookup = (
        salted.groupBy(*join_keys)
        .agg(_used_salts_bitmask())
        .join(lookup_df, list(join_keys))
    )
    return salted.join(
        _replicate_to_salts(matched_lookup), [*join_keys, "_salt"], how
    ).drop("_salt")


def asof_join(
    events: DataFrame,
    series: DataFrame,
    join_key: str,
    event_day: str,
    series_day: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Join each event to the latest `series` row on or before the event date.

    `series` must have one row per key and day. Its columns are null for events that precede all
    of the key's series rows. Both inputs are unioned and shuffled once into a window partition per
    key. A hot key, one with over half a task's share of the events, is split across several
    partitions: its events are salted by the hash of `spread_by` and its series is replicated.
    """
    series_cols = [name for name in series.columns if name != join_key]
    aligned_series = series.dropna(subset=[join_key, series_day]).withColumn(
        event_day, col(series_day)
    )
    combined = union_all(events.withColumn("_event", lit(True)), aligned_series)

    num_partitions = estimate_partition_count(combined)
    key_counts = events.rollup(join_key).agg(
        count("*").alias("_events"), grouping(join_key).alias("_total")
    )
    # There are fewer than two hot keys per partition, so this keeps them all plus the grand total.
    top_keys = key_counts.orderBy(desc("_events")).limit(2 * num_partitions + 1)
    event_share = col("_events") / F.max("_events").over(Window.partitionBy())
    required_salts = ceil(event_share * num_partitions * _SALTS_PER_TASK).cast("int")
    is_hot_key = (col("_total") == 0) & (col("_pieces") > _SALTS_PER_TASK // 2)
    hot_keys = (
        top_keys.withColumn("_pieces", required_salts)
        .filter(is_hot_key)
        .select(join_key, "_pieces")
    )
    if is_broadcastable(hot_keys):
        hot_keys = broadcast(hot_keys)
    num_salts = coalesce("_pieces", lit(1))
    event_salt = array(pmod(xxhash64(spread_by), num_salts).cast("int"))
    salt = explode(
        when(col("_event"), event_salt).otherwise(sequence(lit(0), num_salts - 1))
    )
    salted = join_group_aggregates(combined, hot_keys, [join_key], "left").withColumn(
        "_salt", salt
    )
    partitioned = repartition_by_key(salted, join_key, "_salt", sized_like=combined)

    # Series rows sort before events on the same day.
    asof_window = (
        Window.partitionBy(join_key, "_salt")
        .orderBy(event_day, asc_nulls_first("_event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    event_cols = [name for name in events.columns if name not in (join_key, event_day)]
    return (
        partitioned.withColumns(
            {name: max_by(name, series_day).over(asof_window) for name in series_cols}
        )
        .filter("_event")
        .select(join_key, event_day, *event_cols, *series_cols)
    )
