"""Return series of funds and market indices.

There are two kinds of fund return. A fund's own return is computed between its consecutive
observations. Its panel return is aligned to the trading calendar (every date on which any fund has
a price) and is 0 on dates where the fund has no observation, even after it has closed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from fundspark.operators.parts import repartition_by_key
from fundspark.operators.rows import union_all
from fundspark.operators.series import forward_fill


def fund_date_window() -> WindowSpec:
    """Return a window partitioned by fund and ordered by date."""
    return Window.partitionBy("amfi_code").orderBy("nav_date")


def relative_change(column: str, window: WindowSpec, periods: int = 1) -> Column:
    """Return the fractional change in `column` from `periods` rows earlier."""
    return col(column) / lag(column, periods).over(window) - 1


def with_daily_returns(observations: DataFrame) -> DataFrame:
    """Add `daily_return` relative to the fund's previous observation; null for its first."""
    return observations.withColumn(
        "daily_return", relative_change("nav", fund_date_window())
    )


def build_trading_calendar(observations: DataFrame) -> DataFrame:
    """Return each distinct `nav_date` with its zero-based `day_no` and count of `later_days`.

    There are under four million dates with a four-digit year, and a few thousand in practice, so
    the calendar, or any table with one row per day, is safe to broadcast or sort in a single task.
    """
    dates = observations.agg(sort_array(collect_set("nav_date")).alias("days"))
    indexed_dates = dates.withColumn("size", F.size("days")).select(
        "size", posexplode("days")
    )
    return indexed_dates.select(
        col("col").alias("nav_date"),
        col("pos").alias("day_no"),
        (col("size") - col("pos") - 1).alias("later_days"),
    )


def join_trading_calendar(observations: DataFrame) -> DataFrame:
    """Join the observations to the trading calendar, adding `day_no` and `later_days`."""
    return observations.join(
        broadcast(build_trading_calendar(observations)), "nav_date"
    )


def panel_returns(observations: DataFrame) -> DataFrame:
    """Compute each fund's return for every trading day after its first observation."""
    window = Window.partitionBy("amfi_code").orderBy("day_no")
    observed_returns = join_trading_calendar(observations).select(
        "amfi_code",
        "day_no",
        "later_days",
        relative_change("nav", window).alias("own_return"),
    )
    last_day = col("day_no") + col("later_days")
    filled = forward_fill(
        observed_returns, "amfi_code", "day_no", origin="observed_on", end=last_day
    )
    is_observed = col("day_no") == col("observed_on")
    daily_return = when(is_observed, col("own_return")).otherwise(0.0)
    return (
        filled.join(broadcast(build_trading_calendar(observations)), "day_no")
        .select("amfi_code", "nav_date", daily_return.alias("daily_return"))
        .filter(col("daily_return").isNotNull())
    )


def align_indices(closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Align each index's closes to the trading calendar and compute its daily returns.

    Closes on dates outside the calendar are dropped before forward filling.
    """
    trading_dates = calendar.agg(collect_list("nav_date")).scalar()
    index_dates = (
        closes.select("index_name").distinct().withColumn("days", trading_dates)
    )
    combined = union_all(
        index_dates.select(
            "index_name", explode("days").alias("nav_date"), lit(True).alias("open")
        ),
        closes.withColumnRenamed("index_date", "nav_date"),
    )
    aligned = (
        combined.groupBy("index_name", "nav_date")
        .agg(F.max("close_value").alias("close_value"), bool_or("open").alias("open"))
        .filter("open")
    )
    window = Window.partitionBy("index_name").orderBy("nav_date")
    return _with_index_return(aligned.drop("open"), window)


def align_index(closes: DataFrame, calendar: DataFrame, index_name: str) -> DataFrame:
    """Add one index's close and return to the calendar, with the same rules as `align_indices`."""
    index_closes = closes.filter(col("index_name") == index_name)
    index_closes = index_closes.select(
        col("index_date").alias("nav_date"), "close_value"
    )
    aligned = calendar.join(broadcast(index_closes), "nav_date", "left")
    return _with_index_return(aligned, Window.orderBy("nav_date"))


def _with_index_return(closes: DataFrame, window: WindowSpec) -> DataFrame:
    filled = closes.withColumn("close_value", last("close_value", True).over(window))
    return filled.withColumn("index_return", relative_change("close_value", window))


def compute_weighted_returns(observations: DataFrame, periods: Column) -> DataFrame:
    """Zero-pad each fund's returns up to `periods`, using a weight instead of extra rows.

    A fund's first observation has no return, so its row represents all the padding: a return of 0
    whose `weight` is the number of missing periods. `periods` is evaluated on that row.
    """
    daily_return = col("daily_return")
    missing_periods = periods - count(daily_return).over(
        Window.partitionBy("amfi_code")
    )
    return with_daily_returns(observations).select(
        "amfi_code",
        zeroifnull(daily_return).alias("daily_return"),
        when(daily_return.isNull(), missing_periods).otherwise(1).alias("weight"),
    )


def return_histogram(observations: DataFrame, bins: int = 100) -> DataFrame:
    """Count each fund's panel returns in equal-width bins between its min and max return."""
    returns = compute_weighted_returns(
        join_trading_calendar(observations), col("later_days")
    ).filter("weight > 0")
    fund_window = Window.partitionBy("amfi_code")
    value = col("daily_return")
    low = col("low")
    value_range = col("high") - col("low")
    bin_index = zeroifnull(floor(try_divide(value - low, value_range) * bins))
    binned = returns.withColumns(
        {"low": F.min(value).over(fund_window), "high": F.max(value).over(fund_window)}
    ).withColumn("bin", least(bin_index + 1, lit(bins)).cast("int"))
    return (
        binned.groupBy("amfi_code", "low", "high", "bin")
        .agg(F.sum("weight").alias("return_count"))
        .select(
            "amfi_code",
            "bin",
            F.round(low + (col("bin") - 1) * value_range / bins, 12).alias("bin_low"),
            F.round(low + col("bin") * value_range / bins, 12).alias("bin_high"),
            "return_count",
        )
    )


def detect_price_spikes(
    observations: DataFrame, half_window: int = 3, tolerance: float = 1.25
) -> DataFrame:
    """Find prices that differ from their centred rolling median by a factor above `tolerance`.

    The window covers the price itself and `half_window` observations on either side, and must
    contain at least three values.
    """
    nav = col("nav")
    neighbours = {
        f"neighbour_{i}": lag(nav, i - half_window).over(fund_date_window())
        for i in range(2 * half_window + 1)
    }

    def is_outlier(low: Column, high: Column) -> Column:
        return (nav / low > tolerance) | (nav / high < 1 / tolerance)

    # The window's min and max bound the median, so they rule out almost every price without a sort.
    candidates = (
        repartition_by_key(observations, "amfi_code")
        .withColumns(neighbours)
        .filter(is_outlier(least(*neighbours), greatest(*neighbours)))
    )
    size = F.size("around")
    middle_values = [
        get("around", floor(position / 2).cast("int")) for position in (size - 1, size)
    ]
    median = col("median_nav")
    return (
        candidates.withColumn("around", sort_array(array_compact(array(*neighbours))))
        .withColumn("median_nav", (middle_values[0] + middle_values[1]) / 2)
        .filter((size >= 3) & is_outlier(median, median))
        .select(
            "amfi_code", "nav_date", "nav", "median_nav", (nav / median).alias("ratio")
        )
    )
