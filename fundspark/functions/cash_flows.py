"""Internal rate of return of dated cash flows (XIRR).

Root finding needs a loop, which Spark's built-in functions would interpret element by element, so
this uses an Arrow UDF that runs vectorised bisection over each batch.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle the solver by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
_NPV_TOLERANCE = 0.01
_DAYS_PER_YEAR = 365
_BISECTION_ITERATIONS = 36


def _solve_irr(flows: pa.Array) -> pa.Array:
    if len(flows) == 0:
        return pa.array([], pa.float64())
    lengths = flows.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    row_index = np.repeat(np.arange(len(flows)), lengths)
    day, amount = (flows.flatten().field(name).to_numpy() for name in ("day", "amount"))
    years = (day - np.minimum.reduceat(day, offsets)[row_index]) / _DAYS_PER_YEAR

    def compute_npv(rate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (m, e) where NPV = m * exp(e), as centuries of discounting overflow a double."""
        exponent = np.where(amount == 0, -np.inf, -years * np.log1p(rate)[row_index])
        max_exponent = np.maximum.reduceat(exponent, offsets)
        return (
            np.add.reduceat(
                amount * np.exp(exponent - max_exponent[row_index]), offsets
            ),
            max_exponent,
        )

    def compute_npv_sign(rate: np.ndarray) -> np.ndarray:
        scaled, exponent = compute_npv(rate)
        return np.where(
            np.abs(scaled) * np.exp(exponent) > _NPV_TOLERANCE, np.sign(scaled), 0
        )

    with np.errstate(all="ignore"):
        low, high = np.full(len(flows), LOWEST_RATE), np.full(len(flows), HIGHEST_RATE)
        low_sign = compute_npv_sign(low)
        is_bracketed = low_sign * compute_npv_sign(high) < 0
        for _ in range(_BISECTION_ITERATIONS):
            mid = (low + high) / 2
            root_is_above = np.sign(compute_npv(mid)[0]) == low_sign
            low, high = np.where(root_is_above, mid, low), np.where(
                root_is_above, high, mid
            )
    return pa.array((low + high) / 2, mask=~is_bracketed)


def xirr(flows: Column) -> Column:
    """Return the annual rate at which a non-empty `array<struct<day, amount>>` has zero NPV.

    Returns null unless the NPVs at `LOWEST_RATE` and `HIGHEST_RATE` have opposite signs and both
    exceed `_NPV_TOLERANCE` in magnitude.
    """
    return arrow_udf(_solve_irr, "double")(flows)
