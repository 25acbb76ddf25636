"""Matrix operations on one tile of sparse vectors, run on executors by `similarity`."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Below this ratio of squared deviations to sum of squares, catastrophic cancellation makes the
# one-pass variance unreliable.
_CANCELLATION_THRESHOLD = 1e-4


class Tile(NamedTuple):
    """Dense representation of a tile.

    Attributes:
        members: Member IDs in ascending order.
        values: One row vector per member, with NaN for missing values.
        wanted: Boolean mask of the member pairs to compute in this tile.
    """

    members: np.ndarray
    values: np.ndarray
    wanted: np.ndarray


def _unpack_tile(table: pa.Table) -> Tile:
    table = table.sort_by("member")
    vectors = table["entries"].combine_chunks()
    entries = vectors.flatten()
    slots, col_indices = np.unique(
        entries.field("slot").to_numpy(), return_inverse=True
    )
    values = np.full((len(table), len(slots)), np.nan)
    values[vectors.value_parent_indices().to_numpy(), col_indices] = entries.field(
        "value"
    ).to_numpy()

    # Off-diagonal tiles skip within-block pairs, which each block's diagonal tile computes.
    block = table["block"].to_numpy()
    partner_mask = table["partner"].to_numpy()[:, None] == block[None, :]
    return Tile(table["member"].to_numpy(), values, np.triu(partner_mask, k=1))


def _two_pass_correlation(x: np.ndarray, y: np.ndarray) -> float:
    both_present = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both_present], y[both_present]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan


def _correlate(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise shared-slot counts and Pearson's r over those slots (NaN if undefined)."""
    present = (~np.isnan(tile.values)).astype(float)
    centred = np.nan_to_num(
        tile.values - np.nanmedian(tile.values, axis=1, keepdims=True)
    )
    shared = present @ present.T
    with np.errstate(all="ignore"):
        sums = centred @ present.T
        sum_sq = centred**2 @ present.T
        sum_sq_dev = sum_sq - sums**2 / shared
        pearson = (centred @ centred.T - sums * sums.T / shared) / np.sqrt(
            sum_sq_dev * sum_sq_dev.T
        )
        is_defined = (shared > 1) & (sum_sq > 0) & (sum_sq.T > 0)
        is_unstable = sum_sq_dev < _CANCELLATION_THRESHOLD * sum_sq
        for a, b in np.argwhere(
            tile.wanted & is_defined & (is_unstable | is_unstable.T)
        ):
            pearson[a, b] = _two_pass_correlation(tile.values[a], tile.values[b])
    return shared.astype(np.int64), np.where(
        is_defined, np.clip(pearson, -1, 1), np.nan
    )


def _build_pair_table(tile: Tile, shared: np.ndarray, score: np.ndarray) -> pa.Table:
    a, b = np.nonzero(tile.wanted & (shared > 0))
    return pa.table(
        {
            "a": tile.members[a],
            "b": tile.members[b],
            "shared": shared[a, b],
            "score": pa.array(score[a, b], from_pandas=True),
        }
    )


def correlations(table: pa.Table) -> pa.Table:
    """Compute pairwise Pearson's r over shared slots; null if either vector is constant on them."""
    tile = _unpack_tile(table)
    return _build_pair_table(tile, *_correlate(tile))


def overlaps(table: pa.Table) -> pa.Table:
    """Sum the element-wise minima of each pair over its shared slots."""
    tile = _unpack_tile(table)
    shared = np.zeros(tile.wanted.shape, np.int64)
    overlap = np.zeros(tile.wanted.shape)
    for row, vector in enumerate(tile.values):
        present = ~np.isnan(vector)
        minima = np.minimum(tile.values[:, present], vector[present])
        shared[row], overlap[row] = (~np.isnan(minima)).sum(axis=1), np.nansum(
            minima, axis=1
        )
    return _build_pair_table(tile, shared, overlap)


def correlation_links(
    table: pa.Table, min_shared: int, min_correlation: float
) -> pa.Table:
    """Link each member to the smallest ID in its component of the tile's correlation graph."""
    tile = _unpack_tile(table)
    shared, pearson = _correlate(tile)
    adjacency = tile.wanted & (shared >= min_shared) & (pearson >= min_correlation)
    adjacency |= adjacency.T
    labels, prev_labels = tile.members, None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
    return pa.table({"a": labels, "b": tile.members}).filter(labels != tile.members)
