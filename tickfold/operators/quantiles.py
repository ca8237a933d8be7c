"""Exact order statistics for many columns at once, without a global sort or shuffle of their values.

Uses radix selection: each target rank lies in a bracket of values. Each pass builds a histogram of the
bracketed values by their next radix digit, and the bin containing the rank becomes its new bracket. Only
histogram bins are shuffled and collected, and their number does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.operators.grouped import Group

# Target number of histogram bins per pass, and minimum number of bins per bracket.
CELLS_PER_PASS, _LEAST_RADIX = 2**17, 16
_MAGNITUDE_MASK = np.iinfo(np.int64).max


class RankedValues(NamedTuple):
    """The ``value`` at each requested rank of a column, with the counts of smaller and equal values."""

    value: np.ndarray
    n_less: np.ndarray
    n_equal: np.ndarray


def compute_order_statistics(
    df: DataFrame, ranks: Sequence[np.ndarray]
) -> list[RankedValues]:
    """Return the values at the zero-based ``ranks`` for each position of the ``values`` array column.

    Nulls and NaN are ignored, and every rank must be less than the number of remaining values.
    """
    # Per column and rank: the bracket's minimum and maximum key, and the value counts below and within it.
    brackets = [
        np.tile(
            [[-_MAGNITUDE_MASK], [_MAGNITUDE_MASK], [0], [_MAGNITUDE_MASK]],
            len(col_ranks),
        )
        for col_ranks in ranks
    ]
    while any((low < high).any() for low, high, *_ in brackets):
        bins = _histogram(
            df, [np.unique(state[:, state[0] < state[1]], axis=1) for state in brackets]
        )
        for col_idx, (state, col_ranks) in enumerate(zip(brackets, ranks)):
            col_bins = bins.where(bins["place"] == col_idx)
            active = state[0] < state[1]
            n_before = np.cumsum(col_bins["n"]) - col_bins["n"]
            n_skipped = (
                state[2, active]
                - n_before[np.searchsorted(col_bins["low"], state[0, active])]
            )
            bin_idx = (
                np.searchsorted(n_before, col_ranks[active] - n_skipped, "right") - 1
            )
            state[:, active] = (
                col_bins["low"][bin_idx],
                col_bins["high"][bin_idx],
                n_before[bin_idx] + n_skipped,
                col_bins["n"][bin_idx],
            )
    return [
        RankedValues(_flip_negative_bits(low).view(float), n_less, n_equal)
        for low, _, n_less, n_equal in brackets
    ]


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Convert the bit patterns of doubles to order-preserving integer keys. The mapping is its own inverse."""
    return bits ^ (bits >> 63 & _MAGNITUDE_MASK)


def _histogram(df: DataFrame, brackets: Sequence[np.ndarray]) -> Group:
    """Collect the brackets' non-empty bins in ascending order. Brackets with few values get one bin per distinct value."""
    radix = max(
        CELLS_PER_PASS // sum(state.shape[1] for state in brackets), _LEAST_RADIX
    )

    def count_by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for col_idx, (values, (low, high, _, size)) in enumerate(
                zip(Group(batch)["values"].T, brackets)
            ):
                keys = np.sort(
                    _flip_negative_bits(
                        (values[~np.isnan(values)] + 0.0).view(np.int64)
                    )
                )
                bracket = np.searchsorted(high, keys)
                in_bracket = np.searchsorted(low, keys, "right") > bracket
                keys = keys[in_bracket]
                bracket = bracket[in_bracket]
                bin_width = np.where(
                    size > radix, (high - low).view(np.uint64) // radix + 1, 1
                )[bracket]
                lower_edges = keys - (
                    (keys - low[bracket]).view(np.uint64) % bin_width
                ).view(np.int64)
                bin_ids, first, n = np.unique(
                    lower_edges, return_index=True, return_counts=True
                )
                bounds = {"low": keys[first], "high": keys[first + n - 1]}
                yield pa.record_batch(
                    {
                        "place": np.full(len(n), col_idx),
                        "cell": bin_ids,
                        "n": n,
                        **bounds,
                    }
                )

    partial_counts = df.select("values").mapInArrow(
        count_by_bin, "place bigint, cell bigint, n bigint, low bigint, high bigint"
    )
    aggregates = (
        F.sum("n").alias("n"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    return Group(
        partial_counts.groupBy("place", "cell")
        .agg(*aggregates)
        .toArrow()
        .sort_by("low")
    )
