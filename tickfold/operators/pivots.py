"""Exact market-wide search for highly correlated pairs, with block pruning before the shuffle.

Series are bucketed into cells by their nearest pivot vector, their cosine similarity to it, and their
number of missing dates. The cells are concatenated and split into blocks. Compact per-cell statistics
bound the correlation between any series and the cell's members, using the triangle inequality for angles
and allowing for missing dates on either side. A series is replicated only to later blocks that cannot be
pruned. The choice of pivots affects how much is pruned, never which pairs are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.kernels.covariance import normalize_columns
from tickfold.operators.grouped import (
    Columns,
    Group,
    apply_per_group,
    matrix_to_arrow,
    with_computed_columns,
)
from tickfold.operators.pairs import compute_strong_correlations
from tickfold.operators.sampling import collect_sample
from tickfold.runtime import (
    PortableBroadcast,
    core_count,
    materialize_step,
    spread,
    task_count,
    get_task_limit,
)

# Cosine similarity thresholds. The first defines a pivot's cluster in the sample; together they delimit its cells.
_RING_THRESHOLDS = (0.7, 0.85, 0.93)
# Series missing more than these fractions of the dates get separate cells, because they loosen a cell's bound.
_MISSING_FRACTIONS = (0.1, 0.25)
_CHUNK_SIZE = 512


class CellBounds(NamedTuple):
    """Bounds on the members of each non-empty cell, ordered by cell ID (``numbers``).

    Attributes:
        starts: The number of series before each cell, followed by the total count.
        radius: The maximum angle between a member and the cell's pivot.
        holes: Per date, whether any member is missing it. No member is missing more than ``most_gaps`` dates.
        peaks: Per date, the maximum fraction of any member's variance that falls on that date.
        heaviest: Per count k, the maximum fraction of any member's variance that falls on k dates.
    """

    numbers: np.ndarray
    starts: np.ndarray
    pivots: np.ndarray
    radius: np.ndarray
    most_gaps: np.ndarray
    holes: np.ndarray
    peaks: np.ndarray
    heaviest: np.ndarray

    def may_reach(
        self, returns: np.ndarray, threshold: float, min_dates: int
    ) -> np.ndarray:
        """Return, per series and cell, whether any member could correlate at ``threshold`` over ``min_dates`` dates.

        Only shared dates contribute to a pair's dot product. Excluding the other dates reduces each variance
        and shifts each mean, which gives a lower bound on the dot product required to reach the threshold.
        """
        x = normalize_columns(returns.T).T
        missing = np.isnan(returns).astype(float)
        series_excluded = np.minimum(
            (1 - missing) @ self.holes.T, self.most_gaps
        ).astype(int)
        series_var_loss = np.minimum(
            x**2 @ self.holes.T,
            np.take_along_axis(_cumsum_largest_squares(x), series_excluded, axis=1),
        )
        cell_excluded = (missing @ (self.peaks > 0).T).astype(int)
        cell_var_loss = np.minimum(
            missing @ self.peaks.T,
            np.take_along_axis(self.heaviest.T, cell_excluded, axis=0),
        )

        n_shared = np.maximum(
            (1 - missing).sum(axis=1, keepdims=True) - series_excluded,
            max(min_dates, 1),
        )
        series_shift = series_var_loss * series_excluded / n_shared
        cell_shift = cell_var_loss * cell_excluded / n_shared
        variance_product = (1 - series_var_loss - series_shift).clip(0) * (
            1 - cell_var_loss - cell_shift
        ).clip(0)
        required_dot = threshold * np.sqrt(variance_product) - np.sqrt(
            series_shift * cell_shift
        )
        max_dot = np.cos(
            (np.arccos((x @ self.pivots.T).clip(-1, 1)) - self.radius).clip(0)
        )
        return (max_dot + 1e-6 >= required_dot) | (threshold <= 0)


def find_market_pairs(
    series: DataFrame,
    threshold: float,
    min_dates: int,
    *,
    n_pivots: int = 256,
    sample_rows: int = 2048,
) -> DataFrame:
    """Find unique symbol pairs with a return correlation of ``threshold`` or more on at least ``min_dates`` shared dates.

    ``series`` has a ``symbol`` and a ``ret`` array aligned to a common calendar, with nulls for missing dates.
    At most ``n_pivots`` pivots are chosen from a sample of ``sample_rows`` series.
    """
    routes = plan_routes(series, threshold, min_dates, n_pivots, sample_rows)
    probe_rows = routes.select(
        "symbol",
        "ret",
        F.explode("hosts").alias("block"),
        F.lit(False).alias("at_home"),
    )
    home_rows = routes.select(
        "symbol", "ret", F.col("home").alias("block"), F.lit(True).alias("at_home")
    )

    # Salt each block: hash its probe rows into lanes and replicate its home rows to every lane.
    rows_per_lane = get_task_limit(series.sparkSession, "symbolsPerTile")
    n_lanes = F.coalesce("n_lanes", F.lit(1))
    lane_counts = probe_rows.groupBy("block").agg(
        F.ceil(F.count("*") / rows_per_lane).alias("n_lanes")
    )
    hashed_lane = F.array(F.pmod(F.hash("symbol"), n_lanes))
    lane = F.explode(
        F.when(F.col("at_home"), F.sequence(F.lit(0), n_lanes - 1)).otherwise(
            hashed_lane
        )
    )
    tiles = (
        probe_rows.union(home_rows)
        .join(lane_counts, "block", "left")
        .withColumn("lane", lane)
    )

    def find_tile_pairs(tile: Group) -> Iterator[Columns]:
        targets = tile.where(tile["at_home"])
        probes = tile.where(~tile["at_home"] | (tile["lane"] == 0))
        for chunk in probes.slices(_CHUNK_SIZE) if len(targets) else ():
            count, correlation = compute_strong_correlations(
                chunk["ret"].T, targets["ret"].T, threshold
            )
            i, j = np.nonzero((count >= min_dates) & (correlation >= threshold))
            a, b = chunk["symbol"][i], targets["symbol"][j]
            dedup_mask = ~chunk["at_home"][i] | (a < b)
            matches = {
                "symbol_a": a,
                "symbol_b": b,
                "n_dates": count[i, j],
                "correlation": correlation[i, j],
            }
            yield {name: values[dedup_mask] for name, values in matches.items()}

    tiles = tiles.repartition(task_count(series.sparkSession), "block", "lane")
    schema = "symbol_a string, symbol_b string, n_dates bigint, correlation double"
    return apply_per_group(
        tiles, ["block", "lane"], "symbol", find_tile_pairs, schema
    ).drop("block", "lane")


def plan_routes(
    series: DataFrame, threshold: float, min_dates: int, n_pivots: int, sample_rows: int
) -> DataFrame:
    """Materialize each series with its ``home`` block and the later blocks it must be compared with (``hosts``)."""
    spark = series.sparkSession
    series = materialize_step(series.select("symbol", "ret"))
    n_series = series.count()
    target_size = math.ceil(n_series / (2 * core_count(spark)))
    block_size = min(
        max(target_size, get_task_limit(spark, "membersPerBlock")),
        get_task_limit(spark, "symbolsPerTile"),
    )
    if n_series <= block_size:
        return series.selectExpr(
            "*", "0L AS home", "cast(array() AS array<bigint>) AS hosts"
        )

    pivots = _choose_pivots(
        collect_sample(series, "symbol", n_series, sample_rows, 0)["ret"], n_pivots
    )
    bounds_broadcast = PortableBroadcast(
        spark, _collect_cell_bounds(spread(series), pivots)
    )

    def route_chunk(chunk: Group) -> Columns:
        bounds = bounds_broadcast.value
        returns = chunk["ret"]
        cell = np.searchsorted(bounds.numbers, _assign_cells(returns, pivots)[0])
        home_block = (
            bounds.starts[cell] + chunk["draw"] % np.diff(bounds.starts)[cell]
        ) // block_size
        cum_candidates = np.cumulative_sum(
            bounds.may_reach(returns, threshold, min_dates),
            axis=1,
            include_initial=True,
        )
        block_starts = np.arange(0, n_series, block_size)
        start_cell = np.searchsorted(bounds.starts, block_starts, "right") - 1
        stop_cell = np.searchsorted(bounds.starts[:-1], block_starts + block_size)
        probe_mask = (cum_candidates[:, stop_cell] > cum_candidates[:, start_cell]) & (
            np.arange(len(block_starts)) > home_block[:, None]
        )
        offsets = np.cumulative_sum(
            probe_mask.sum(axis=1), dtype=np.int32, include_initial=True
        )
        return {
            "home": home_block,
            "hosts": pa.ListArray.from_arrays(offsets, np.nonzero(probe_mask)[1]),
        }

    hashed = spread(series).withColumn("draw", F.xxhash64("symbol"))
    return materialize_step(
        with_computed_columns(
            hashed,
            route_chunk,
            "home bigint, hosts array<bigint>",
            ["draw"],
            _CHUNK_SIZE,
        )
    )


def _choose_pivots(returns: np.ndarray, max_pivots: int) -> np.ndarray:
    """Cluster the sample greedily and return the normalized centroids, largest cluster first. Always returns at least one."""
    x, pivots = normalize_columns(returns.T).T, []
    adjacency = (x @ x.T >= _RING_THRESHOLDS[0]) | np.eye(len(x), dtype=bool)
    while not pivots or (len(pivots) < max_pivots and adjacency.sum(axis=1).max() > 1):
        cluster = adjacency[adjacency.sum(axis=1).argmax()].copy()
        pivots.append(x[cluster].sum(axis=0))
        adjacency[:, cluster] = False
    return normalize_columns(np.column_stack(pivots)).T


def _assign_cells(
    returns: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' cell ID and profile. A cell's bounds are the element-wise maximum of its profiles.

    Cells with loose bounds sort first, so their series probe other cells and few series have to probe them.
    """
    x = normalize_columns(returns.T).T
    missing = np.isnan(returns)
    # Quantize to integers so that the products are exact and a series gets the same cell in every batch.
    cosines = np.rint(x * 2**20) @ np.rint(pivots.T * 2**20) / 2**40
    pivot = cosines.argmax(axis=1)
    ring = np.digitize(cosines.max(axis=1), _RING_THRESHOLDS)
    coords = (
        len(_MISSING_FRACTIONS) - np.digitize(missing.mean(axis=1), _MISSING_FRACTIONS),
        ring,
        pivot,
    )
    cell = np.ravel_multi_index(
        coords, (len(_MISSING_FRACTIONS) + 1, len(_RING_THRESHOLDS) + 1, len(pivots))
    )
    angle = np.arccos(np.vecdot(x, pivots[pivot]).clip(-1, 1))
    return cell, np.column_stack(
        [pivot, angle, missing.sum(axis=1), missing, x**2, _cumsum_largest_squares(x)]
    )


def _collect_cell_bounds(series: DataFrame, pivots: np.ndarray) -> CellBounds:
    """Collect the cell bounds to the driver. Their size is bounded by the number of pivots and dates."""

    def compute_profiles(chunk: Group) -> Columns:
        cell, values = _assign_cells(chunk["ret"], pivots)
        return {"cell": cell, "profile": matrix_to_arrow(values)}

    profiles = with_computed_columns(
        series.select("ret"),
        compute_profiles,
        "cell bigint, profile array<double>",
        ["ret"],
        _CHUNK_SIZE,
    )
    entries = profiles.select("cell", F.posexplode("profile")).groupBy("cell", "pos")
    table = entries.agg(F.max("col").alias("top"), F.count("*").alias("n")).toArrow()
    table = Group(table.sort_by([("cell", "ascending"), ("pos", "ascending")]))
    cell_ids, first_rows = np.unique(table["cell"], return_index=True)
    n_dates = pivots.shape[1]
    starts = np.cumulative_sum(table["n"][first_rows], include_initial=True)
    scalars, *by_date = np.split(
        table["top"].reshape(len(cell_ids), -1),
        [3, 3 + n_dates, 3 + 2 * n_dates],
        axis=1,
    )
    return CellBounds(
        cell_ids, starts, pivots[scalars[:, 0].astype(int)], *scalars.T[1:], *by_date
    )


def _cumsum_largest_squares(x: np.ndarray) -> np.ndarray:
    """Return the sum of each row's k largest squared values, for k = 0, 1, 2, ..."""
    return np.cumulative_sum(-np.sort(-(x**2)), axis=1, include_initial=True)
