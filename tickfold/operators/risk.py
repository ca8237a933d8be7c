"""Expected returns, covariance estimates and their diagnostics for every group of a panel."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.performance import SESSIONS_PER_YEAR
from tickfold.kernels.covariance import RiskModel, iter_window_batches
from tickfold.operators import pairs
from tickfold.operators.grouped import Columns, Group, apply_per_group, matrix_to_arrow
from tickfold.operators.panel import Panel, to_date_matrix
from tickfold.operators.passes import FAN_IN
from tickfold.runtime import materialize

# At or above this correlation, two series are considered identical up to floating-point error.
PERFECT_CORRELATION = 0.999999999


@dataclass(frozen=True)
class Rebalancing:
    """Schedule that rebalances every ``frequency`` panel dates, estimating on the preceding ``lookback`` dates."""

    lookback: int = 126
    frequency: int = 21

    def __post_init__(self):
        if self.lookback < 2 or self.frequency < 1:
            raise ValueError(
                "the lookback must be at least 2 dates and the frequency at least 1"
            )

    def positions(self, n_dates: int) -> np.ndarray:
        """Return the panel positions of the rebalance dates."""
        return np.arange(self.lookback, n_dates, self.frequency)


def compute_mean_returns(panel: Panel) -> DataFrame:
    """Compute each member's ``mean_return`` over the group's ``n_dates``."""
    total = F.aggregate("ret", F.lit(0.0), lambda acc, ret: acc + ret)
    return panel.series.select(
        *panel.members.columns,
        F.size("dates").cast("bigint").alias("n_dates"),
        (total / F.size("dates")).alias("mean_return"),
    )


def with_shrunk_means(
    means: DataFrame, keys: Sequence[str], sample_mean_weight: float
) -> DataFrame:
    """Add ``shrunk_to_benchmark`` and ``shrunk_to_grand_mean``.

    Each is a weighted average of the member's ``mean_return``, with weight ``sample_mean_weight``, and the group's
    shrinkage target: the mean of the member flagged ``is_benchmark``, or the average of all members' means.
    """
    means = materialize(means)
    targets = means.groupBy(*keys).agg(
        F.max(F.when(F.col("is_benchmark"), F.col("mean_return"))).alias(
            "shrunk_to_benchmark"
        ),
        F.avg("mean_return").alias("shrunk_to_grand_mean"),
    )
    shrunk_means = {
        target: sample_mean_weight * F.col("mean_return")
        + (1 - sample_mean_weight) * F.col(target)
        for target in ("shrunk_to_benchmark", "shrunk_to_grand_mean")
    }
    return means.join(targets, list(keys)).withColumns(shrunk_means)


def condense_returns(panel: Panel, carry: Sequence[str] = ()) -> DataFrame:
    """Reduce the returns of each group of a :meth:`~Panel.wide` panel to few enough rows to fit in one task.

    Uses a tall-skinny QR: blocks are rotated locally, then merged in a tree reduction, leaving at most one
    synthetic member per date. Rotation preserves the eigenvalues and the shrinkage of every window.
    ``loading`` is the rotated vector of ones, which preserves the equal-weight return. ``carry`` lists
    additional group-level columns to pass through.
    """
    passthrough_columns = ["symbol", "n_members", "n_blocks", "dates", *carry]

    def condense_block(members: Group) -> Iterator[Columns]:
        factor = np.column_stack([members["ret"], members["loading"]])
        if len(factor) > factor.shape[1]:
            factor = np.linalg.qr(factor, mode="r")
        passthrough = {
            name: members.table[name][: len(factor)].combine_chunks()
            for name in passthrough_columns
        }
        yield passthrough | {
            "ret": matrix_to_arrow(factor[:, :-1]),
            "loading": factor[:, -1],
        }

    series = panel.series.select(
        *panel.blocks, *passthrough_columns, "ret", F.lit(1.0).alias("loading")
    )
    schema = series.drop(*panel.blocks).schema.toNullable().toDDL()
    n_blocks = panel.max_blocks
    series = apply_per_group(series, panel.blocks, "symbol", condense_block, schema)
    while n_blocks > 1:
        merged = series.withColumn(
            "block", F.floor(F.col("block") / FAN_IN).cast("int")
        )
        series = apply_per_group(merged, panel.blocks, "symbol", condense_block, schema)
        n_blocks = math.ceil(n_blocks / FAN_IN)
    return series


def compute_covariance_diagnostics(panel: Panel) -> DataFrame:
    """Compute each group's Ledoit-Wolf ``shrinkage`` and ``ridge``, and its sample and shrunk condition numbers.

    Groups with fewer than two dates are skipped. ``ridge`` is the amount that shrinkage adds to the
    diagonal. A singular matrix has a null condition number.
    """

    def compute_group_diagnostics(members: Group) -> Iterator[Columns]:
        returns = to_date_matrix(members)[None]
        n_members = int(members.first("n_members"))
        shrunk = RiskModel.ledoit_wolf(returns, n_members)
        yield {
            "n_members": n_members,
            "n_dates": returns.shape[1],
            "sample_condition": RiskModel.sample(returns, n_members).condition(),
            "shrunk_condition": shrunk.condition(),
            "shrinkage": shrunk.shrinkage,
            "ridge": shrunk.ridge,
        }

    schema = (
        "n_members bigint, n_dates bigint, sample_condition double, shrunk_condition double, "
        "shrinkage double, ridge double"
    )
    return _summarise_groups(panel.with_min_dates(2), compute_group_diagnostics, schema)


def compute_sample_covariances(panel: Panel) -> DataFrame:
    """Compute ``n_dates``, sample ``covariance``, ``correlation`` and ``mean_a`` for each ordered pair of members."""
    unbiased = F.col("covariance") * F.col("n_dates") / (F.col("n_dates") - 1)
    return _with_correlation(pairs.compute_covariances(panel)).withColumn(
        "covariance", unbiased
    )


def compute_shrunk_covariances(panel: Panel, diagnostics: DataFrame) -> DataFrame:
    """Compute ``shrinkage``, Ledoit-Wolf ``covariance`` and implied ``correlation`` for each ordered pair of members.

    The diagnostics are joined to the members to avoid shuffling the pairs, whose count is quadratic in the members.
    """
    members = panel.members.join(
        diagnostics.select(*panel.keys, "shrinkage", "ridge"), list(panel.keys)
    )
    sample_weight = 1 - F.col("shrinkage_a")
    ridge = F.col("ridge_a")
    diagonal_term = F.when(F.col("symbol_a") == F.col("symbol_b"), ridge).otherwise(0.0)
    shrunk = pairs.compute_covariances(
        panel.with_members(materialize(members)), carry=["shrinkage", "ridge"]
    ).select(
        *panel.keys,
        "symbol_a",
        "symbol_b",
        F.col("shrinkage_a").alias("shrinkage"),
        (sample_weight * F.col("covariance") + diagonal_term).alias("covariance"),
        (sample_weight * F.col("variance_a") + ridge).alias("variance_a"),
        (sample_weight * F.col("variance_b") + ridge).alias("variance_b"),
    )
    return _with_correlation(shrunk)


def pairwise_correlations(panel: Panel) -> DataFrame:
    """Compute close price and return correlations on shared dates for each ordered pair of an outer panel's members."""
    renames = {
        "n_close_price": "n_closes",
        "close_price_correlation": "close_correlation",
        "n_ret": "n_returns",
        "ret_correlation": "return_correlation",
    }
    return pairs.compute_correlations(panel, ["close_price", "ret"]).withColumnsRenamed(
        renames
    )


def correlated_pairs(panel: Panel, threshold: float) -> DataFrame:
    """Return unique pairs with a correlation of at least ``threshold``, the member with the lower ``list_place`` first."""
    matches = pairs.find_correlated_pairs(panel, threshold, carry=["list_place"])
    return pairs.orient_pairs(matches, "list_place", "symbol").drop(
        "list_place_a", "list_place_b"
    )


def redundant_pairs(panel: Panel, threshold: float) -> DataFrame:
    """Rank the ordered pairs above ``threshold`` by descending correlation, excluding perfectly correlated pairs."""
    correlation = F.col("correlation")
    matches = pairs.find_correlated_pairs(panel, threshold).where(
        (correlation > threshold) & (correlation < PERFECT_CORRELATION)
    )
    order_by = [F.round(correlation, 9).desc(), "symbol_a", "symbol_b"]
    return panel.with_rank(pairs.symmetrise_pairs(matches), order_by, "pair_rank")


def compute_rolling_risk(
    panel: Panel, rebalancing: Rebalancing, periods_per_year: int = SESSIONS_PER_YEAR
) -> DataFrame:
    """Compute the window date range, Ledoit-Wolf shrinkage and equal-weight volatility per group and rebalance."""

    def compute_group_risk(members: Group) -> Iterator[Columns]:
        dates = members.first("dates")
        n_members = int(members.first("n_members"))
        positions = rebalancing.positions(len(dates))
        for stops, windows in iter_window_batches(
            to_date_matrix(members), positions, rebalancing.lookback
        ):
            risk = RiskModel.ledoit_wolf(windows, n_members)
            equal_weight_returns = risk.x @ members["loading"] / n_members
            variance = (
                risk.scale * (equal_weight_returns**2).sum(axis=1)
                + risk.ridge / n_members
            )
            yield {
                "rebalance_no": np.searchsorted(positions, stops),
                "rebalance_ts": dates[stops],
                "window_from": dates[stops - rebalancing.lookback],
                "window_to": dates[stops - 1],
                "shrinkage": risk.shrinkage,
                "equal_weight_volatility": np.sqrt(periods_per_year * variance),
            }

    schema = (
        "rebalance_no int, rebalance_ts date, window_from date, window_to date, "
        "shrinkage double, equal_weight_volatility double"
    )
    return _summarise_groups(
        panel.with_min_dates(rebalancing.lookback + 1), compute_group_risk, schema
    )


def _summarise_groups(
    panel: Panel, summarise: Callable[[Group], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply a rotation-invariant summary to each whole group, first reducing wide ones with :func:`condense_returns`."""
    narrow = panel.narrow().series.withColumn("loading", F.lit(1.0))
    summaries = apply_per_group(narrow, panel.keys, "symbol", summarise, schema)
    if panel.count_wide_blocks():
        return summaries.union(
            apply_per_group(
                condense_returns(panel.wide()), panel.keys, "symbol", summarise, schema
            )
        )
    return summaries


def _with_correlation(covariances: DataFrame) -> DataFrame:
    correlation = F.try_divide(
        "covariance", F.sqrt(F.col("variance_a") * F.col("variance_b"))
    )
    return covariances.withColumn("correlation", correlation).drop(
        "variance_a", "variance_b", "mean_b"
    )
