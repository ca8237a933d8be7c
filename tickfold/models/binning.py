"""Feature binning for forests: one byte per feature, based on exact quantiles of the full training set."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.columns import seeded_random_key
from tickfold.models.dataset import NO_FOLD, Dataset, TrainingStats
from tickfold.operators.grouped import Columns, Group, with_computed_columns
from tickfold.operators.quantiles import compute_order_statistics
from tickfold.operators.records import pack_records
from tickfold.runtime import materialize, spread

MISSING_BIN = 255
# Maximum number of trees whose votes can be summed exactly in a :attr:`Binning.vote_type`.
MAX_VOTES = 4095


class Binning(NamedTuple):
    """Upper bin ``edges`` for each feature, padded with infinity, and label quantiles (``levels``)."""

    side: TrainingStats
    edges: np.ndarray
    levels: np.ndarray

    @classmethod
    def of(cls, dataset: Dataset, n_bins: int) -> Binning:
        """Fit quantile bins, assigning each distinct value by its midrank so that frequent values get their own bin."""
        if not 2 <= n_bins <= MISSING_BIN:
            raise ValueError(f"a feature needs from 2 to {MISSING_BIN} bins")
        df = dataset.training_rows().select(
            F.array_append("features", F.col("label").cast("double")).alias("values")
        )
        target_ranks = [
            n * np.arange(1, n_bins if n else 1) / n_bins for n in dataset.n_known
        ]
        order_stats = compute_order_statistics(
            df, [ranks.astype(int) for ranks in target_ranks]
        )
        upper_edges = []
        for n, ranks, (value, n_less, n_equal) in zip(
            dataset.n_known, target_ranks, order_stats
        ):
            ends_bin = n_less + n_equal / 2 < ranks
            n_below = n_less + ends_bin * n_equal
            upper_edges.append(
                np.unique(
                    np.where(ends_bin, value, np.nextafter(value, -np.inf))[
                        n_below % max(n, 1) > 0
                    ]
                )
            )
        edges = [
            np.pad(col_edges, (0, n_bins - len(col_edges)), constant_values=np.inf)
            for col_edges in upper_edges[:-1]
        ]
        stats = dataset.sides[NO_FOLD]
        return cls(
            stats, np.array(edges), np.union1d(stats.label_range, order_stats[-1].value)
        )

    @property
    def layout(self) -> np.dtype:
        """The structured dtype of a packed row."""
        label = ("label", "f8" if self.side.classes is None else "i4")
        return np.dtype(
            [
                ("number", "i8"),
                label,
                ("fold", "i2"),
                ("draw", "u4"),
                ("bins", "u1", (len(self.edges),)),
            ]
        )

    @property
    def n_targets(self) -> int:
        """The number of target values per tree node."""
        return 1 if self.side.classes is None else max(len(self.side.classes) - 1, 1)

    @property
    def vote_type(self) -> str:
        """The integer dtype used to serialise fixed-point votes."""
        return "i8" if self.side.classes is None else "u4"

    @property
    def vote_bits(self) -> int:
        """Fractional bits per vote: 20 for probabilities, or enough to give the largest regression label 40 bits."""
        return (
            20
            if self.side.classes is not None
            else 40 - math.frexp(max(map(abs, self.side.label_range)))[1]
        )

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, or :data:`MISSING_BIN` for NaN."""
        bin_idx = np.column_stack(
            [np.searchsorted(edges, column) for edges, column in zip(self.edges, x.T)]
        )
        return np.where(np.isnan(x), MISSING_BIN, bin_idx).astype(np.uint8)

    def targets(self, labels: np.ndarray) -> np.ndarray:
        """Encode labels as a training target matrix with one row per target."""
        if self.side.classes is None:
            return labels[None]
        return labels == (
            self.side.classes[1:, None]
            if len(self.side.classes) > 1
            else np.array([[np.nan]])
        )

    def summable(self, values: np.ndarray) -> np.ndarray:
        """Round node values to vote precision so that sums across trees are exact and order-independent."""
        return np.ldexp(np.rint(np.ldexp(values, self.vote_bits)), -self.vote_bits)

    def packed(self, df: DataFrame, seed: int | None = None) -> DataFrame:
        """Materialize ``df`` with a unique ``_number`` and a binary ``_packed`` record replacing the features.

        Pass a ``seed`` for training rows to also pack their fold, label and random key.
        """

        def pack_batch(batch: Group) -> Columns:
            records = np.zeros(len(batch), self.layout)
            records["number"], records["fold"] = batch["_number"], NO_FOLD
            records["bins"] = self.bins(batch["features"])
            if seed is not None:
                records["draw"], records["label"], records["fold"] = (
                    batch["_draw"],
                    batch["label"],
                    batch["fold"],
                )
            return {"_packed": pack_records(records, np.arange(len(records)))}

        df = spread(df).withColumn("_number", F.monotonically_increasing_id())
        if seed is not None:
            df = df.withColumn("_draw", seeded_random_key(seed, "row_id"))
        return materialize(
            with_computed_columns(
                df, pack_batch, "_packed binary", replacing=["features", "_draw"]
            )
        )
