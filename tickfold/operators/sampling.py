"""Exact-size random splits and cross-validation folds, without sorting or shuffling the table.

Rows are ordered by two unique keys: a random key (``_draw``, a bijective hash of ``row_id``) determines
the train/test split, and the row ID itself divides the training rows into folds. Only the boundary
values between splits and between folds are searched for. A single radix histogram over both keys narrows
the brackets around all boundaries at once, converging in a few passes over the key columns. Assignment
is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.functions.columns import to_exact_fraction, seeded_random_key, uniform
from tickfold.operators.grouped import Group
from tickfold.operators.skew import broadcast_if_small
from tickfold.runtime import create_local_df

# Approximate number of histogram cells per key, and the minimum radix (cells per bracket).
CELLS_PER_PASS, _LEAST_RADIX = 2**16, 4
# Number of leading bits used to bucket the random keys in the first pass, before any statistics are available.
_FIRST_BITS = 10
# Estimated broadcast size of one bracket.
_BYTES_PER_CUT = 128
_LEAST, _GREATEST = -(2**63), 2**63 - 1


class Bracket(NamedTuple):
    """An inclusive key range containing at most ``n_rows`` rows. It is closed (converged) once ``low == high``."""

    low: int
    high: int
    n_rows: int


# Brackets by class label. Without stratification, class 0 represents all rows.
Cuts = Mapping[int, list[Bracket]]


@dataclass(frozen=True)
class SplitSpec:
    """Settings to hold out a random ``test_share`` and divide the remaining rows into ``n_folds``. Both are optional.

    The test set has exactly ceil(n * test_share) rows, and folds are contiguous ID ranges whose sizes differ
    by at most one. Stratification does the same within each class of ``label``, which must not be null.
    """

    test_share: float | None = None
    n_folds: int | None = None
    seed: int = 42
    split_by_class: bool = False
    fold_by_class: bool = False

    def __post_init__(self):
        if self.n_folds is not None and self.n_folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if self.test_share is not None:
            to_exact_fraction(self.test_share)

    def apply(
        self, df: DataFrame, fold_name: str = "fold"
    ) -> tuple[DataFrame, dict[int, int]]:
        """Add ``split`` ('train' or 'test') and a zero-based fold index (null for test rows).

        Also return the training row counts: per class if folds are stratified, otherwise under class 0.
        """
        split_cuts, fold_cuts, train_counts = self._cuts(df)
        new_columns, is_train = {}, F.lit(True)
        if self.test_share:
            is_train = F.expr("exists(_draws, cut -> _draw >= cut[0])")
            new_columns["split"] = F.when(is_train, "train").otherwise("test")
        if self.n_folds:
            new_columns[fold_name] = F.when(
                is_train, F.expr("size(filter(_ids, cut -> row_id >= cut[0]))")
            )
        assigned_df = self._with_brackets(df, split_cuts, fold_cuts).withColumns(
            new_columns
        )
        return (
            assigned_df.select(*dict.fromkeys([*df.columns, *new_columns])),
            train_counts,
        )

    def _cuts(self, df: DataFrame) -> tuple[Cuts, Cuts, dict[int, int]]:
        """Return the split and fold boundaries as closed brackets, along with the training row counts."""
        split_cuts = {}
        fold_cuts = {}
        shifts = (64 - _FIRST_BITS, 0)
        if self.test_share and not (self.split_by_class or self.fold_by_class):
            split_cuts = {0: [Bracket(_LEAST, _GREATEST, _GREATEST)]}
        while True:
            cells = self._histogram(df, split_cuts, fold_cuts, *shifts)
            cells["trains"], cells["placed"] = True, cells["id_zone"] >= 0
            if self.test_share:
                split_cuts = self._narrow_split(cells)
            train_cells = dict(
                _group_cells_by_class(cells[cells["trains"]], self.fold_by_class)
            )
            sizes = {
                label: int(class_cells["n"].sum())
                for label, class_cells in train_cells.items()
            }
            if self.n_folds:
                fold_cuts = self._narrow_folds(
                    train_cells, sizes, split_known=not _get_open_brackets(split_cuts)
                )
            if not _get_open_brackets(split_cuts) and not _get_open_brackets(fold_cuts):
                return split_cuts, fold_cuts, sizes
            shifts = _shift(
                _get_open_brackets(split_cuts), cells["label"].nunique()
            ), _shift(_get_open_brackets(fold_cuts), len(_get_open_brackets(fold_cuts)))

    def _histogram(
        self, df: DataFrame, split_cuts: Cuts, ids: Cuts, draw_shift: int, id_shift: int
    ) -> pd.DataFrame:
        """Count rows by class and by each key's cell: a gap between brackets, or a radix bucket within one.

        Rows are bucketed by ID only if this pass confirms they are training rows. Others get ``id_zone`` -1.
        """

        def build_cell_sql(key: str, brackets: str, shift: int) -> tuple[str, str]:
            zone = f"aggregate({brackets}, 0, (zone, b) -> zone + int({key} >= b[0]) + int({key} > b[1]))"
            in_bracket = f"exists({brackets}, b -> {key} >= b[0] AND {key} <= b[1])"
            return zone, f"if({in_bracket}, shiftright({key}, {shift}), 0)"

        draw_zone, draw_digit = build_cell_sql("_draw", "_draws", draw_shift)
        id_zone, id_digit = build_cell_sql("_id", "_ids", id_shift)
        is_confirmed = (
            f"draw_zone > {int(draw_shift > 0)}" if self.test_share else "true"
        )
        keys = {
            "label": (
                "bigint(label)" if self.split_by_class or self.fold_by_class else "0L"
            ),
            "draw_digit": draw_digit,
            "id_zone": f"if({is_confirmed}, {id_zone}, -1)",
            "id_digit": f"if({is_confirmed}, {id_digit}, 0)",
        }
        keyed_df = self._with_brackets(df, split_cuts, ids).selectExpr(
            "*", "bigint(row_id) _id", f"{draw_zone} draw_zone"
        )
        keyed_df = keyed_df.selectExpr(
            "_draw",
            "_id",
            "draw_zone",
            *(f"{expr} {name}" for name, expr in keys.items()),
        )
        bounds = (
            F.expr(f"{agg}(_{key}) {agg}_{key}")
            for agg in ("min", "max")
            for key in ("draw", "id")
        )
        return (
            keyed_df.groupBy("draw_zone", *keys)
            .agg(F.count("*").alias("n"), *bounds)
            .toArrow()
            .to_pandas()
        )

    def _narrow_split(self, cells: pd.DataFrame) -> Cuts:
        """Bracket each class's lowest training random key, and flag the candidate and confirmed training cells."""
        cells_by_class = dict(_group_cells_by_class(cells, self.split_by_class))
        split_cuts = {}
        quotas = allocate_holdout_quotas(
            {
                label: int(class_cells["n"].sum())
                for label, class_cells in cells_by_class.items()
            },
            self.test_share,
        )
        is_candidate, is_confirmed = np.zeros((2, len(cells)), bool)
        for label, class_cells in cells_by_class.items():
            split_cuts[label] = _CumulativeHistogram.of(class_cells, "draw").brackets(
                [quotas[label]]
            )
            for cut in split_cuts[label]:
                (
                    is_candidate[class_cells["index"]],
                    is_confirmed[class_cells["index"]],
                ) = (
                    class_cells["min_draw"] >= cut.low,
                    class_cells["min_draw"] >= cut.high,
                )
        cells["trains"], cells["placed"] = is_candidate, cells["placed"] & is_confirmed
        return split_cuts

    def _narrow_folds(
        self,
        train_cells: Mapping[int, np.ndarray],
        sizes: Mapping[int, int],
        split_known: bool,
    ) -> Cuts:
        """Bracket the IDs at which folds start. Each row not yet bucketed by ID widens a bracket by one rank."""
        labels_by_min_id = sorted(
            train_cells, key=lambda label: train_cells[label]["min_id"].min()
        )
        starts = compute_fold_starts(
            {label: sizes[label] for label in labels_by_min_id}, self.n_folds
        )
        fold_cuts = {}
        for label, class_cells in train_cells.items():
            histogram, folds = _CumulativeHistogram.of(
                class_cells[class_cells["placed"]], "id"
            ), range(1, self.n_folds)
            n_unresolved, bounds = sizes[label] - histogram.n_rows, (
                int(class_cells["min_id"].min()),
                int(class_cells["max_id"].max()),
            )
            if split_known and not n_unresolved:
                fold_cuts[label] = histogram.brackets(starts[label])
            elif split_known and sizes[label] == 1:
                fold_cuts[label] = [
                    Bracket(*bounds, 1) for start in starts[label] if start == 0
                ]
            else:
                min_size, max_size = histogram.n_rows // self.n_folds, math.ceil(
                    sizes[label] / self.n_folds
                )
                ranks = (
                    (fold * min_size - n_unresolved - 1, fold * max_size)
                    for fold in folds
                )
                fold_cuts[label] = [
                    histogram.span(first, last, bounds, n_unresolved)
                    for first, last in ranks
                ]
        return fold_cuts

    def _with_brackets(self, df: DataFrame, split_cuts: Cuts, ids: Cuts) -> DataFrame:
        """Add each row's random key as ``_draw``, and its class's bracket bounds as ``_draws`` and ``_ids``."""
        df = df.withColumn("_draw", seeded_random_key(self.seed, "row_id"))
        data_type = "array<array<bigint>>"
        for name, cuts, by_class in (
            ("_draws", split_cuts, self.split_by_class),
            ("_ids", ids, self.fold_by_class),
        ):
            bounds = {
                label: [[low, high] for low, high, _ in brackets]
                for label, brackets in cuts.items()
            }
            if by_class and bounds:
                lookup_df = create_local_df(
                    df.sparkSession,
                    bounds.items(),
                    f"_label bigint, {name} {data_type}",
                )
                lookup_df = broadcast_if_small(
                    lookup_df,
                    sum(len(class_bounds) + 1 for class_bounds in bounds.values())
                    * _BYTES_PER_CUT,
                )
                df = df.join(
                    lookup_df, F.col("label").cast("bigint") == F.col("_label"), "left"
                ).drop("_label")
                df = df.withColumn(
                    name, F.coalesce(name, _array_literal([], data_type))
                )
            else:
                df = df.withColumn(name, _array_literal(bounds.get(0, []), data_type))
        return df


class _CumulativeHistogram(NamedTuple):
    """Histogram cells sorted by one key. ``before`` holds the row count preceding each cell, followed by the total."""

    low: np.ndarray
    high: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, cells: np.ndarray, key: str) -> _CumulativeHistogram:
        cells = cells[np.argsort(cells[f"min_{key}"])]
        zone = cells[f"{key}_zone"]
        digit = cells[f"{key}_digit"]
        is_first = np.ones(len(cells) + 1, bool)
        is_first[1:-1] = (zone[1:] != zone[:-1]) | (digit[1:] != digit[:-1])
        bounds = np.flatnonzero(is_first)
        cumulative_counts = np.cumulative_sum(cells["n"], include_initial=True)
        high = np.maximum.accumulate(cells[f"max_{key}"])
        return cls(
            cells[f"min_{key}"][bounds[:-1]],
            high[bounds[1:] - 1],
            cumulative_counts[bounds],
        )

    @property
    def n_rows(self) -> int:
        return int(self.before[-1])

    def brackets(self, ranks: list[int]) -> list[Bracket]:
        """Return a bracket for each in-range rank. A cell's first key is known exactly, so its bracket is closed."""
        spans = ((rank, self.span(rank, rank)) for rank in ranks if rank < self.n_rows)
        return [
            Bracket(span.low, span.low, 1) if rank in self.before else span
            for rank, span in spans
        ]

    def span(
        self,
        first: int,
        last: int,
        bounds: tuple[int, int] = (_LEAST, _GREATEST),
        n_extra: int = 0,
    ) -> Bracket:
        """Bracket ranks ``first`` to ``last``, counting ``n_extra`` more rows. Out-of-range ranks use ``bounds``."""
        start, stop = np.searchsorted(self.before, [first, last], "right") - 1
        low = self.low[start] if first >= 0 else bounds[0]
        high = self.high[stop] if last < self.n_rows else bounds[1]
        n_rows = self.before.take(stop + 1, mode="clip") - self.before[max(start, 0)]
        return Bracket(int(low), int(high), int(n_rows) + n_extra)


def with_random_split(
    df: DataFrame, test_share: float = 0.2, seed: int = 42, stratified: bool = False
) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(n * test_share) randomly sampled rows, otherwise 'train'.

    A ``stratified`` split preserves the class proportions of ``label``.
    """
    return SplitSpec(test_share, seed=seed, split_by_class=stratified).apply(df)[0]


def with_folds(
    df: DataFrame, n_folds: int, name: str = "fold", stratified: bool = False
) -> DataFrame:
    """Add zero-based folds of consecutive IDs whose sizes differ by at most one (per class if ``stratified``)."""
    return SplitSpec(n_folds=n_folds, fold_by_class=stratified).apply(df, name)[0]


def count_rows_by_class(df: DataFrame) -> dict[int, int]:
    """Collect the row count per ``label``. Intended for models that hold per-class weights in memory anyway."""
    return dict(df.groupBy("label").count().collect())


def allocate_holdout_quotas(
    sizes: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate ceil(n * test_share) test rows across classes by largest remainder, breaking ties by lowest label."""
    total = sum(sizes.values())
    n_test = math.ceil(total * to_exact_fraction(test_share))
    quotas = {label: n_test * size // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % total), label)
    )
    return quotas | {
        label: quotas[label] + 1
        for label in labels_by_remainder[: n_test - sum(quotas.values())]
    }


def compute_fold_starts(sizes: Mapping[int, int], n_folds: int) -> dict[int, list[int]]:
    """Return each class's start ranks for all folds but the first, sizing folds round-robin in ``sizes`` order."""

    def count_rows_before_folds(n_assigned: int) -> np.ndarray:
        folds = np.arange(1, n_folds)
        return n_assigned // n_folds * folds + np.minimum(n_assigned % n_folds, folds)

    class_ends = zip(sizes.items(), np.cumsum(list(sizes.values())))
    return {
        label: (
            count_rows_before_folds(end) - count_rows_before_folds(end - size)
        ).tolist()
        for (label, size), end in class_ends
    }


def collect_sample(
    df: DataFrame, id_column: str, n_rows: int, size: int, seed: int
) -> Group:
    """Collect a reproducible random sample of at most ``size`` of the ``n_rows`` rows, in random order."""
    fraction = (size + 6 * math.sqrt(size) + 20) / max(n_rows, 1)
    sampled_df = df.withColumn("_draw", uniform(seed, id_column)).where(
        F.col("_draw") < fraction
    )
    return Group(
        sampled_df.orderBy("_draw", id_column).limit(size).drop("_draw").toArrow()
    )


def _group_cells_by_class(
    cells: pd.DataFrame, by_class: bool
) -> Iterator[tuple[int, np.ndarray]]:
    """Group cells into one record array per class, or a single array under class 0 if ``by_class`` is false."""
    records = cells.sort_values("label").to_records()
    labels, start_indices = np.unique(records["label"] * by_class, return_index=True)
    return zip(labels.tolist(), np.split(records.view(np.ndarray), start_indices[1:]))


def _get_open_brackets(cuts: Cuts) -> list[Bracket]:
    return [
        bracket
        for brackets in cuts.values()
        for bracket in set(brackets)
        if bracket.low < bracket.high
    ]


def _shift(brackets: list[Bracket], n_brackets: int) -> int:
    """Return how many low bits to drop so that ``n_brackets`` such brackets fit the histogram's cell budget."""
    radix = max(CELLS_PER_PASS // max(n_brackets, 1), _LEAST_RADIX)
    widths = (high - low for low, high, n_rows in brackets if n_rows > radix)
    return (max(widths, default=0) // radix).bit_length()


def _array_literal(bounds: list[list[int]], kind: str) -> Column:
    return F.from_json(F.lit(str(bounds)), kind)
