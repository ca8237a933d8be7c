"""Assign subtree roots to regions so as to minimise the number of shuffled rows.

Across folds and hyperparameter settings, the same tree usually splits its large nodes on the same features
at similar thresholds. Subtree roots with the same path therefore contain nearly the same rows. Co-locating
them in one region lets them share a single copy of those rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SubtreeRoot(NamedTuple):
    """A node to grow in a region, with its ``path`` in the tree, its ``size`` and the indices of its sampled rows."""

    path: tuple
    size: int
    sampled: np.ndarray


def assign_regions(
    roots: Sequence[SubtreeRoot],
    n_rows: int,
    sample_fraction: float,
    max_region_rows: int,
    n_tasks: int,
) -> np.ndarray:
    """Return each root's region, capping regions at ``max_region_rows`` distinct rows and balancing over ``n_tasks``.

    Overlap between roots is estimated from a ``sample_fraction`` of the ``n_rows`` rows, with a margin of three
    standard errors. If the sample is too small to be informative, the sum of their sizes is the upper bound.
    """
    regions = np.zeros(len(roots), int)
    total_size = sum(root.size for root in roots)
    row_region = np.full(
        1 + max((root.sampled.max(initial=0) for root in roots), default=0), -1
    )
    region = -1
    task = -1
    n_assigned = 0
    size = 0
    n_sampled = 0
    for i in sorted(range(len(roots)), key=lambda i: roots[i].path):
        root = roots[i]
        size = size + root.size
        n_sampled = n_sampled + np.count_nonzero(row_region[root.sampled] != region)
        estimated_rows = (
            (n_sampled + 3 * math.sqrt(n_sampled) + 3) / sample_fraction
            if sample_fraction
            else math.inf
        )
        if (
            min(size, n_rows, estimated_rows) > max_region_rows
            or n_assigned * n_tasks // total_size > task
        ):
            region = region + 1
            task = n_assigned * n_tasks // total_size
            size = root.size
            n_sampled = len(root.sampled)
        regions[i] = row_region[root.sampled] = region
        n_assigned += root.size
    return regions
