"""Kernel support vector classifiers that scale with the number of rows.

An exact kernel machine needs every pair of rows. The Nystroem approximation instead maps each row to a fixed
number of features computed against sampled landmarks (Williams and Seeger, 2001). The hinge loss over all training
rows is then minimised as one problem (:mod:`tickfold.models.hinge`), with the whole grid sharing the same passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np

from tickfold.models.dataset import NO_FOLD, Dataset, TrainingStats
from tickfold.models.hinge import LEAST_POOL_JOBS, HingeProblems, minimise_hinge
from tickfold.models.search import BroadcastSearch, FitSpec, Grid
from tickfold.models.shards import shuffle_into_shards, sample_shard

KERNELS = ("linear", "radial", "polynomial", "sigmoid")
# Rows per block, sized so that their kernel values stay in the CPU cache while being mapped to features.
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class SvmSettings:
    """Hyperparameters of one candidate. ``gamma`` is 'auto' (1 / n_features) or 'scale' (1 / (n_features * variance))."""

    C: float = 1.0
    kernel: str = "radial"
    gamma: str = "scale"
    degree: int = 3

    def __post_init__(self):
        if self.kernel not in KERNELS or self.gamma not in ("auto", "scale"):
            raise ValueError(f"unknown kernel or gamma in {self}")
        if self.C <= 0:
            raise ValueError("C must be positive")

    def kernel_on(self, stats: TrainingStats) -> Kernel:
        """Build the kernel for a training split, normalising the settings that it ignores."""
        gamma = 1 / (
            len(stats.mean) if self.gamma == "auto" else max(stats.n_varying, 1)
        )
        degree = self.degree if self.kernel == "polynomial" else 1
        return Kernel(self.kernel, 1.0 if self.kernel == "linear" else gamma, degree)


class Kernel(NamedTuple):
    """A kernel function over standardised rows."""

    name: str
    gamma: float
    degree: int

    def between(self, x: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between rows and landmarks. The linear kernel ignores landmarks and returns ``x``."""
        if self.name == "linear":
            return x
        if self.name == "radial":
            exponents = x @ (2 * self.gamma * landmarks.T)
            exponents -= self.gamma * np.vecdot(x, x)[:, None]
            exponents -= self.gamma * np.vecdot(landmarks, landmarks)
            return np.exp(exponents, out=exponents)
        products = x @ (self.gamma * landmarks.T)
        if self.name == "sigmoid":
            return np.tanh(products, out=products)
        return reduce(np.multiply, [products] * self.degree)

    def whitening(self, landmarks: np.ndarray) -> np.ndarray:
        """Return the matrix that maps kernel values to features whose inner products approximate the kernel.

        Components without a positive eigenvalue, which occur with the sigmoid kernel, are dropped.
        """
        if self.name == "linear":
            return np.eye(landmarks.shape[1])
        eigenvalues, eigenvectors = np.linalg.eigh(self.between(landmarks, landmarks))
        is_positive = eigenvalues > 1e-6 * abs(eigenvalues).max()
        return eigenvectors[:, is_positive] / np.sqrt(eigenvalues[is_positive])


class SvmModel(NamedTuple):
    """A fitted SVM with one column of weights per class over the landmark kernel values, and intercepts in the last row."""

    side: TrainingStats
    kernel: Kernel
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, None]:
        """Predict the class with the largest one-versus-rest margin."""
        return self.decide(self.kernel.between(x, self.landmarks)), None

    def decide(self, kernel_matrix: np.ndarray) -> np.ndarray:
        """Predict classes from a precomputed kernel matrix between the rows and the landmarks."""
        return self.side.classes[
            (kernel_matrix @ self.weights[:-1] + self.weights[-1]).argmax(axis=1)
        ]


class SvmSearch(BroadcastSearch):
    """Grid search over support vector classifiers. The grid's parameters are those of :class:`SvmSettings`.

    Kernels are evaluated against ``n_landmarks`` training rows. Final models are solved to a relative objective
    gap of ``tolerance``, and fold models, which only rank candidates, to ``fold_tolerance``. A sample of about
    ``pool_rows`` rows guides the solver and affects how fast it converges.
    Candidates that differ only in settings their kernel ignores share one model, and those that differ
    only in ``gamma`` are warm-started from one another.
    """

    def __init__(
        self,
        data: Dataset,
        grid: Grid,
        n_landmarks: int = 256,
        tolerance: float = 5e-4,
        fold_tolerance: float = 2e-2,
        least_shards: int = 2,
        pool_rows: int = 65_536,
    ):
        super().__init__(data, grid)
        self._n_landmarks = n_landmarks
        self._least_shards = least_shards
        self._pool_rows = pool_rows
        self._tolerance = tolerance
        self._fold_tolerance = fold_tolerance

    @cached_property
    def _landmarks(self) -> dict[int, np.ndarray]:
        sample = self.data.sample(2 * self._n_landmarks)
        return {
            fold: stats.prepared(sample)[0][: self._n_landmarks]
            for fold, stats in self.data.sides.items()
        }

    def _fit(self, specs: Sequence[FitSpec]) -> list[SvmModel]:
        candidates = [SvmSettings(**spec.params) for spec in specs]
        keys = [
            (spec.side.fold, settings.kernel_on(spec.side), settings.C)
            for spec, settings in zip(specs, candidates)
        ]
        costs = {
            fold_kernel: [cost for *_, cost in group]
            for fold_kernel, group in groupby(sorted(set(keys)), lambda key: key[:2])
        }
        warm_start_paths = defaultdict(list)
        for (fold, kernel), kernel_costs in costs.items():
            warm_start_paths[fold, kernel.name, kernel.degree, *kernel_costs].append(
                self._problems(fold, kernel, kernel_costs)
            )
        with (
            shuffle_into_shards(self.data, len(costs), self._least_shards) as shards,
            sample_shard(
                self.data, max(len(costs), LEAST_POOL_JOBS), self._pool_rows
            ) as sample,
        ):
            solutions = minimise_hinge(shards, sample, list(warm_start_paths.values()))
        models = {}
        for problems, coefficients in zip(
            chain.from_iterable(warm_start_paths.values()), solutions
        ):
            for cost in costs[
                fold_kernel := (problems.side.fold, problems.design.kernel)
            ]:
                models[*fold_kernel, cost] = problems.design.model(
                    problems.side, coefficients[problems.costs == cost].T
                )
        return [models[key] for key in keys]

    @staticmethod
    def _predictions(models: Sequence[SvmModel], x: np.ndarray) -> list[np.ndarray]:
        """Predict with each of a fold's models. They share landmarks, so each kernel matrix is computed only once."""
        predictions = {}
        for kernel in {model.kernel for model in models}:
            kernel_matrix = kernel.between(x, models[0].landmarks)
            predictions |= {
                i: model.decide(kernel_matrix)
                for i, model in enumerate(models)
                if model.kernel == kernel
            }
        return [predictions[i] for i in range(len(models))]

    def _problems(
        self, fold: int, kernel: Kernel, costs: Sequence[float]
    ) -> HingeProblems:
        landmarks = self._landmarks[fold]
        tolerance = self._tolerance if fold == NO_FOLD else self._fold_tolerance
        feature_map = _KernelFeatureMap(
            kernel, landmarks, kernel.whitening(landmarks).astype(np.float32)
        )
        return HingeProblems.posed(self.data.sides[fold], feature_map, tolerance, costs)


class _KernelFeatureMap(NamedTuple):
    """Maps standardised rows to features whose inner products approximate a kernel, followed by an intercept column."""

    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        features = np.empty((len(x), self.whitening.shape[1] + 1), np.float32)
        features[:, -1] = 1
        x, landmarks = x.astype(np.float32), self.landmarks.astype(np.float32)
        for block in (
            slice(start, start + _BLOCK_ROWS) for start in range(0, len(x), _BLOCK_ROWS)
        ):
            np.matmul(
                self.kernel.between(x[block], landmarks),
                self.whitening,
                out=features[block, :-1],
            )
        return features

    def similarities(self, x: np.ndarray) -> np.ndarray:
        kernel_matrix = self.kernel.between(
            x.astype(np.float32), self.landmarks.astype(np.float32)
        )
        return np.hstack([kernel_matrix, np.ones((len(x), 1), np.float32)])

    def mixing(self) -> np.ndarray:
        projection = np.pad(self.whitening.astype(float), (0, 1))
        projection[-1, -1] = 1
        return projection

    def model(self, stats: TrainingStats, coefficients: np.ndarray) -> SvmModel:
        return SvmModel(
            stats, self.kernel, self.landmarks, self.mixing() @ coefficients
        )
