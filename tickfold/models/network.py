"""Neural networks trained on the full dataset with local mini-batch updates and model averaging.

In each pass, every shard trains a replica of each network for a few epochs on its own rows. Spark then
averages the replicas' weights and optimiser states to initialise the next pass (Yu, Jin and Yang,
2019). All candidates and folds train in the same passes, and even small tables have several shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from copy import deepcopy
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np

from tickfold.kernels.network import EpochData, Network, NetworkSettings, StepParams
from tickfold.models.dataset import NO_FOLD, Dataset, TrainingStats
from tickfold.models.search import BroadcastSearch, FitSpec, Grid
from tickfold.models.shards import Shards, shuffle_into_shards

_STEPS_PER_PASS = 150
# Above this many steps per epoch across all models, idle cores cost more than the overhead of extra tasks.
_STEPS_IN_LONG_PASS = 100_000
# A pass stalls if it improves the training or validation loss by less than this fraction of the baseline loss.
_LEAST_PROGRESS = 0.005
_LEAST_HELD_ASIDE_PROGRESS = 0.002
# Training stops after _PATIENCE consecutive stalls. SGD first divides its learning rate by 5, up to _RATE_CUTS times.
_PATIENCE, _RATE_CUTS = 2, 2


class NetworkModel(NamedTuple):
    """A network with its weights and preprocessing statistics."""

    side: TrainingStats
    network: Network
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray | None]:
        """Return predicted classes and class probabilities, or regression predictions on the original label scale."""
        # Round only at the end so that a row's outputs do not depend on its position in the batch.
        outputs = (
            self.network.predict(self.weights.astype(float), x)
            .astype(np.float32)
            .astype(float)
        )
        if self.network.classifies:
            return self.side.classes[outputs.argmax(axis=1)], outputs
        return self.side.label_mean + self.side.label_scale * outputs[:, 0], None


class NetworkSearch(BroadcastSearch):
    """Grid search over :class:`NetworkSettings` parameters for multilayer classifiers or regressors.

    With early stopping, the final model is retrained from scratch on all rows for the best number of epochs.
    """

    def __init__(self, data: Dataset, grid: Grid, least_shards: int = 4):
        super().__init__(data, grid)
        self._least_shards = least_shards

    def _fit(self, specs: Sequence[FitSpec]) -> list[NetworkModel]:
        # Averaging across shards already reduces gradient noise, so each shard uses a smaller batch size.
        requested = (NetworkSettings(**spec.params) for spec in specs)
        divisor = math.sqrt(self._least_shards)
        per_shard = (
            replace(settings, batch_size=math.ceil(settings.batch_size / divisor))
            for settings in requested
        )
        runs = [
            self._start(spec.side, settings) for spec, settings in zip(specs, per_shard)
        ]
        stacks = _stack_runs(runs)
        n_steps = sum(
            first.best.side.n_rows / first.settings.batch_size for first, *_ in stacks
        )
        with shuffle_into_shards(
            self.data, len(stacks), self._least_shards, n_steps > _STEPS_IN_LONG_PASS
        ) as shards:
            self._train(shards, runs)
            for i, run in enumerate(runs):
                if run.best.side.fold == NO_FOLD and run.settings.early_stopping:
                    settings = replace(
                        run.settings,
                        early_stopping=False,
                        max_epochs=max(run.best_epochs, 1),
                    )
                    runs[i] = self._start(run.best.side, settings, patience=math.inf)
            self._train(shards, runs)
        return [run.best for run in runs]

    def _start(
        self,
        side: TrainingStats,
        settings: NetworkSettings,
        patience: float = _PATIENCE,
    ) -> _TrainingRun:
        data = self.data
        network = Network(
            settings,
            data.n_features,
            len(data.classes) if data.classifies else 1,
            data.classifies,
        )
        weights = network.initial_weights(np.random.default_rng(data.seed))
        return _TrainingRun(
            NetworkModel(side, network, weights),
            _init_optimiser_state(weights),
            settings.initial_pace(),
            patience,
        )

    def _train(self, shards: Shards, runs: Sequence[_TrainingRun]) -> None:
        shuffler = _ShuffleCache()
        while stacks := _stack_runs([run for run in runs if run.goes_on()]):
            jobs = [self._next_pass(stack, shards.count, shuffler) for stack in stacks]
            for stack, job, (states, losses) in zip(
                stacks, jobs, shards.conclusions(jobs)
            ):
                for run, state, loss in zip(stack, states, losses):
                    run.record(job.epochs, state, loss)

    def _next_pass(
        self, stack: list[_TrainingRun], n_shards: int, shuffler: _ShuffleCache
    ) -> _LocalTraining:
        (stats, network, _), settings, epochs = (
            stack[0].best,
            stack[0].settings,
            stack[0].epochs,
        )
        steps_per_epoch = math.ceil(stats.n_rows / n_shards / settings.batch_size)
        return _LocalTraining(
            side=stats,
            network=network,
            states=np.stack([run.state for run in stack], axis=1),
            pace=StepParams(*zip(*(run.pace for run in stack))),
            steps_before=epochs * steps_per_epoch,
            epochs=min(
                math.ceil(_STEPS_PER_PASS / steps_per_epoch),
                settings.max_epochs - epochs,
            ),
            seed=(self.data.seed, epochs),
            shuffler=shuffler,
        )


class _ShuffleCache:
    """Task-local cache that converts and shuffles a fold's rows once for all stacks. Keeps only the latest entry."""

    def __init__(self):
        self._x = self._request = self._epoch = self._random = None

    def first_epoch(
        self, x: np.ndarray, targets: np.ndarray, n_val: int, seed: tuple[int, ...]
    ) -> tuple[EpochData, np.random.Generator]:
        """Return the first epoch, excluding the leading ``n_val`` validation rows, and an RNG copy for later epochs."""
        if x is not self._x or (n_val, seed) != self._request:
            self._x, self._request, self._epoch, self._random = (
                x,
                (n_val, seed),
                None,
                np.random.default_rng(seed),
            )
            self._epoch = EpochData.first(x[n_val:], targets[n_val:], self._random)
        return self._epoch, deepcopy(self._random)


class _LocalTraining(NamedTuple):
    """One pass of per-shard training for a stack of models. ``states`` holds the weights and both optimiser moments."""

    side: TrainingStats
    network: Network
    states: np.ndarray
    pace: StepParams
    steps_before: int
    epochs: int
    seed: tuple[int, ...]
    shuffler: _ShuffleCache

    def on_shard(self, x: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        network, states = self.network, self.states.copy()
        n_val = len(x) // 10 if network.settings.early_stopping else 0
        with np.errstate(over="ignore", invalid="ignore"):
            first_epoch, rng = self.shuffler.first_epoch(x, targets, n_val, self.seed)
            epoch_losses = network.train_from(
                states[0], first_epoch, self.pace, rng, states[1:], self.steps_before
            )
            *_, loss = islice(epoch_losses, self.epochs)
            if n_val:
                loss = (
                    network.total_loss(
                        network.predict(states[0], x[:n_val]), targets[:n_val]
                    )
                    / n_val
                )
            shard_weight = len(x) / self.side.n_rows
            return [shard_weight * states, shard_weight * loss]

    def conclude(
        self, states: np.ndarray, losses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each model's averaged state and mean loss."""
        return states.swapaxes(0, 1), losses


@dataclass
class _TrainingRun:
    """Training progress of one model: the ``best`` checkpoint and the averaged ``state`` from the latest pass."""

    best: NetworkModel
    state: np.ndarray
    pace: StepParams
    patience: float
    best_loss: float = math.inf
    best_epochs: int = 0
    epochs: int = 0
    stalls: int = 0
    rate_cuts: int = 0

    @property
    def settings(self) -> NetworkSettings:
        return self.best.network.settings

    def goes_on(self) -> bool:
        return self.epochs < self.settings.max_epochs and self.stalls < self.patience

    def record(self, epochs: int, state: np.ndarray, loss: float) -> None:
        """Record the result of a pass, rolling back to the best weights if it diverged."""
        if not np.isfinite(state).all():
            state = _init_optimiser_state(self.best.weights)
            loss = math.inf
        baseline_loss = (
            math.log(self.best.network.n_outputs)
            if self.best.network.classifies
            else 0.5
        )
        min_delta = baseline_loss * (
            _LEAST_HELD_ASIDE_PROGRESS
            if self.settings.early_stopping
            else _LEAST_PROGRESS
        )
        self.stalls = 0 if loss < self.best_loss - min_delta else self.stalls + 1
        if (
            self.stalls == self.patience
            and self.settings.optimiser == "sgd"
            and self.rate_cuts < _RATE_CUTS
        ):
            self.pace, self.rate_cuts, self.stalls = (
                self.pace._replace(rate=self.pace.rate / 5),
                self.rate_cuts + 1,
                0,
            )
        self.state, self.epochs = state, self.epochs + epochs
        if loss < self.best_loss:
            self.best, self.best_loss, self.best_epochs = (
                self.best._replace(weights=state[0].copy()),
                loss,
                self.epochs,
            )


def _init_optimiser_state(weights: np.ndarray) -> np.ndarray:
    """Stack the weights with two zero-initialised optimiser moments."""
    return np.pad(weights[None], ((0, 2), (0, 0)))


def _stack_runs(runs: Sequence[_TrainingRun]) -> list[list[_TrainingRun]]:
    """Group runs that differ only in their L2 penalty so that they can share mini-batches."""
    stacks = {}
    for run in runs:
        stacks.setdefault(
            (run.best.side.fold, repr(replace(run.settings, l2=0))), []
        ).append(run)
    return list(stacks.values())
