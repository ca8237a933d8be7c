"""A feed-forward network's forward pass and mini-batch updates on one bounded block of rows.

MLlib's perceptron cannot do regression and offers no choice of activation, optimiser or penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

_ACTIVATIONS = ("relu", "tanh", "logistic")
# Default initial learning rates, suited to standardised inputs and targets.
_LEARNING_RATES = {"adam": 0.001, "sgd": 0.02}
# Decay rates for the first and second moments of the gradient (Adam's beta1 and beta2).
_MOMENTUM, _ADAM_MEMORY = 0.9, 0.999
# A step runs many operations on small arrays, so avoid converting a Python scalar for each one.
_ZERO, _HALF, _ONE = (np.array(number, np.float32) for number in (0, 0.5, 1))
# Weights and moments that get no gradient from the data, such as those of a constant input, decay into subnormal
# floats, which are many times slower to compute with. Negligible values are periodically flushed to zero.
_NEGLIGIBLE, _STEPS_PER_FLUSH = 1e-30, 64
# Number of float32 values per cache line. Arithmetic is fastest on cache-aligned arrays.
_CACHE_LINE_FLOATS = 16
# Minimum number of first-layer activations at which padding a batch to whole cache lines is worth the copy.
_LEAST_PADDED = 2048

_Layers = list[tuple[np.ndarray, np.ndarray]]


class StepParams(NamedTuple):
    """Learning rate and L2 strength, given as scalars or as one value per network in a stack."""

    rate: float | Sequence[float]
    l2: float | Sequence[float]


class EpochData(NamedTuple):
    """Inputs and targets as float32, in the row order of one epoch."""

    x: np.ndarray
    targets: np.ndarray

    @classmethod
    def first(
        cls, x: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> EpochData:
        """Cast standardised rows to float32 and shuffle them for the first epoch."""
        return cls(_single(x), targets.astype(np.float32)).shuffled(rng)

    def shuffled(self, rng: np.random.Generator) -> EpochData:
        """Return a copy with the rows in a new random order."""
        order = rng.permutation(len(self.x))
        return EpochData(self.x.take(order, axis=0), self.targets.take(order, axis=0))


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        optimiser: 'adam', or 'sgd' with momentum and a learning rate that is reduced on plateaus.
        l2: The L2 regularisation strength, applied per mini-batch.
        early_stopping: Monitor progress on a validation set of 10% of the training rows
            instead of on the training loss.
    """

    hidden: tuple[int, ...] = (100,)
    activation: str = "relu"
    optimiser: str = "adam"
    l2: float = 0.0001
    learning_rate: float | None = None
    max_epochs: int = 200
    batch_size: int = 200
    early_stopping: bool = False

    def __post_init__(self):
        if self.activation not in _ACTIVATIONS or self.optimiser not in _LEARNING_RATES:
            raise ValueError(f"unknown activation or optimiser in {self}")
        if self.max_epochs < 1 or self.batch_size < 1:
            raise ValueError("a network needs at least one epoch and one row per batch")

    def initial_pace(self) -> StepParams:
        """Return the initial learning rate and L2 strength."""
        return StepParams(
            self.learning_rate or _LEARNING_RATES[self.optimiser], self.l2
        )


@dataclass(frozen=True)
class Network:
    """An architecture whose weights are one flat vector, so that Spark can average them.

    Classifiers use a softmax output and one-hot targets; regressors use a linear output and squared
    error. Internally, activations have shape (units, samples). Weights may have a leading axis for
    a stack of networks trained on the same batches, in which case the results have that axis too.
    """

    settings: NetworkSettings
    n_inputs: int
    n_outputs: int
    classifies: bool

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Sample weights using Glorot uniform initialisation."""
        parts = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) * np.sqrt(6 / (n_in + n_out))
            for n_in, n_out in self._sizes()
        ]
        return np.concatenate(parts).astype(np.float32)

    def predict(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Predict class probabilities or regression values, with one column per output."""
        activations = _single(x).T
        for depth, (matrix, bias) in enumerate(self._layers(weights)):
            if depth:
                _activate(self.settings.activation, activations)
            activations = matrix @ activations
            activations += bias
        return (_softmax(activations) if self.classifies else activations).mT.astype(
            float
        )

    def total_loss(self, outputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the summed cross-entropy (classification) or half squared error (regression)."""
        if self.classifies:
            return -np.log(np.einsum("...rc,rc->...r", outputs, targets) + 1e-30).sum(
                axis=-1
            )
        return ((outputs - targets) ** 2).sum(axis=(-2, -1)) / 2

    def train(
        self,
        weights: np.ndarray,
        x: np.ndarray,
        targets: np.ndarray,
        pace: StepParams,
        rng: np.random.Generator,
        moments: np.ndarray | None = None,
        steps_before: int = 0,
    ) -> Iterator[np.ndarray]:
        """Train one shuffled epoch per iteration, updating ``weights`` in place and yielding the mean training loss.

        If given, ``moments`` holds the optimiser's first and second moments after ``steps_before`` steps.
        Training resumes from that state and updates it in place.
        """
        yield from self.train_from(
            weights, EpochData.first(x, targets, rng), pace, rng, moments, steps_before
        )

    def train_from(
        self,
        weights: np.ndarray,
        epoch: EpochData,
        pace: StepParams,
        rng: np.random.Generator,
        moments: np.ndarray | None = None,
        steps_before: int = 0,
    ) -> Iterator[np.ndarray]:
        """Train as in :meth:`train`, starting from ``epoch``, which is not modified and can be shared across networks."""
        n_rows = len(epoch.x)
        batch_size = math.ceil(n_rows / math.ceil(n_rows / self.settings.batch_size))
        batches = [
            slice(start, min(start + batch_size, n_rows))
            for start in range(0, n_rows, batch_size)
        ]
        order = self._training_order(weights.shape[-1])
        optimiser = _Optimiser(self, weights.take(order, axis=-1), pace, steps_before)
        inverse_order = np.argsort(order)
        if moments is not None:
            optimiser.velocity[...], optimiser.energy[...] = moments.take(
                order, axis=-1
            )
        buffers_by_size = {
            size: _BatchBuffers(self, optimiser, size)
            for size in {batch_size, n_rows - batches[-1].start}
        }
        outputs = np.empty((*weights.shape[:-1], self.n_outputs, n_rows), weights.dtype)
        while True:
            x, targets = epoch
            for batch in batches:
                buffers = buffers_by_size[batch.stop - batch.start]
                outputs[..., batch] = buffers.backward(x[batch], targets[batch])
                optimiser.step(buffers.n_rows)
            weights[...] = optimiser.weights.take(inverse_order, axis=-1)
            if moments is not None:
                moments[...] = np.take(
                    [optimiser.velocity, optimiser.energy], inverse_order, axis=-1
                )
            yield self.total_loss(outputs.mT, targets) / n_rows
            epoch = epoch.shuffled(rng)

    def _sizes(self) -> list[tuple[int, int]]:
        return list(pairwise((self.n_inputs, *self.settings.hidden, self.n_outputs)))

    def _layers(self, flat: np.ndarray) -> _Layers:
        """Split a flat vector into views of each layer's weight matrix and bias."""
        layers = []
        for n_in, n_out in self._sizes():
            matrix, bias, flat = np.split(
                flat, [n_in * n_out, (n_in + 1) * n_out], axis=-1
            )
            layers.append((matrix.reshape(*bias.shape, n_in), bias[..., None]))
        return layers

    def _training_order(self, n_weights: int) -> np.ndarray:
        """Return the weight permutation that makes the first layer's bias the last column of its matrix."""
        order = np.arange(n_weights)
        augmented = np.hstack(self._layers(order)[0])
        order[: augmented.size] = augmented.ravel()
        return order

    def _training_layers(self, flat: np.ndarray) -> tuple[np.ndarray, _Layers]:
        """Split a vector in training order into views of the augmented first layer and each layer's matrix and bias."""
        n_in, n_out = self._sizes()[0]
        augmented = flat[..., : (n_in + 1) * n_out].reshape(
            *flat.shape[:-1], n_out, n_in + 1
        )
        return augmented, [
            (augmented[..., :-1], augmented[..., -1:]),
            *self._layers(flat)[1:],
        ]


class _Optimiser:
    """Optimiser state: the weights in training order, their gradient, and its first and second moments."""

    def __init__(
        self, network: Network, weights: np.ndarray, pace: StepParams, steps_before: int
    ):
        arrays = (_aligned_zeros(weights.shape, weights.dtype) for _ in range(6))
        (
            self.weights,
            self.gradient,
            self.velocity,
            self.energy,
            self._decay,
            self._spare,
        ) = arrays
        rate, l2 = (np.asarray(value, np.float32) for value in pace)
        self.weights[...], self._decay[...] = weights, l2[..., None]
        for _, bias in network._training_layers(self._decay)[1]:
            bias[...] = 0
        self._rate = rate[:, None] if rate.ndim else rate
        self._count = steps_before
        self._adapts = network.settings.optimiser == "adam"
        self._constants = [
            np.array(number, weights.dtype)
            for number in (_MOMENTUM, _ADAM_MEMORY, 1e-7)
        ]

    def step(self, n_rows: np.ndarray) -> None:
        """Update the weights from the gradient of the loss summed over ``n_rows`` rows. Overwrites ``gradient``.

        Adam divides the momentum step by the running root mean square of the gradient (Kingma and Ba, 2015).
        """
        weights = self.weights
        gradient = self.gradient
        velocity = self.velocity
        second_moment = self.energy
        scratch, (beta1, beta2, epsilon) = self._spare, self._constants
        self._count = count = self._count + 1
        gradient += np.multiply(self._decay, weights, scratch)
        gradient /= n_rows
        velocity *= beta1
        velocity += gradient
        step = np.multiply(self._rate, velocity, scratch)
        if self._adapts:
            second_moment *= beta2
            second_moment += np.multiply(gradient, gradient, gradient)
            step *= (
                (1 - _MOMENTUM)
                / (1 - _MOMENTUM**count)
                * ((1 - _ADAM_MEMORY**count) / (1 - _ADAM_MEMORY)) ** 0.5
            )
            step /= np.add(np.sqrt(second_moment, gradient), epsilon, gradient)
        weights -= step
        if count % _STEPS_PER_FLUSH == 0:
            for values in (weights, velocity, second_moment):
                np.putmask(values, np.abs(values, scratch) < _NEGLIGIBLE, 0)


class _BatchBuffers:
    """Preallocated activation and error buffers, reused across mini-batches of ``n_rows`` rows.

    Unless it is small, a batch is copied into a padded buffer with a final row of ones, so that the first
    layer and its bias need only one fast matrix multiplication.
    """

    def __init__(self, network: Network, optimiser: _Optimiser, n_rows: int):
        self._activation = network.settings.activation
        self._classifies = network.classifies
        self._joined, layers = network._training_layers(optimiser.weights)
        gradients = network._training_layers(optimiser.gradient)[1]
        dtype = optimiser.weights.dtype
        self._pads = (
            len(layers) > 1 and self._joined.shape[-2] * n_rows >= _LEAST_PADDED
        )
        width = (
            _CACHE_LINE_FLOATS * math.ceil(n_rows / _CACHE_LINE_FLOATS)
            if self._pads
            else n_rows
        )
        self._inputs = _aligned_zeros((network.n_inputs + 1, width), dtype)
        self._inputs[-1], self._ones = 1, np.ones((n_rows, 1), np.float32)
        self.n_rows = np.array(n_rows, np.float32)
        self._rooms = []
        for depth, ((matrix, bias), layer_gradients) in enumerate(
            zip(layers, gradients)
        ):
            shape = (*bias.shape[:-1], n_rows if depth else width)
            activations, error, zeros = (_aligned_zeros(shape, dtype) for _ in range(3))
            unpadded = activations[..., :n_rows], error[..., :n_rows]
            self._rooms.append(
                _LayerBuffers(
                    matrix, bias, *layer_gradients, *unpadded, activations, error, zeros
                )
            )

    def backward(self, x: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Run the forward and backward passes, writing the gradient of the batch's summed loss to the optimiser.

        The returned outputs are overwritten by the next call.
        """
        first, last = self._rooms[0], self._rooms[-1]
        np.subtract(self._forward(x), targets.T, last.error)
        for layer, previous in pairwise(reversed(self._rooms)):
            np.matmul(layer.error, previous.signal.mT, layer.matrix_slope)
            np.matmul(layer.error, self._ones, layer.bias_slope)
            derivative = _activation_derivative(
                self._activation, previous.padded_signal, previous.padded_error
            )
            # For a single unit, element-wise multiplication is equivalent to matmul and faster.
            (np.multiply if layer.error.shape[-2] == 1 else np.matmul)(
                layer.matrix.mT, layer.error, previous.error
            )
            np.multiply(previous.padded_error, derivative, previous.padded_error)
        np.matmul(first.error, x, first.matrix_slope)
        np.matmul(first.error, self._ones, first.bias_slope)
        return last.signal

    def _forward(self, x: np.ndarray) -> np.ndarray:
        first, last = self._rooms[0], self._rooms[-1]
        if self._pads:
            self._inputs[:-1, : len(x)] = x.T
            np.matmul(self._joined, self._inputs, first.padded_signal)
        else:
            np.add(
                np.matmul(np.ascontiguousarray(first.matrix), x.T, first.signal),
                first.bias,
                first.signal,
            )
        for previous, layer in pairwise(self._rooms):
            _activate(self._activation, previous.padded_signal, previous.zeros)
            np.add(
                np.matmul(layer.matrix, previous.signal, layer.signal),
                layer.bias,
                layer.signal,
            )
        return _softmax(last.signal) if self._classifies else last.signal


class _LayerBuffers(NamedTuple):
    """Buffers for one layer. ``signal`` and ``error`` are views of the padded arrays; padding never affects results."""

    matrix: np.ndarray
    bias: np.ndarray
    matrix_slope: np.ndarray
    bias_slope: np.ndarray
    signal: np.ndarray
    error: np.ndarray
    padded_signal: np.ndarray
    padded_error: np.ndarray
    zeros: np.ndarray


def _activate(activation: str, z: np.ndarray, zeros: np.ndarray = _ZERO) -> None:
    """Apply an activation in place. ReLU is faster with ``zeros`` of the same shape as ``z`` than with a scalar."""
    if activation == "relu":
        np.maximum(z, zeros, out=z)
    elif activation == "tanh":
        np.tanh(z, z)
    else:
        np.tanh(np.multiply(z, _HALF, z), z)
        np.add(np.multiply(z, _HALF, z), _HALF, z)


def _activation_derivative(
    activation: str, output: np.ndarray, scratch: np.ndarray
) -> np.ndarray:
    """Compute an activation's derivative from its ``output``. Both arrays may be overwritten."""
    if activation == "relu":
        return output > _ZERO
    if activation == "tanh":
        return np.subtract(_ONE, np.multiply(output, output, output), output)
    return np.subtract(output, np.multiply(output, output, scratch), output)


def _softmax(z: np.ndarray) -> np.ndarray:
    """Convert each column of logits to probabilities in place."""
    z -= np.maximum.reduce(z, axis=-2, keepdims=True)
    z /= np.add.reduce(np.exp(z, z), axis=-2, keepdims=True)
    return z


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zero-filled array aligned to a cache line."""
    size = math.prod(shape)
    buffer = np.zeros(size + _CACHE_LINE_FLOATS, dtype)
    start = -(buffer.ctypes.data // buffer.itemsize) % _CACHE_LINE_FLOATS
    return buffer[start : start + size].reshape(shape)


def _single(x: np.ndarray) -> np.ndarray:
    """Cast standardised inputs to float32, clipping extreme values to prevent overflow."""
    return np.clip(x, -1e6, 1e6).astype(np.float32)
