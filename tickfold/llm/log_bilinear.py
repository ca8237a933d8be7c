"""NumPy implementation of a log-bilinear trigram model with a class-factored softmax (Botha and Blunsom, 2014).

The embeddings of the two preceding symbols are projected through position-specific matrices and summed
into a predicted vector. One softmax over groups (word classes) and another over the members of a group
score their embeddings against that vector, offset by their log unigram probabilities. Both are small, so
probabilities are normalised exactly and nothing is quadratic in the vocabulary size. Each symbol has
separate context and target embeddings. Each embedding is the sum of a symbol vector and a suffix vector,
so rare words share parameters with morphologically similar ones.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tickfold.llm.text import lengths_to_offsets, expand_spans

# End-of-text symbol. It also pads the context at the start of the next text.
END = 0
# A bunch is a block of tokens from one group that share noise samples. The sample count is per softmax level.
_TOKENS_PER_BUNCH, _NOISE_SAMPLES = 32, 8
_MIN_STEPS = 48
# Maximum bunches per optimiser step, and per chunk within a step. Chunks are sized to fit in the CPU cache.
_BUNCHES_PER_STEP, _BUNCHES_AT_ONCE = 8192, 64
# Dot products per scoring batch, sized to fit in the CPU cache.
_SCORES_PER_BATCH = 2**17
# A float32 sum of exponentials within this range is unaffected by overflow or underflow.
_SAFE_EXP_SUM_RANGE = 1e-20, 1e30
_LEARNING_RATE = 0.04
# Precision of the Gaussian prior (L2 penalty) on embeddings and biases. It only matters for rare symbols.
_PRIOR = 30.0


class SymbolTable(NamedTuple):
    """Per-symbol unigram frequency (``share``), suffix id (``ending``) and ``group``.

    Group ``g`` is ``members[bounds[g]:bounds[g + 1]]``. Biases have one row per symbol, followed by one per
    group. Embeddings have the same rows, followed by one context row per symbol.
    """

    share: np.ndarray
    ending: np.ndarray
    group: np.ndarray
    members: np.ndarray
    bounds: np.ndarray

    @classmethod
    def grouped(cls, share: np.ndarray, ending: np.ndarray) -> SymbolTable:
        """Bin symbols by frequency so that the most frequent groups are the smallest."""
        members = np.argsort(-share, kind="stable")
        group = np.empty(len(share), np.uint16)
        cumulative = np.cumulative_sum(np.sqrt(share[members]), include_initial=True)
        bins = (cumulative[:-1] / cumulative[-1] * math.sqrt(len(share)) / 2).astype(
            int
        )
        _, group[members], sizes = np.unique(
            bins, return_inverse=True, return_counts=True
        )
        return cls(share, ending, group, members, lengths_to_offsets(sizes))

    @property
    def n_targets(self) -> int:
        """The number of target rows (symbols and groups), which precede the context rows."""
        return len(self.share) + len(self.bounds) - 1

    def line_endings(self) -> np.ndarray:
        """Return the suffix vector index for each embedding row. All groups share index 0."""
        return np.concatenate(
            [
                2 * self.ending + 1,
                np.zeros(len(self.bounds) - 1, int),
                2 * self.ending + 2,
            ]
        )

    def by_group(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort ``symbols`` by group, and the count per group."""
        groups = self.group[symbols]
        return np.argsort(groups, kind="stable"), np.bincount(
            groups, minlength=len(self.bounds) - 1
        )

    def contrasts(self, groups: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return each group's row index, followed by the row indices of its noise samples.

        Noise is sampled by unigram frequency, first from the group's members and then from all groups.
        """
        cdf = np.cumulative_sum(self.share[self.members], include_initial=True)
        low = cdf[self.bounds[groups], None]
        high = cdf[self.bounds[groups + 1], None]
        u_member, u_group = rng.random((2, len(groups), _NOISE_SAMPLES))
        noise = self.members[
            np.searchsorted(
                cdf[1:-1], [low + (high - low) * u_member, cdf[-1] * u_group]
            )
        ]
        return np.column_stack(
            [
                len(self.share) + groups,
                noise[0],
                len(self.share) + self.group[noise[1]].astype(int),
            ]
        )


def initial_weights(
    symbols: SymbolTable, dimensions: int, seed: int
) -> list[np.ndarray]:
    """Initialise symbol vectors, suffix vectors, biases and both position matrices close to the unigram model."""
    rng = np.random.default_rng(seed)
    suffix_ids = symbols.line_endings()
    positions = np.tile(np.eye(dimensions), (2, 1)) / 2 + rng.normal(
        0, 0.05, (2 * dimensions, dimensions)
    )
    # A suffix's context and target vectors start equal, so the model quickly learns which suffixes co-occur.
    suffixes = np.repeat(
        rng.normal(0, 0.07, (symbols.ending.max() + 2, dimensions)), 2, axis=0
    )[1:]
    weights = (
        rng.normal(0, 0.01, (len(suffix_ids), dimensions)),
        suffixes,
        np.zeros(symbols.n_targets),
        positions,
    )
    return [param.astype(np.float32) for param in weights]


def trigrams(tokens: np.ndarray) -> np.ndarray:
    """Return a (previous, second previous, current) row for each token in a concatenation of complete texts."""
    prev = np.roll(tokens, 1)
    return np.column_stack(
        [prev, np.where(prev == END, prev, np.roll(prev, 1)), tokens]
    )


def embeddings(weights: list[np.ndarray], symbols: SymbolTable) -> np.ndarray:
    """Return the embedding table: target symbols, then groups, then context symbols."""
    return weights[0] + weights[1].take(symbols.line_endings(), axis=0)


def compute_nce_gradients(
    weights: list[np.ndarray],
    symbols: SymbolTable,
    bunches: np.ndarray,
    loss_scale: np.ndarray,
    contrasts: np.ndarray,
) -> list[np.ndarray]:
    """Compute the gradients of the noise-contrastive estimation (NCE) loss for symbols and their groups.

    ``bunches`` holds :func:`trigrams` indexed by bunch and token, ``loss_scale`` each token's weight in the
    loss, and ``contrasts`` the :meth:`SymbolTable.contrasts` of each bunch.
    """
    table, biases, positions = embeddings(weights, symbols), *weights[2:]
    grad_embedding, grad_suffix, grad_bias, grad_position = map(np.zeros_like, weights)

    def nce_posterior(scores: np.ndarray) -> np.ndarray:
        odds = np.exp(scores.clip(-30, 30, out=scores), out=scores)
        return np.divide(odds, odds + contrasts.shape[1] // 2, out=odds)

    for chunk in (
        slice(start, start + _BUNCHES_AT_ONCE)
        for start in range(0, len(bunches), _BUNCHES_AT_ONCE)
    ):
        inputs = bunches[chunk, :, :2].astype(int)
        targets = bunches[chunk, :, 2].astype(int)
        shared = contrasts[chunk]
        inputs += symbols.n_targets
        context_emb = table.take(inputs, axis=0).reshape(targets.size, -1)
        target_emb = table.take(targets, axis=0)
        shared_emb = table.take(shared, axis=0)
        pred = (context_emb @ positions).reshape(target_emb.shape)
        target_err = (
            nce_posterior(np.einsum("btd,btd->bt", pred, target_emb) + biases[targets])
            - 1
        ) * loss_scale[chunk]
        shared_err = nce_posterior(shared_emb @ pred.mT + biases[shared][..., None])
        shared_err[:, 0] -= 1
        shared_err *= loss_scale[chunk, None]

        grad_pred = (
            shared_err.mT @ shared_emb + target_err[..., None] * target_emb
        ).reshape(targets.size, -1)
        grad_position += context_emb.T @ grad_pred
        _scatter_add_rows(grad_embedding, inputs, grad_pred @ positions.T)
        _scatter_add_rows(grad_embedding, targets, target_err[..., None] * pred)
        _scatter_add_rows(grad_embedding, shared, shared_err @ pred)
        np.add.at(grad_bias, targets.ravel(), target_err.ravel())
        np.add.at(grad_bias, shared.ravel(), shared_err.sum(axis=2).ravel())
    _scatter_add_rows(grad_suffix, symbols.line_endings(), grad_embedding)
    return [grad_embedding, grad_suffix, grad_bias, grad_position]


def descend(
    weights: list[np.ndarray],
    symbols: SymbolTable,
    tokens: np.ndarray,
    progress: tuple[float, float],
    rng: np.random.Generator,
) -> None:
    """Update ``weights`` in place with one epoch of Adam over ``tokens``, a concatenation of complete texts.

    The learning rate decays linearly to 0 over the whole training run. ``progress`` gives the start and
    end of this epoch as fractions of that run.
    """
    # Assign each group's tokens to its bunches round-robin, so that a bunch covers many texts.
    (order, sizes), ngrams = symbols.by_group(tokens), trigrams(tokens)
    n_bunches = -(-sizes // _TOKENS_PER_BUNCH)
    indices = np.full(n_bunches.sum() * _TOKENS_PER_BUNCH, -1, np.int32)
    starts = lengths_to_offsets(n_bunches) * _TOKENS_PER_BUNCH
    indices[expand_spans(starts[:-1], sizes)] = order
    indices = np.vstack(
        [
            indices[start:end].reshape(_TOKENS_PER_BUNCH, -1).T
            for start, end in pairwise(starts)
        ]
    )
    groups = np.repeat(np.arange(len(sizes)), n_bunches)

    n_steps = min(
        max(math.ceil(len(indices) / _BUNCHES_PER_STEP), _MIN_STEPS), len(indices)
    )
    means, mean_squares = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    lr_schedule = _LEARNING_RATE * (1 - np.linspace(*progress, n_steps, endpoint=False))
    scale = n_steps / len(tokens)
    for step, (batch, lr) in enumerate(
        zip(np.array_split(rng.permutation(len(indices)), n_steps), lr_schedule), 1
    ):
        loss_scale = np.float32(scale) * (indices[batch] >= 0)
        contrasts = symbols.contrasts(groups[batch], rng)
        gradients = compute_nce_gradients(
            weights, symbols, ngrams.take(indices[batch], axis=0), loss_scale, contrasts
        )
        for param, gradient in zip(weights[:-1], gradients):
            gradient += float(_PRIOR / symbols.share.sum()) * param
        for param, gradient, mean, mean_square in zip(
            weights, gradients, means, mean_squares
        ):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            param -= (
                float(lr / (1 - 0.9**step))
                * mean
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 0.3 * scale)
            )


class NormalisedModel:
    """Computes exact probabilities from batched dot products with all groups and with one group's members.

    Context embeddings are projected through both position matrices up front, so a prediction is the sum of
    two rows. Its last column is a constant 1 that multiplies each target's bias plus log unigram probability.
    Since exp(a + b) = exp(a) * exp(b), the normaliser over groups needs only two precomputed rows.
    """

    def __init__(self, weights: list[np.ndarray], symbols: SymbolTable):
        targets, contexts = np.split(embeddings(weights, symbols), [symbols.n_targets])
        group_totals = np.bincount(symbols.group, symbols.share)
        unigram_probs = np.append(
            symbols.share / group_totals[symbols.group],
            group_totals / group_totals.sum(),
        )
        self._symbols = symbols
        self._targets = np.column_stack(
            [targets, weights[2] + np.log(unigram_probs)]
        ).astype(np.float32)
        self._by_position = [
            np.pad(contexts @ matrix, ((0, 0), (0, 1)), constant_values=0.5).astype(
                np.float32
            )
            for matrix in np.split(weights[3], 2)
        ]
        self._groups = self._targets[len(symbols.share) :]
        self._factors = np.stack(self._by_position) @ self._groups.T
        self._largest = self._factors.max(axis=2)
        self._factors -= self._largest[..., None]
        np.exp(self._factors, out=self._factors)

    def log10_chances(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a concatenation of complete texts."""
        symbols, (order, sizes), log_probs = (
            self._symbols,
            self._symbols.by_group(tokens),
            np.empty(len(tokens)),
        )
        prev1, prev2, current = (
            column.take(order).astype(int) for column in trigrams(tokens).T
        )
        groups, (prev1_proj, prev2_proj) = self._groups, self._by_position
        buffer = np.empty(_SCORES_PER_BATCH + len(self._targets), np.float32)
        for group, (start, end) in enumerate(
            pairwise(lengths_to_offsets(sizes).tolist())
        ):
            members = self._targets[
                symbols.members[symbols.bounds[group] : symbols.bounds[group + 1]]
            ]
            batch_size = math.ceil(_SCORES_PER_BATCH / max(len(members), len(groups)))
            for batch in (
                slice(offset, min(offset + batch_size, end))
                for offset in range(start, end, batch_size)
            ):
                pred = prev1_proj.take(prev1[batch], axis=0) + prev2_proj.take(
                    prev2[batch], axis=0
                )
                logits = (
                    np.vecdot(pred, self._targets.take(current[batch], axis=0))
                    + pred @ groups[group]
                )
                sum_exp = np.vecdot(
                    self._factors[0].take(prev1[batch], 0),
                    self._factors[1].take(prev2[batch], 0),
                )
                if sum_exp.min() > _SAFE_EXP_SUM_RANGE[0]:
                    group_log_norm = (
                        np.log(sum_exp)
                        + self._largest[0, prev1[batch]]
                        + self._largest[1, prev2[batch]]
                    )
                else:
                    group_log_norm = _log_sum_exp(groups, pred, buffer)
                log_probs[order[batch]] = (
                    logits - group_log_norm - _log_sum_exp(members, pred, buffer)
                )
        return log_probs / math.log(10)


def _log_sum_exp(
    targets: np.ndarray, pred: np.ndarray, buffer: np.ndarray
) -> np.ndarray:
    """Return the log-sum-exp of each prediction's dot products with ``targets``, using ``buffer`` as scratch space.

    NCE training keeps the sums near 1, so the maximum is only subtracted when a sum is outside the safe range.
    """
    scores = np.matmul(
        targets,
        pred.T,
        out=buffer[: len(targets) * len(pred)].reshape(len(targets), -1),
    )
    with np.errstate(over="ignore"):
        sum_exp = np.ones(len(targets), np.float32) @ np.exp(scores, out=scores)
    if (
        _SAFE_EXP_SUM_RANGE[0] < sum_exp.min()
        and sum_exp.max() < _SAFE_EXP_SUM_RANGE[1]
    ):
        return np.log(sum_exp)
    max_scores = np.matmul(targets, pred.T, out=scores).max(axis=0)
    return max_scores + np.log(np.exp(scores - max_scores).sum(axis=0))


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add ``values`` to the given rows in place. Where possible, a complex view updates two columns at once."""
    if table.shape[1] % 2 == 0:
        table, values = (
            array.view(np.result_type(array, np.complex64)) for array in (table, values)
        )
    flat_indices = row_indices.reshape(-1, 1) * table.shape[1] + np.arange(
        table.shape[1]
    )
    np.add.at(table.reshape(-1, copy=False), flat_indices.ravel(), values.ravel())
