"""Vectorised application of BPE merges to a batch of fragments.

Each fragment repeatedly merges its lowest-ranked adjacent pair, with ties going to the leftmost. Fragments
of equal length are stacked into a matrix and merged together. Each is then one symbol shorter and joins
the matrix for that length, so one sweep from the longest length to the shortest processes all fragments.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np

from tickfold.llm.text import GOLDEN_RATIO_64, lengths_to_offsets, expand_spans

# The sweep is quadratic in fragment length, so longer fragments use an equivalent heap-based algorithm.
_LONGEST_SWEPT = 128


class MergeRules:
    """BPE rules as (left id, right id, merged id), in rank order. For duplicate pairs, the last rule applies."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = np.array([merged for *_, merged in rules], np.int32)
        self._no_rank = len(rules)
        # Also store the ranks in a linear-probing hash table, sparse enough that most lookups need one probe.
        bits = (8 * len(rules) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(2**bits + len(rules), -1)
        self._ranks = np.full(len(self._keys), self._no_rank, np.int32)
        for (key, rank), slot in zip(
            self._rank_of.items(),
            self._slots(np.fromiter(self._rank_of, np.int64)).tolist(),
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._ranks[slot] = key, rank

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the fragments delimited by ``offsets`` and return their concatenated ids and new offsets."""
        symbols = symbols.astype(np.int32)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        n_ids = lengths.copy()
        for i in np.flatnonzero(lengths > _LONGEST_SWEPT):
            ids = self._merge_long(symbols[starts[i] : offsets[i + 1]])
            symbols[starts[i] : starts[i] + len(ids)], n_ids[i] = ids, len(ids)

        max_len = int(lengths[lengths <= _LONGEST_SWEPT].max(initial=0))
        active, rows, ranks = (
            np.empty(0, np.intp),
            np.empty((0, max_len), np.int32),
            np.empty((0, max_len), np.int32),
        )
        for width in range(max_len, 0, -1):
            if len(incoming := np.flatnonzero(lengths == width)):
                new_rows = symbols[starts[incoming, None] + np.arange(width)]
                new_ranks = np.full(new_rows.shape, self._no_rank, np.int32)
                new_ranks[:, :-1] = self._ranks_of(new_rows[:, :-1], new_rows[:, 1:])
                active, rows, ranks = map(
                    np.concatenate,
                    zip((active, rows, ranks), (incoming, new_rows, new_ranks)),
                )
            cols = ranks.argmin(axis=1)
            done = ranks.ravel()[width * np.arange(len(cols)) + cols] == self._no_rank
            (
                symbols[starts[active[done], None] + np.arange(width)],
                n_ids[active[done]],
            ) = (rows[done], width)
            active, rows, ranks, cols = (
                values.compress(~done, axis=0) for values in (active, rows, ranks, cols)
            )
            rows, ranks = self._merge_at(rows, ranks, cols)
        return symbols[expand_spans(starts, n_ids)], lengths_to_offsets(n_ids)

    def _merge_at(
        self, rows: np.ndarray, ranks: np.ndarray, cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at ``cols`` in each row. ``ranks`` holds adjacent-pair ranks; the last column is unranked."""
        (n_rows, width), rows, ranks = rows.shape, rows.ravel(), ranks.ravel()
        pos = width * np.arange(n_rows) + cols
        rows[pos], ranks[pos] = self._merged[ranks[pos]], self._no_rank
        rows = np.delete(rows, pos + 1)
        ranks = np.delete(ranks, pos + 1)
        pos = pos - np.arange(n_rows)
        changed = np.concatenate([pos[cols > 0] - 1, pos[cols < width - 2]])
        ranks[changed] = self._ranks_of(rows[changed], rows[changed + 1])
        return rows.reshape(n_rows, width - 1), ranks.reshape(n_rows, width - 1)

    def _merge_long(self, fragment: np.ndarray) -> list[int]:
        """Merge one fragment using a linked list and a min-heap of pairs, skipping stale heap entries."""
        positions = np.arange(len(fragment) + 1, dtype=np.int32)
        symbols, prev_pos, next_pos = map(
            memoryview,
            (np.append(fragment, np.int32(-1)), positions - 1, positions + 1),
        )
        ranks = self._ranks_of(fragment[:-1], fragment[1:]).astype(np.int64)
        heap = np.sort((ranks << 32 | positions[:-2])[ranks < self._no_rank]).tolist()

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if pos >= 0
                else None
            )

        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if get_rank(pos) == rank:
                removed = next_pos[pos]
                symbols[pos], symbols[removed] = self._merged.item(rank), -1
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                for changed in (prev_pos[pos], pos):
                    if (rank := get_rank(changed)) is not None:
                        heapq.heappush(heap, rank << 32 | changed)
        return [symbol for symbol in symbols if symbol >= 0]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        probing = np.flatnonzero(self._holds_another(slots, keys))
        while len(probing):
            slots[probing] += 1
            probing = probing[self._holds_another(slots[probing], keys[probing])]
        return self._ranks.take(slots).reshape(left.shape)

    def _holds_another(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        stored_keys = self._keys.take(slots)
        return (stored_keys != keys) & (stored_keys >= 0)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> self._shift).view(np.int64)
