"""Bit packing of several integers into one 64-bit word, so that a single addition updates all of them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class BitPacking:
    """A layout that packs integer ``fields``, whose sums stay within their ``limits``, into as few words as needed.

    A cumulative sum may overflow from one field into the next, but differences of such sums are still exact.
    """

    def __init__(self, fields: Sequence[np.ndarray], limits: Sequence[int]):
        self._fields, word, shift = [], 0, 0
        for field, limit in zip(fields, limits):
            width = 64 if np.min(field) < 0 else int(limit).bit_length()
            if shift and shift + width > 63:
                word, shift = word + 1, 0
            self._fields.append((word, shift, width))
            shift += width
        self._topmost = {word: index for index, (word, _, _) in enumerate(self._fields)}

    def words(self, fields: Sequence[np.ndarray]) -> np.ndarray:
        """Pack the fields into an array with one row per word. Any field except the first may be a scalar."""
        words = np.zeros((len(self._topmost), len(fields[0])), np.int64)
        for field, (word, shift, _) in zip(fields, self._fields):
            words[word] += field << shift
        return words

    def line(self, words: Sequence[np.ndarray], index: int) -> np.ndarray:
        """Unpack the field at ``index`` from packed words or their sums."""
        word, shift, width = self._fields[index]
        shifted = words[word] >> shift if shift else words[word]
        return shifted if self._topmost[word] == index else shifted & (1 << width) - 1

    def lines(
        self, words: Sequence[np.ndarray], without: int | None = None
    ) -> list[np.ndarray]:
        """Unpack all fields, skipping the one at index ``without`` if given."""
        return [
            self.line(words, index)
            for index in range(len(self._fields))
            if index != without
        ]
