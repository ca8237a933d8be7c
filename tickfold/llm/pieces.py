"""Tokenise texts piece by piece, with a cache so that each distinct piece is encoded only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickfold.llm.text import (
    TextBatch,
    lengths_to_offsets,
    iter_slice_bounds,
    expand_spans,
)

_IDS_ARROW_TYPE = pa.list_(pa.uint32())
_BYTES_PER_CALL = 2**16

# Maps a binary array of pieces to their token ids, as an Arrow list array or as Python lists.
PieceEncoder = Callable[[pa.Array], pa.Array | list[list[int]]]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Return a tokenizer's JSON definition with truncation and padding disabled.

    The definition is shipped to the tasks, so they do not need access to the file.
    """
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


class PieceCache:
    """Caches the token ids of pieces in two Arrow arrays. When full, it evicts the newer, less frequent half.

    Every call scans the whole cache, so use a smaller ``max_bytes`` when pieces are cheap to encode.
    """

    def __init__(self, max_bytes: int):
        self.max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], _IDS_ARROW_TYPE)

    def encode(
        self, texts: TextBatch, split_mask: np.ndarray, encoder: PieceEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them.

        ``split_mask`` marks the first byte of each piece and the end of the data. It must include the
        text boundaries.
        """
        piece_offsets = np.flatnonzero(split_mask)
        pieces = TextBatch(texts.data, piece_offsets).to_arrow().dictionary_encode()
        cache_indices = self._places(pieces.dictionary, encoder)
        cached_ids = self._ids.take(cache_indices)
        piece_indices = pieces.indices.to_numpy()
        if self._pieces.nbytes + self._ids.nbytes > self.max_bytes:
            self._pieces, self._ids = (
                self._pieces[: len(self._ids) // 2],
                self._ids[: len(self._ids) // 2],
            )
        starts = cached_ids.offsets.to_numpy()
        lengths = np.diff(starts)[piece_indices]
        ids = cached_ids.values.to_numpy()[expand_spans(starts[piece_indices], lengths)]
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, texts.offsets)],
        )

    def _places(self, distinct_pieces: pa.Array, encoder: PieceEncoder) -> np.ndarray:
        """Return the cache index of each piece, encoding and inserting any cache misses."""
        matches = pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        batch_bounds = iter_slice_bounds(
            pc.binary_length(misses).to_numpy(), _BYTES_PER_CALL
        )
        encoded = [
            pa.array(encoder(misses[start:end]), _IDS_ARROW_TYPE)
            for start, end in batch_bounds
        ]
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return cache_indices


def ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Return each text's token ids as an integer array, or as little-endian uint32 bytes if ``packed``."""
    if packed:
        return (
            TextBatch(ids.astype("<u4", copy=False).tobytes(), 4 * offsets)
            .to_arrow()
            .cast(pa.binary())
        )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def ids_type(packed: bool) -> str:
    """Return the Spark type of an :func:`ids_column`."""
    return "binary" if packed else "array<int>"
