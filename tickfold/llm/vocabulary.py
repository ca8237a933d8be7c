"""Dictionary-encode the words in a text batch, keyed by language and bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickfold.kernels.hashing import scramble
from tickfold.llm.text import GOLDEN_RATIO_64, TextBatch, TokenSpans, lengths_to_offsets


class Vocabulary(NamedTuple):
    """The ``tokens`` of a text batch, with each token's text index (``row``) and word id (``word``).

    Tokens share a word id if they have the same bytes and language. For each word, ``example`` is the
    index of a representative token and ``digest`` is a 64-bit hash that is stable across batches.
    """

    tokens: TokenSpans
    row: np.ndarray
    word: np.ndarray
    example: np.ndarray
    digest: np.ndarray
    spelling: pa.Array

    @classmethod
    def of(cls, texts: TextBatch, langs: pa.Array, byte_classes: bytes) -> Vocabulary:
        """Build a vocabulary from runs of bytes marked 1 in ``byte_classes``. ``langs`` must not contain nulls."""
        tokens = texts.tokens(byte_classes)
        langs = langs.dictionary_encode()
        row_idx = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
        separators = bytes(
            byte for byte, byte_class in enumerate(byte_classes) if not byte_class
        )
        terms = (
            TextBatch(
                texts.data.translate(None, separators),
                lengths_to_offsets(tokens.lengths),
            )
            .to_arrow()
            .dictionary_encode()
        )
        lang_ids = langs.indices.to_numpy().astype(np.int64)[row_idx]
        term_ids = terms.indices.to_numpy()
        word_ids, example_idx = factorize(lang_ids * len(terms.dictionary) + term_ids)
        digest = scramble(
            _hash_strings(langs.dictionary)[lang_ids[example_idx]] * GOLDEN_RATIO_64
            + _hash_strings(terms.dictionary)[term_ids[example_idx]]
        )
        return cls(
            tokens,
            row_idx,
            word_ids,
            example_idx,
            digest,
            terms.dictionary.take(term_ids[example_idx]),
        )


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-based code for each key, and the index of one occurrence of each code."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    example_idx = np.empty(len(encoded.dictionary), np.int64)
    example_idx[codes] = np.arange(len(keys))
    return codes, example_idx


def _hash_strings(strings: pa.Array) -> np.ndarray:
    texts = TextBatch.of(strings)
    return TokenSpans(
        texts.data,
        texts.offsets[:-1],
        np.diff(texts.offsets),
        np.arange(len(texts) + 1),
    ).hashes()
