"""Byte-level BPE encoding and decoding that splits text at guaranteed token boundaries.

A merge cannot cross a byte pair that appears in no vocabulary token, or a word boundary of the
pre-tokenizer pattern. Both types of boundary are detected for megabytes of text at a time. The
resulting fragments are short, even in text without spaces, and repeat often, so each distinct fragment
is merged only once (:mod:`tickfold.llm.merges`) and the results are concatenated.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickfold.llm.merges import MergeRules
from tickfold.llm.pieces import PieceCache, ids_column, ids_type, read_tokenizer
from tickfold.llm.text import (
    TextBatch,
    map_texts,
    lengths_to_offsets,
    slices,
    expand_spans,
)
from tickfold.operators.grouped import build_keyed_schema
from tickfold.runtime import WorkerSingleton, spread

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_CHAR_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_CHAR.items()}
# Contraction suffixes that the byte-level pre-tokenizer treats as separate words.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Encoding keeps several numbers per token in memory, about 30 times the size of the text.
_SLICE_BYTES = 2**20
_CACHE_BYTES = 12 * 2**20
_SPACE, _LETTER, _NUMBER, _MARK = range(4)
_NO_ID = -1


def encode_texts(
    docs: DataFrame, tokenizer_file: str, *, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenise documents into ``doc_id``, ``n_tokens`` and ``token_ids``, matching the tokenizers library.

    Special tokens are not added, but any that appear in the text are encoded. The ids are an array, or
    if ``packed`` little-endian uint32 bytes, which are cheaper to transfer. Null and empty texts produce
    no ids. Each input row yields one output row, regardless of its id. ``decoded`` adds the same ``text``
    as :func:`decode_tokens` without a second Python worker per task. Texts are never truncated, extra
    columns are ignored regardless of name, and empty input gives empty output.
    """
    codec = _load_codec(docs, tokenizer_file)

    def encode_batch(texts: TextBatch) -> dict:
        ids, offsets = codec.value.encode(texts)
        encoded = {
            "n_tokens": np.diff(offsets),
            "token_ids": ids_column(ids, offsets, packed),
        }
        return (
            encoded | {"text": codec.value.decode(ids, offsets)} if decoded else encoded
        )

    schema = f"n_tokens bigint, token_ids {ids_type(packed)}" + (
        ", text string" if decoded else ""
    )
    return map_texts(
        spread(docs.select("doc_id", "text")),
        encode_batch,
        schema,
        slice_bytes=_SLICE_BYTES,
    )


def decode_tokens(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``text`` by decoding ``token_ids`` (array or packed), including special tokens.

    A null ``token_ids`` value decodes to empty text, null and out-of-vocabulary ids are skipped, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    codec = _load_codec(df, tokenizer_file)
    df = df.drop("text")

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "token_ids"):
            yield batch.append_column(
                "text", codec.value.decode(*_flatten_ids(batch["token_ids"]))
            )

    return df.mapInArrow(
        decode_partition, build_keyed_schema(df, df.columns, "text string")
    )


class ByteLevelCodec:
    """Splits texts into fragments and converts between text and token ids for one tokenizer."""

    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self._splitter = tokenizer.pre_tokenizer
        vocabulary = model["vocab"]
        self._merges = MergeRules(
            [
                (vocabulary[a], vocabulary[b], vocabulary[a + b])
                for a, b in model["merges"]
            ]
        )
        unk_id = vocabulary.get(model["unk_token"], _NO_ID)
        self._byte_ids = np.array(
            [
                vocabulary.get(chr(byte).translate(_BYTE_TO_CHAR), unk_id)
                for byte in range(256)
            ]
        )
        self._added = {
            token.content.encode(): token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        bpe_tokens = {
            token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        tokens = bpe_tokens | {
            token_id: token for token, token_id in self._added.items()
        }
        # The final entry is an empty sentinel for out-of-vocabulary ids.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self._forced = np.ones(2**16, bool)
        self._forced[
            [
                left + 256 * right
                for token in bpe_tokens.values()
                for left, right in zip(token, token[1:])
            ]
        ] = False
        self._kinds: dict[str, int] = {}
        self._ascii_kinds = bytes(self._kind(chr(byte)) for byte in range(128)) + bytes(
            128
        )
        self._cache = PieceCache(_CACHE_BYTES)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        return self._cache.encode(texts, self.cuts(texts), self._merge)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the token id sequences delimited by ``offsets`` into strings."""
        token_bytes = TextBatch.of(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        texts = TextBatch(token_bytes.data, token_bytes.offsets[offsets]).to_arrow()
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def cuts(self, texts: TextBatch) -> np.ndarray:
        """Return a mask of the byte positions guaranteed to start a token, plus the end position."""
        added_spans = list(self._added_spans(texts))
        segment_boundaries = np.zeros(len(texts.data) + 1, bool)
        segment_boundaries[texts.offsets] = True
        segment_boundaries[np.array(added_spans, np.int64).ravel()] = True
        boundaries = self._word_starts(texts, segment_boundaries)
        byte_pairs = np.ndarray(
            max(len(texts.data) - 1, 0), "<u2", texts.data + bytes(2), strides=(1,)
        )
        boundaries[1:-1] |= self._forced[byte_pairs]
        for start, end in added_spans:
            boundaries[start + 1 : end] = False
        return boundaries

    def _merge(self, fragments: pa.Array) -> pa.Array:
        """Apply BPE merges to each fragment. An added token is one symbol, and bytes without a token are dropped."""
        batch = TextBatch.of(fragments)
        symbols = self._byte_ids[batch.codes()]
        is_added = pc.is_in(fragments, pa.array([*self._added], fragments.type))
        for i in pc.indices_nonzero(is_added).to_pylist():
            start, end = batch.offsets[i : i + 2]
            symbols[start], symbols[start + 1 : end] = (
                self._added[batch.data[start:end]],
                _NO_ID,
            )
        has_id = symbols != _NO_ID
        return ids_column(
            *self._merges.apply(
                symbols[has_id], lengths_to_offsets(has_id)[batch.offsets]
            ),
            packed=False,
        )

    def _added_spans(self, texts: TextBatch) -> Iterator[tuple[int, int]]:
        present_tokens = sorted(
            (token for token in self._added if token in texts.data),
            key=len,
            reverse=True,
        )
        if present_tokens:
            pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
            for start, end in zip(texts.offsets[:-1], texts.offsets[1:]):
                yield from (
                    match.span() for match in pattern.finditer(texts.data, start, end)
                )

    def _word_starts(
        self, texts: TextBatch, segment_boundaries: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts, as if the pre-tokenizer ran separately on each segment.

        Words are runs of one character class. The last whitespace character before a word is split from
        its run, and becomes part of that word if it is an ASCII space.
        """
        data = texts.codes()
        char_classes = self._byte_kinds(texts)
        starts = segment_boundaries.copy()
        starts[1:-1] |= char_classes[1:] != char_classes[:-1]
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~segment_boundaries[1:-1]
        )
        starts[last_space + 1] = data[last_space] != ord(" ")
        while (is_continuation := data[last_space] >> 6 == 0b10).any():
            last_space -= is_continuation
        starts[last_space] = True
        for start, end in (match.span() for match in _CONTRACTION.finditer(texts.data)):
            if starts[start] and not (
                segment_boundaries[start + 1] or segment_boundaries[end - 1]
            ):
                starts[start + 1], starts[end] = False, True
        return starts

    def _byte_kinds(self, texts: TextBatch) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        data = texts.codes()
        char_classes = texts.codes(self._ascii_kinds).copy()
        lead_idx = np.flatnonzero(data >= 0xC0)
        widths = 2 + (data[lead_idx] >= 0xE0) + (data[lead_idx] >= 0xF0)
        windows = np.ndarray(len(data), "<u4", texts.data + bytes(4), strides=(1,))
        unique_chars, inverse = np.unique(
            windows[lead_idx] & ((1 << 8 * widths) - 1), return_inverse=True
        )
        class_lookup = [
            self._kind(code.to_bytes(4, "little").decode(errors="replace")[0])
            for code in unique_chars.tolist()
        ]
        char_classes.put(
            expand_spans(lead_idx, widths),
            np.repeat(np.array(class_lookup, np.uint8)[inverse], widths),
            mode="clip",
        )
        return char_classes

    def _kind(self, character: str) -> int:
        """Classify a character by probing the pre-tokenizer, so that the result matches its Unicode version."""
        if character not in self._kinds:
            probes = {_LETTER: "a", _NUMBER: "1", _MARK: "!"}
            split = self._splitter.pre_tokenize_str
            matches = (
                char_class
                for char_class, probe in probes.items()
                if len(split(probe + character)) == 1
            )
            self._kinds[character] = next(matches, _SPACE)
        return self._kinds[character]


def _load_codec(df: DataFrame, tokenizer_file: str) -> WorkerSingleton:
    """Load a per-worker codec, rejecting tokenizers whose ids it is not guaranteed to reproduce."""
    tokenizer_json = read_tokenizer(tokenizer_file)
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(model.get(name) for name in ("fuse_unk", "byte_fallback")),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    )
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return WorkerSingleton(df.sparkSession, ByteLevelCodec, tokenizer_json)


def _flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an array or packed column into unsigned token ids and per-row offsets."""
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        return ids, lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    packed = TextBatch.of(column)
    return np.frombuffer(packed.data, "<u4"), packed.offsets // 4
