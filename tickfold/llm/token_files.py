"""Read and write token ids as flat binary files that a trainer can memory-map.

A directory holds parts sorted by ascending document id. Each part consists of three little-endian files:

- ``<name>.tokens``: the concatenated token ids, as uint16 if the vocabulary fits and uint32 otherwise;
- ``<name>.offsets``: the uint64 offset of each document's first token, followed by the end offset;
- ``<name>.docs``: the int64 id of each document.

The Parquet table ``manifest`` lists the parts with their sizes and global offsets, ``token_base`` and
``doc_base``. It is written last. Each task attempt writes to a unique file name and only one attempt is
committed to the manifest, so it never references a partially written part after an executor is lost.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickfold.llm.pieces import PieceCache, ids_column, ids_type, read_tokenizer
from tickfold.llm.text import (
    SLICE_BYTES,
    TextBatch,
    limit_arrow_batches,
    iter_slice_bounds,
    slices,
)
from tickfold.runtime import WorkerSingleton, get_qualified_uri

_FILE_KINDS = ("tokens", "offsets", "docs")
_CACHE_BYTES = 48 * 2**20
# End of the Latin, Greek and Cyrillic code points. None of these letters combines with an adjacent one.
_ALPHABETS_END = 0x530
# Tokenizer steps that process each word independently, and the standard word-level pre-tokenizer pattern.
_LOCAL_NORMALISERS = ("NFC", "NFD", "Lowercase")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Covers each kind of word boundary, to check that per-word encoding matches the tokenizer's output.
_PROBE_TEXT = (
    "It's 12.5, they'll say.\n\nOne  more,\tcafé ÉTÉ...  e.g. (a.b,c)! \n of the end. "
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int | None = None
) -> None:
    """Encode each text with the tokenizers library, append ``end_id``, and write part files to a new directory.

    ``path`` must be on a file system that all executors share and that PyArrow can open. Null and
    empty texts produce only the end id. Rows with duplicate ids are all written, sorted by text.
    Rows with a null id are dropped, and empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_file)
    width = (
        2
        if max(end_id or 0, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 2**16
        else 4
    )
    encoder = WorkerSingleton(spark, WordCachingEncoder, tokenizer_json)
    uri = get_qualified_uri(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced_batches = slices(batches)
        if (first_batch := next(sliced_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        with ExitStack() as stack:
            out = {
                kind: stack.enter_context(
                    fs.open_output_stream(f"{root}/{name}.{kind}")
                )
                for kind in _FILE_KINDS
            }
            out["offsets"].write(bytes(8))
            for batch in chain([first_batch], sliced_batches):
                ids, offsets = encoder.value.encode(TextBatch.of(batch["text"]))
                if end_id is not None:
                    ids, offsets = np.insert(
                        ids, offsets[1:], end_id
                    ), offsets + np.arange(len(offsets))
                out["tokens"].write(ids.astype(f"<u{width}").tobytes())
                out["offsets"].write((n_tokens + offsets[1:]).astype("<u8").tobytes())
                out["docs"].write(batch["doc_id"].to_numpy().astype("<i8").tobytes())
                n_docs, n_tokens = n_docs + len(batch), n_tokens + len(ids)
        yield pa.record_batch(
            {
                "part": [partition_id],
                "name": [name],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    limit_arrow_batches(spark)
    valid_df = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        F.col("doc_id").isNotNull()
    )
    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    parts_df = sorted_df.mapInArrow(
        write_partition, "part bigint, name string, n_docs bigint, n_tokens bigint"
    )
    # An unpartitioned window is safe here because there is only one row per part.
    window = Window.orderBy("part")
    base_cols = {
        f"{unit}_base": F.sum(f"n_{unit}s").over(window) - F.col(f"n_{unit}s")
        for unit in ("doc", "token")
    }
    parts_df.withColumns(base_cols | {"width": F.lit(width)}).write.parquet(
        f"{path}/manifest"
    )


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``token_ids``.

    Files on a mounted file system are memory-mapped; others use range reads. ``token_ids`` is an
    array, or little-endian uint32 bytes if ``packed`` is set.
    """
    uri = get_qualified_uri(spark, path)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            stem = f"{root}/{part['name']}"
            with ExitStack() as stack:
                tokens, offsets, docs = (
                    stack.enter_context(open_file(f"{stem}.{kind}"))
                    for kind in _FILE_KINDS
                )
                offsets, doc_ids = (
                    np.frombuffer(file.read_buffer(), "<i8") for file in (offsets, docs)
                )
                for start, end in iter_slice_bounds(np.diff(offsets), SLICE_BYTES // 4):
                    bounds = offsets[start : end + 1]
                    ids = np.frombuffer(
                        tokens.read_buffer(part["width"] * np.ptp(bounds)),
                        f"<u{part['width']}",
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[start:end],
                            "start": part["token_base"] + bounds[:-1],
                            "n_tokens": np.diff(bounds),
                            "token_ids": ids_column(ids, bounds - bounds[0], packed),
                        }
                    )

    manifest_df = spark.read.parquet(f"{path}/manifest")
    parts_df = manifest_df.repartitionById(
        max(manifest_df.count(), 1), F.col("part").cast("int")
    )
    return parts_df.mapInArrow(
        read_parts,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type(packed)}",
    )


class WordCachingEncoder:
    """Tokenizer wrapper that encodes each distinct word once, or whole texts if words are not provably independent.

    Normalisation and pre-tokenization dominate the cost of a call. As a fast path, words whose letters the
    tokenizer maps independently and never splits are translated by lookup table and passed directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cache = PieceCache(_CACHE_BYTES)
        self.by_word = True
        self._spelling = {}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            if len(words := self._model_words(letter)) == 1 and self._model_words(
                f"a{letter}a"
            ) == [f"a{words[0]}a"]:
                self._spelling[ord(letter)] = words[0]
        self._plain = re.compile(
            f" ?[{''.join(map(chr, self._spelling))}]+" if self._spelling else "(?!)"
        )
        self._spelling[ord(" ")] = "".join(self._model_words(" a")).removesuffix("a")
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        probe_matches = [
            self.encode(TextBatch.of(pa.array([probe])))[0].tolist()
        ] == self._encode_whole([probe])
        self.by_word = probe_matches and _respects_word_boundaries(
            json.loads(tokenizer_json)
        )
        self._cache = PieceCache(_CACHE_BYTES)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        is_boundary = (
            _find_word_boundaries(texts)
            if self.by_word
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.offsets] = True
        return self._cache.encode(texts, is_boundary, self._encode_new)

    def _encode_new(self, pieces: pa.Array) -> list[list[int]]:
        texts = [
            piece.decode(errors="replace")
            for piece in pieces.to_numpy(zero_copy_only=False)
        ]
        if not self.by_word:
            return self._encode_whole(texts)
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        fast_path_mask = list(map(bool, map(self._plain.fullmatch, texts)))
        fallback_ids = iter(
            self._encode_whole(
                [text for text, is_fast in zip(texts, fast_path_mask) if not is_fast]
            )
        )
        return [
            (
                [token.id for token in tokenize(text.translate(char_map))]
                if is_fast
                else next(fallback_ids)
            )
            for text, is_fast in zip(texts, fast_path_mask)
        ]

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _model_words(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the words that the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether every tokenizer step is known not to cross the boundaries from :func:`_find_word_boundaries`."""

    def get_steps(step: dict | None, sequence_key: str) -> list[dict]:
        return [] if step is None else step.get(sequence_key, [step])

    def is_word_local(step: dict) -> bool:
        return step["type"] in _LOCAL_NORMALISERS or step == _COLLAPSE_WHITESPACE

    def splits_into_words(step: dict) -> bool:
        if step["type"] == "Split":
            return (step["pattern"], step["behavior"], step["invert"]) == (
                {"Regex": _WORD_PATTERN},
                "Removed",
                True,
            )
        return (
            step["use_regex"]
            if step["type"] == "ByteLevel"
            else step["type"] in ("Whitespace", "BertPreTokenizer")
        )

    def is_context_independent(token: dict) -> bool:
        spans_boundary = _find_word_boundaries(
            TextBatch.of(pa.array([token["content"]]))
        ).any()
        is_normalized = token["normalized"] and config["normalizer"]
        return not (
            spans_boundary
            or is_normalized
            or token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
        )

    first_pre_tokenizer = get_steps(config["pre_tokenizer"], "pretokenizers")[:1]
    return (
        any(
            splits_into_words(step) and not step.get("add_prefix_space")
            for step in first_pre_tokenizer
        )
        and all(map(is_word_local, get_steps(config["normalizer"], "normalizers")))
        and all(map(is_context_independent, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _find_word_boundaries(texts: TextBatch) -> np.ndarray:
    """Return a mask of spaces or newlines after a visible character, and periods or commas after an ASCII letter."""
    data = texts.codes()
    is_visible = (data > ord(" ")) & (data < 0x7F)
    # Two-byte UTF-8 sequences with these lead bytes are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    next_byte = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
    return is_boundary
