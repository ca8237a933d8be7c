"""Tests for BPE encoding and token files, using the tokenizers library as the reference."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.normalizers import Replace
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_id, generate_text, table
from tickfold.llm.bpe import ByteLevelCodec, decode_tokens, encode_texts
from tickfold.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    token_id_files,
)
from tickfold.llm.pieces import read_tokenizer, tokenizer_path
from tickfold.llm.tables import read_corpus_table
from tickfold.llm.text import TextBatch
from tickfold.llm.token_files import (
    WordCachingEncoder,
    read_token_files,
    write_token_files,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a" * 20_000,
    generate_text(0, 50_000, "xd"),
    *(generate_text(seed, 30, "xc") for seed in range(60)),
]
FRAGMENTS = [
    *" \n\t'.,!1sdaAé²漢  \u0085́\x1c",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.text(max_size=2)
    | st.characters(max_codepoint=0x600)
).map("".join)


@pytest.fixture(
    scope="module",
    params=[
        (ByteLevelCodec, BYTE_TOKENIZER),
        (WordCachingEncoder, BYTE_TOKENIZER),
        (WordCachingEncoder, WORD_TOKENIZER),
    ],
)
def encoders(request):
    encoder_cls, name = request.param
    return encoder_cls(read_tokenizer(tokenizer_path(name))), Tokenizer.from_file(
        tokenizer_path(name)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(TextBatch.of(pa.array(texts, pa.string())))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    assert getattr(encoders[0], "by_word", True)
    assert_same_ids(*encoders, texts)


def test_character_normalization_matches_reference(encoders):
    assert_same_ids(
        *encoders,
        [f"{letter} Σ{letter}{letter}Σ a{letter}" for letter in map(chr, range(0x600))],
    )


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoders[0]._cache, "max_bytes", 500)
    for seed in range(20):
        assert_same_ids(*encoders, [generate_text(seed)])


def test_text_without_spaces_is_split_at_forced_boundaries():
    codec = ByteLevelCodec(read_tokenizer(tokenizer_path(BYTE_TOKENIZER)))
    assert (
        np.diff(
            np.flatnonzero(codec.cuts(TextBatch.of(pa.array(["漢字だけの文章" * 500]))))
        ).max()
        < 20
    )


@pytest.mark.parametrize("unknown", [{}, {"unk_token": "?"}])
def test_out_of_vocabulary_byte_encoding_matches_reference(unknown):
    tokenizer = Tokenizer(
        BPE({"a": 0, "b": 1, "ab": 2, "?": 3}, [("a", "b")], **unknown)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    assert_same_ids(
        ByteLevelCodec(tokenizer.to_str()), tokenizer, ["ab xy ba", "é", "abx"]
    )


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    tokenizer.normalizer = Replace(" ", "")
    encoder = WordCachingEncoder(tokenizer.to_str())
    assert not encoder.by_word
    assert_same_ids(encoder, tokenizer, ["some thing in to the re"])


def test_detects_single_merge_across_a_space():
    tokenizer = Tokenizer(
        BPE({"x": 0, " ": 1, "y": 2, "x ": 3, "x y": 4}, [("x", " "), ("x ", "y")])
    )
    assert reference_token_ids(tokenizer, "x y") == [4]
    assert_same_ids(WordCachingEncoder(tokenizer.to_str()), tokenizer, ["x y"])


def test_job_checksums_match_reference(spark, sample_dir):
    byte_tokenizer, word_tokenizer = (
        Tokenizer.from_file(tokenizer_path(name))
        for name in (BYTE_TOKENIZER, WORD_TOKENIZER)
    )
    expected_round_trips = []
    expected_file_rows = []
    start = 0
    for doc_id, text in sorted(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        ids = reference_token_ids(byte_tokenizer, text)
        ids_with_eos = np.array([*reference_token_ids(word_tokenizer, text), 2], "<u4")
        payloads = (
            np.array(ids, "<u4"),
            byte_tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected_round_trips.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
        expected_file_rows.append(
            (doc_id, start, len(ids_with_eos), zlib.crc32(ids_with_eos))
        )
        start += len(ids_with_eos)
    actual = bpe_round_trip(spark, sample_dir).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )
    assert sorted(actual.collect()) == expected_round_trips
    actual = token_id_files(spark, sample_dir).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
    assert sorted(actual.collect()) == expected_file_rows


@pytest.mark.parametrize("packed", [False, True])
def test_encode_decode_round_trip_is_lossless(spark, packed):
    path = tokenizer_path(BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    texts = dict(enumerate(TEXTS)) | {None: "no id"}
    docs = table(spark, [*texts.items(), (3, texts[3])], clashing="token_ids n_tokens")
    rows = decode_tokens(encode_texts(docs, path, packed=packed), path).collect()
    assert len(rows) == len(texts) + 1
    assert rows == encode_texts(docs, path, packed=packed, decoded=True).collect()
    for doc_id, n_tokens, ids, text in rows:
        ids = np.frombuffer(ids, "<u4").tolist() if packed else ids
        assert (ids, n_tokens, text) == (
            reference_token_ids(tokenizer, texts[doc_id]),
            len(ids),
            texts[doc_id] or "",
        )
    assert decode_tokens(encode_texts(table(spark, []), path), path).collect() == []


def test_edge_case_id_decoding_matches_reference(spark):
    path = tokenizer_path(BYTE_TOKENIZER)
    id_lists = [[], [8582], [64, 8582, 25081, 50256], [99_999, 64]]
    rows = [*enumerate(id_lists), (8, None), (9, [None, -4, 64])]
    decoded = index_by_id(
        decode_tokens(
            table(spark, rows, "doc_id bigint, token_ids array<int>", "text"), path
        )
    )
    expected = Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert [decoded[doc_id].text for doc_id, _ in rows] == [*expected, "", "a"]
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(table(spark, []), tokenizer_path(WORD_TOKENIZER))


@pytest.mark.parametrize("end_id, width", [(2, 2), (70_000, 4), (None, 2)])
def test_token_files_contain_all_ids_in_document_order(spark, tmp_path, end_id, width):
    path = tokenizer_path(WORD_TOKENIZER)
    out_dir = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_file(path)
    rows = sorted([*enumerate(TEXTS, -20), (30, TEXTS[50])])
    expected_ids = [
        reference_token_ids(tokenizer, text) + [end_id] * (end_id is not None)
        for _, text in rows
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = table(spark, [*rows[::-1], (None, "no id")], clashing="part name")
        write_token_files(docs, out_dir, path, end_id=end_id)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # Simulate a partial file left behind by a failed task attempt.
    Path(out_dir, "part-000000-lost.tokens").write_bytes(b"\x01")

    parts = spark.read.parquet(f"{out_dir}/manifest").orderBy("part").collect()
    written_ids = np.concatenate(
        [np.fromfile(f"{out_dir}/{part.name}.tokens", f"<u{width}") for part in parts]
    )
    assert len(parts) > 1 and written_ids.tolist() == [
        token for ids in expected_ids for token in ids
    ]
    offsets = np.cumsum([0, *map(len, expected_ids)]).tolist()
    expected_rows = [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, offsets, expected_ids)
    ]
    assert sorted(read_token_files(spark, out_dir).collect()) == expected_rows


@pytest.mark.parametrize("rows, stored", [([], []), ([(1, None)], [(1, 0, 0, [])])])
def test_token_files_may_be_empty(spark, tmp_path, rows, stored):
    write_token_files(table(spark, rows), str(tmp_path), tokenizer_path(WORD_TOKENIZER))
    assert read_token_files(spark, str(tmp_path)).collect() == stored
