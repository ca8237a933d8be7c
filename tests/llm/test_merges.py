"""Tests for vectorized BPE merging against a sequential reference implementation, using synthetic merge rules."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickfold.llm import merges
from tickfold.llm.merges import MergeRules
from tickfold.llm.text import lengths_to_offsets

TOKEN_ID_STRATEGY = st.integers(0, 4)


def merge_sequentially(rules, fragment):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}
    ids = list(fragment)
    while candidates := [
        (ranks[pair], index)
        for index, pair in enumerate(zip(ids, ids[1:]))
        if pair in ranks
    ]:
        rank, index = min(candidates)
        ids[index : index + 2] = [rules[rank][2]]
    return ids


def merge_vectorized(rules, fragments):
    symbols = np.array([symbol for fragment in fragments for symbol in fragment], int)
    ids, offsets = MergeRules(rules).apply(
        symbols, lengths_to_offsets(list(map(len, fragments)))
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_lowest_rank_merges_first_with_leftmost_tiebreak():
    rules = [(1, 2, 7), (0, 1, 8), (0, 0, 9), (0, 7, 10)]
    assert merge_vectorized(rules, [[0, 1, 2], [0, 0, 0], [], [3], [0, 0, 1]]) == [
        [10],
        [9, 0],
        [],
        [3],
        [0, 8],
    ]


@pytest.mark.parametrize("longest_swept", [0, 6, 128])
@settings(max_examples=150, deadline=None)
@given(
    rules=st.lists(st.tuples(TOKEN_ID_STRATEGY, TOKEN_ID_STRATEGY, TOKEN_ID_STRATEGY)),
    fragments=st.lists(st.lists(TOKEN_ID_STRATEGY, max_size=30)),
)
def test_sweep_and_heap_match_reference_for_arbitrary_rules(
    longest_swept, rules, fragments
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merges, "_LONGEST_SWEPT", longest_swept)
        assert merge_vectorized(rules, fragments) == [
            merge_sequentially(rules, fragment) for fragment in fragments
        ]


def test_very_long_fragment_is_fully_merged():
    doubling_rules = [(level, level, level + 1) for level in range(10)]
    assert merge_vectorized(doubling_rules, [[0] * (2**16 + 5), [0, 0]]) == [
        [10] * 64 + [2, 0],
        [1],
    ]
