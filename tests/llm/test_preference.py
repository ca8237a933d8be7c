"""Tests for preference pair formatting against hand-computed results. All chat turns are synthetic."""

from tests.llm.corpus import index_by_id, table
from tickfold.llm.preference import ChatTemplate, format_preferences, collect_turns

TURNS_TYPE = "array<struct<role: string, text: string>>"
SCHEMA = f"pair_id bigint, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}"
MINIMAL_TEMPLATE = ChatTemplate("<", ">", "|", trained_role="bot")
ASK = ("me", "ok?")
YES = ("bot", "yes 🙂")
NO = ("bot", "no")


def test_common_prefix_becomes_prompt_and_loss_mask_covers_only_responses(spark):
    chosen = [ASK, NO, ASK, YES, ASK, NO]
    rejected = [ASK, NO, ASK, NO, ASK]
    pairs = table(spark, [(1, chosen, rejected)], SCHEMA, clashing="prompt status")
    (row,) = format_preferences(pairs, MINIMAL_TEMPLATE).collect()
    assert (row.prompt_turns, row.prompt, row.status) == (
        3,
        "<me>ok?|<bot>no|<me>ok?|",
        "ok",
    )
    assert (row.chosen, row.rejected) == (
        "<bot>yes 🙂|<me>ok?|<bot>no|",
        "<bot>no|<me>ok?|",
    )
    assert [row.chosen[start:end] for start, end in row.chosen_mask] == [
        "yes 🙂|",
        "no|",
    ]
    assert row.rejected_mask == [(5, 8)]


def test_loss_masks_are_correct_for_any_conversation_length(spark):
    exchange_counts = (*range(1, 10), 40_000)
    pairs = table(
        spark,
        [(n, [YES, ASK] * n + [NO] * (n % 2), [NO]) for n in exchange_counts],
        SCHEMA,
    )
    rows = index_by_id(format_preferences(pairs, MINIMAL_TEMPLATE))
    for n in exchange_counts:
        assert [rows[n].chosen[start:end] for start, end in rows[n].chosen_mask] == [
            "yes 🙂|"
        ] * n + ["no|"] * (n % 2)


def test_edge_case_pairs_get_expected_status(spark):
    long_text = "<bot>|" * 100_000
    pairs = [
        (1, [ASK, YES], [ASK, YES]),
        (2, [ASK, YES], [ASK]),
        (3, None, [YES]),
        (4, None, None),
        (5, [(None, None), ("bot", None)], [None, ("bot", long_text)]),
        (None, [ASK], [("bot", "ok?")]),
    ]
    formatted = format_preferences(table(spark, pairs * 2, SCHEMA), MINIMAL_TEMPLATE)
    rows = index_by_id(formatted)
    assert {
        pair_id: (row.prompt_turns, row.status) for pair_id, row in rows.items()
    } == {
        1: (2, "identical"),
        2: (1, "no_answer"),
        3: (0, "no_answer"),
        4: (0, "identical"),
        5: (1, "ok"),
        None: (0, "no_answer"),
    }
    assert (rows[5].prompt, rows[5].chosen, rows[5].rejected_mask) == (
        "<unknown>|",
        "<bot>|",
        [(5, 6 + len(long_text))],
    )
    assert formatted.count() == 2 * len(pairs)
    assert format_preferences(table(spark, [], SCHEMA)).collect() == []


def test_collect_turns_sorts_and_deduplicates(spark):
    turns = [(1, 1, *YES), (1, None, *ASK), (1, 0, *ASK), (1, 1, *YES), (1, 1, *NO)]
    turns += [(None, 0, *ASK), (2, 0, None, None)]
    conversations = collect_turns(
        table(
            spark,
            turns,
            "conv_id bigint, turn bigint, role string, text string",
            "turns",
        )
    )
    assert dict(conversations.collect()) == {1: [ASK, NO, YES, ASK], 2: [(None, None)]}
    assert (
        collect_turns(
            table(spark, [], "conv_id bigint, turn bigint, role string, text string")
        ).collect()
        == []
    )
