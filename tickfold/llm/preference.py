"""Format chosen and rejected conversations for preference training, using only Spark SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``before_role``, role, ``after_role``, text, ``after_text``. Defaults to ChatML markers."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Render a turn's role header, which is always excluded from the loss."""
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """Render a turn's text and end-of-turn marker, which the model must learn to generate."""
        return F.concat(turn["text"], F.lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self.header(turn), self.body(turn))
            ),
            "",
        )

    def loss_spans(self, turns: Column) -> Column:
        """Return the zero-based [start, end) character spans of the trained role's bodies in the rendered turns."""

        def build_span(turn: Column, end: Column) -> Column:
            start = end - F.length(self.body(turn))
            return F.when(
                turn["role"] == self.trained_role,
                F.struct(start.alias("start"), end.alias("end")),
            )

        lengths = F.transform(
            turns, lambda turn: F.length(self.header(turn)) + F.length(self.body(turn))
        )
        return F.array_compact(F.zip_with(turns, _prefix_sums(lengths), build_span))


def collect_turns(turns: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one sorted ``turns`` array per ``conv_id``.

    Rows are deduplicated. Null turn numbers sort last, and ties are broken by role and text. Rows with a
    null ``conv_id`` are dropped, and empty input gives empty output. Each conversation becomes a single
    row, so its distinct turns must fit in one task's memory.
    """
    entry = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    sorted_turns = F.transform(
        F.sort_array(F.collect_set(entry)),
        lambda turn: turn.dropFields("unnumbered", "turn"),
    )
    return (
        turns.where(F.col("conv_id").isNotNull())
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split each preference pair into a prompt and two completions at the first differing turn.

    ``pairs`` has ``pair_id``, plus ``chosen`` and ``rejected`` as arrays of (role, text). Their common prefix
    is rendered once, as ``prompt``. The remaining turns become the ``chosen`` and ``rejected`` completions,
    each with a ``_mask`` of loss spans, so the prompt plus a completion reproduces that conversation.
    ``status`` is 'identical' if the conversations are equal, 'no_answer' if a completion has no turn from
    the trained role, and 'ok' otherwise.

    Each input row yields one output row regardless of its id, without a shuffle. Null conversations and
    texts are treated as empty, and null roles become the template's ``missing_role``. Masks are computed
    from lengths, so markers inside a text cannot shift them. Texts are never truncated, other columns are
    ignored, and empty input gives empty output.
    """

    def fill_nulls(side: str) -> Column:
        def fill_turn(turn: Column) -> Column:
            role = F.coalesce(turn["role"], F.lit(template.missing_role))
            return F.struct(
                role.alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")
            )

        return F.coalesce(F.transform(side, fill_turn), F.array()).alias(side)

    sides = ("chosen", "rejected")
    turn_matches = F.zip_with(
        *sides, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = (
        F.array_position(F.array_append(turn_matches, False), False).cast("int") - 1
    )
    with_prefix = pairs.select("pair_id", *map(fill_nulls, sides)).withColumn(
        "prompt_turns", prefix_length
    )
    completions = {
        side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in sides
    }
    rendered = with_prefix.select(
        "pair_id",
        "prompt_turns",
        template.render(F.slice("chosen", 1, F.col("prompt_turns"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.loss_spans(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
        (F.greatest(*map(F.size, sides)) == F.col("prompt_turns")).alias("identical"),
    )
    is_unanswered = F.least(F.size("chosen_mask"), F.size("rejected_mask")) == 0
    status = (
        F.when(F.col("identical"), "identical")
        .when(is_unanswered, "no_answer")
        .otherwise("ok")
    )
    return rendered.withColumn("status", status).drop("identical")


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums with a Hillis-Steele scan, as appending one at a time would be quadratic."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    strides = F.slice(
        F.lit([2**power for power in range(31)]), 1, F.length(F.bin(F.size(values)))
    )
    return F.aggregate(strides, values, add_shifted)
