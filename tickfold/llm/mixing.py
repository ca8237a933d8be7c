"""Mix sources to target weights by capped water-filling, using only Spark SQL.

The sampling plan has one row per source, with the number of full epochs and a cutoff on a seeded random
draw below which a document gets one extra copy. The plan is applied with a join, so texts are not sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickfold.llm.sampling import uniform
from tickfold.operators.skew import broadcast_if_small, with_rank
from tickfold.runtime import materialize_step

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]
_PLAN_ROW_BYTES = 128


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        matches = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*matches, F.lit(float(default))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [], [F.asc_nulls_last("source")], "place")
        weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("place") - 1) % len(weights),
        )
        return ranked.withColumn("weight", weight).drop("place")

    return add_weights


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def compute_mix_repetitions(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` for each row.

    Sizes are word counts. A total of ``budget`` times the corpus size is allocated to sources by weight, with
    each capped at ``max_epochs`` times its own size. The excess is redistributed, and any budget that no
    source can fill is unused. The words sampled from a source are within half a document of its ``target``.

    Null is treated as a regular source. Sources without a positive weight and texts without words get no
    copies. Sampling is keyed on the id, including null, so rows with the same id all count and are sampled
    together as one document. Texts are never truncated, other columns are ignored, and empty input gives
    empty output.
    """
    doc_sizes = _compute_doc_sizes(docs)
    plan = _build_sampling_plan(doc_sizes, weighting, budget, max_epochs, seed)
    copies = F.when(F.col("size") > 0, _copies(F.col("doc_id"), seed)).otherwise(0)
    sampled_words = (copies * F.col("size")).alias("taken")
    joined = doc_sizes.join(plan, F.col("source").eqNullSafe(F.col("planned")))
    return joined.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, by its copy count from :func:`compute_mix_repetitions`."""
    doc_sizes = _compute_doc_sizes(docs)
    plan = _build_sampling_plan(doc_sizes, weighting, budget, max_epochs, seed)
    non_blank_docs = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.struct("*").alias("doc")
    )
    joined = non_blank_docs.join(plan, F.col("doc.source").eqNullSafe(F.col("planned")))
    repeats = F.array_repeat(F.lit(0), _copies(F.col("doc.doc_id"), seed).cast("int"))
    return joined.select("doc", F.explode(repeats)).select("doc.*")


def allocate_capped_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame with ``source_size`` and ``weight``.

    The water-filling level is the number of words allocated per unit of weight. Each iteration clamps the
    sources that exceed their cap and raises the level to spread the remaining budget over the others.
    Iteration stops when no additional source is clamped.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("the budget and the most epochs must not be negative")
    weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    level, prev_n_clamped = 0.0, -1
    while True:
        clamped = weight * level > cap
        total_words, clamped_words, unclamped_weight, n_clamped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(clamped, cap)),
            F.sum(F.when(~clamped, weight)),
            F.count_if(clamped),
        ).first()
        if n_clamped <= prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", F.least(weight * level, cap))
        level = (budget * total_words - (clamped_words or 0)) / unclamped_weight
        prev_n_clamped = n_clamped


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return materialize_step(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def _draw(doc_id: Column, seed: int) -> Column:
    return uniform(seed, doc_id, F.lit("mix"))


def _copies(doc_id: Column, seed: int) -> Column:
    return F.col("whole") + F.when(_draw(doc_id, seed) <= F.col("cut"), 1).otherwise(0)


def _build_sampling_plan(
    docs: DataFrame, weighting: Weighting, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return each source (``planned``) with its size, target, full epochs (``whole``) and extra-copy cutoff (``cut``).

    Documents are selected in order of their random draws as long as that brings the source closer to its
    target. The draws of n documents are split into about sqrt(n) bins (``lanes``), and only the bin in which
    the target is reached is sorted, so no window partition holds more than about sqrt(n) rows.
    """
    n_bins = F.ceil(F.sqrt(F.count("*")))
    totals = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), n_bins.alias("lanes")
    )
    sources = allocate_capped_budget(
        materialize_step(weighting(totals)), budget, max_epochs
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumns(
        {
            "whole": full_epochs,
            "rest": F.col("target") - full_epochs * F.col("source_size"),
        }
    )
    plan_bytes = (
        sources.agg(
            F.sum(F.coalesce(F.octet_length("source"), F.lit(0)) + _PLAN_ROW_BYTES)
        ).first()[0]
        or 0
    )

    def join_source(
        df: DataFrame, per_source: DataFrame, how: str = "inner"
    ) -> DataFrame:
        lookup = broadcast_if_small(
            per_source.withColumnRenamed("source", "planned"), plan_bytes
        )
        return df.join(lookup, F.col("source").eqNullSafe(F.col("planned")), how).drop(
            "planned"
        )

    size = F.col("size")
    quota = F.col("rest")
    draw = _draw(F.col("doc_id"), seed)
    bin_id = F.floor(draw * F.col("lanes"))
    bins = (
        join_source(docs, sources)
        .groupBy("source", "lanes", "rest", bin_id.alias("lane"))
        .agg(F.sum(size).alias("size"))
    )
    bins = bins.withColumn(
        "rest",
        quota - F.sum(size).over(Window.partitionBy("source").orderBy("lane")) + size,
    )
    cutoff_bins = bins.where((quota > 0) & (quota <= size)).drop("size")
    draws = join_source(docs, cutoff_bins).where(bin_id == F.col("lane"))
    draws = draws.groupBy("source", "lanes", "lane", "rest", draw.alias("draw")).agg(
        F.sum(size).alias("size")
    )
    draws = draws.withColumn(
        "taken",
        F.sum(size).over(Window.partitionBy("source").orderBy("draw")) - size / 2
        <= quota,
    )
    cutoff = F.max(
        F.when(F.col("taken"), F.col("draw")).otherwise(F.col("lane") / F.col("lanes"))
    )
    plan = join_source(
        sources, draws.groupBy("source").agg(cutoff.alias("cut")), "left"
    )
    plan = plan.select(
        F.col("source").alias("planned"), "source_size", "target", "whole", "cut"
    )
    return broadcast_if_small(materialize_step(plan), plan_bytes)
