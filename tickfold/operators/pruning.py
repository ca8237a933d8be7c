"""Prune group members that are highly correlated with a preferred member."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.operators import pairs
from tickfold.operators.grouped import Columns, Group, apply_per_cogroup
from tickfold.operators.panel import Panel
from tickfold.runtime import materialize_step, replace_step, get_task_limit


def prune_members(
    panel: Panel, threshold: float, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the members of groups that have series, with ``kept`` and ``replaced_by`` columns added.

    Members are selected greedily in ``order_by`` order, which must have no ties. A member is kept unless its
    returns correlate at ``threshold`` or more with an earlier kept member; the first such member replaces it.
    A dropped member therefore never eliminates another. Large groups are processed block by block in rank order.
    """
    keys = list(panel.keys)
    block_size = get_task_limit(panel.members.sparkSession, "membersPerBlock")
    members = materialize_step(
        panel.with_rank(panel.members.join(panel.dated, keys, "semi"), order_by, "rank")
    )
    edges = pairs.orient_pairs(
        pairs.find_correlated_pairs(
            panel.with_members(members), threshold, carry=["rank"]
        ),
        "rank",
    )
    edges = materialize_step(
        edges.select(*keys, "symbol_a", "rank_a", F.col("rank_b").alias("rank"))
    )

    def prune_block(candidates: Group, block_edges: Group) -> Iterator[Columns]:
        is_kept = np.zeros(block_size, bool)
        adjacency = np.zeros((block_size, block_size), bool)
        adjacency[
            block_edges["rank"] % block_size, block_edges["rank_a"] % block_size
        ] = True
        for i in candidates["rank"] % block_size:
            is_kept[i] = not (adjacency[i] & is_kept).any()
        yield {"rank_a": candidates["rank"][is_kept[candidates["rank"] % block_size]]}

    kept_ranks = members.select(*keys, F.col("rank").alias("rank_a")).limit(0)
    for block in range(panel.max_blocks):
        rank_range = block * block_size + 1, (block + 1) * block_size
        redundant = edges.join(kept_ranks, [*keys, "rank_a"], "semi")
        candidates = members.where(F.col("rank").between(*rank_range)).join(
            redundant, [*keys, "rank"], "anti"
        )
        block_edges = edges.where(
            F.col("rank_a").between(*rank_range) & F.col("rank").between(*rank_range)
        ).drop("symbol_a")
        kept_in_block = apply_per_cogroup(
            candidates.select(*keys, "rank"),
            block_edges,
            keys,
            "rank",
            prune_block,
            "rank_a int",
        )
        kept_ranks = replace_step(kept_ranks, kept_ranks.union(kept_in_block))

    replaced_by = F.min_by("symbol_a", "rank_a").alias("replaced_by")
    replacements = (
        edges.join(kept_ranks, [*keys, "rank_a"], "semi")
        .groupBy(*keys, "rank")
        .agg(replaced_by)
    )
    joined = members.join(replacements, [*keys, "rank"], "left")
    return joined.select(
        *panel.members.columns,
        F.col("replaced_by").isNull().alias("kept"),
        "replaced_by",
    )
