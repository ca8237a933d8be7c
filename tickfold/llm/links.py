"""Shared similarity join steps: exact deduplication, tiled pairwise comparison and connected components.

Matching pairs (links) are never emitted. In an oversized group, members close enough to the centre are
guaranteed to match each other, so they form a clique (a core) and are not compared. Comparisons are also
skipped within an independent set, whose members are guaranteed not to match each other, such as pages that
share only boilerplate. All other pairs are compared in tiles of bounded size, which output only per-row
link counts and a spanning forest of the links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickfold.operators.grouped import Columns, Group, apply_per_group
from tickfold.runtime import materialize_step, release_step, replace_step

# Approximate sample size for estimating an oversized group's centre. Results are exact for any centre.
_REFERENCE_SAMPLE_SIZE = 15
# Approximate number of pairs compared per batch within a tile.
_PAIRS_PER_BATCH = 2**20
# Entry kinds, and the kinds that each must be compared with.
_RESIDENT, _CORE_RESIDENT, _GUEST, _CORE_GUEST = _KINDS = range(4)
_COMPARABLE_KINDS = (
    _KINDS,
    (_RESIDENT, _GUEST),
    (_RESIDENT, _CORE_RESIDENT),
    (_RESIDENT,),
)


class Similarity(NamedTuple):
    """Callbacks that define how payloads are compared within a task.

    Attributes:
        links: Takes a tile's right side and returns a function that flags matching pairs, given a batch of
            left rows and a mask of candidate pairs.
        central: Takes a reference sample and some members, and flags the members close enough to the
            sample's centre that any two of them match.
        strangers: Called on the driver. Takes a DataFrame of payloads and returns an independent set of its
            ``node``s, in which no two match.
    """

    links: Callable[[Group], Callable[[Group, np.ndarray], np.ndarray]]
    central: Callable[[Group, Group], np.ndarray]
    strangers: Callable[[DataFrame], DataFrame] | None = None


def skew_join_totals(
    df: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate over its ``keys``, tolerating heavily skewed keys.

    A join that reuses the aggregate's partitioning cannot be split. Once the aggregate is materialized, Spark
    broadcasts it if its files are small, and otherwise splits the join's skewed partitions.
    """
    return df.join(materialize_step(totals), list(keys), how)


def group_by_fingerprint(df: DataFrame) -> DataFrame:
    """Map each ``id`` to the minimum id (``node``) and id count (``copies``) for its ``fingerprint``.

    Rows with a null fingerprint are treated as unique. A repeated id counts once, with its minimum
    fingerprint. The result is materialized.
    """
    members = (
        df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    nodes = (
        members.dropna()
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    )
    joined = skew_join_totals(
        members, nodes.where(F.col("copies") > 1), ["fingerprint"], "left"
    )
    return materialize_step(
        joined.withColumn("node", F.coalesce("node", "id")).fillna({"copies": 1})
    )


def select_representatives(df: DataFrame, members: DataFrame) -> DataFrame:
    """Materialize one representative row of ``df`` per node in ``members``, joining on ``id`` and ``fingerprint``."""
    keys = ["id", "fingerprint"]
    return materialize_step(
        df.join(members.where(F.col("id") == F.col("node")), keys).dropDuplicates(keys)
    )


def compare_groups(
    entries: DataFrame, keys: Sequence[str], payloads: DataFrame, similarity: Similarity
) -> DataFrame:
    """Match each ``resident`` entry against entries with the same ``keys``. Return ``node``, ``root`` and ``n_links``.

    Each entry has a ``node`` and a ``load``, the fraction of one side of a tile that it occupies. ``payloads``
    holds each node's ``copies`` and the columns that ``similarity`` needs. Both tables are read several times.
    """
    oversized = _find_oversized_groups(entries.where("resident"), keys)
    cores = _find_dense_cores(oversized, keys, payloads, similarity.central)
    # Pairs with the same ``core`` are skipped. The independent set is treated as one core, keyed by its minimum node.
    core_ids = cores.select("node", F.col("root").alias("core"))
    if similarity.strangers:
        non_core = payloads.join(oversized.join(cores, "node", "anti"), "node", "semi")
        independent_set = materialize_step(similarity.strangers(non_core))
        core_ids = core_ids.union(
            independent_set.withColumn(
                "core", F.lit(independent_set.agg(F.min("node")).first()[0])
            )
        )
    entries = entries.join(core_ids, "node", "left")

    def compare_tile(tile: Group) -> Iterator[Columns]:
        on_left = tile["lane"] == tile["low"]
        is_diagonal = tile.first("low") == tile.first("high")
        on_right = on_left if is_diagonal else ~on_left
        columns = np.flatnonzero(on_right)
        copies = tile["copies"]
        core = tile["core"]
        find_links = (
            similarity.links(tile if is_diagonal else tile.where(on_right))
            if len(columns)
            else None
        )
        n_links = np.zeros(len(tile), np.int64)
        parents = np.arange(len(tile))
        for rows in np.array_split(
            np.flatnonzero(on_left),
            on_left.sum() * len(columns) // _PAIRS_PER_BATCH + 1,
        ):
            candidates = (core[rows, None] != core[columns]) & (
                (rows[:, None] < columns) | (not is_diagonal)
            )
            if candidates.any():
                linked = find_links(Group(tile.table.take(rows)), candidates)
                n_links[rows] += linked @ copies[columns]
                n_links[columns] += copies[rows] @ linked
                left, right = np.nonzero(
                    linked & (parents[rows, None] != parents[columns])
                )
                parents = _union_components(parents, rows[left], columns[right])
        nodes, linked = tile["node"], n_links > 0
        yield {
            "node": nodes[linked],
            "root": nodes[parents[linked]],
            "n_links": n_links[linked],
        }

    # Tile sizes vary by 100x, so range partitioning balances row counts better than hash partitioning.
    tile_keys = [*keys, "low", "high"]
    partitioned = (
        _tiles(entries, keys).join(payloads, "node").repartitionByRange(*tile_keys)
    )
    link_stats = apply_per_group(
        partitioned,
        tile_keys,
        "node",
        compare_tile,
        "node bigint, root bigint, n_links bigint",
    )
    return materialize_step(link_stats.select(cores.columns)).union(cores)


def summarize_links(members: DataFrame, link_stats: DataFrame) -> DataFrame:
    """Return each member's ``id``, ``n_links`` (including duplicates) and ``component`` (minimum reachable id)."""
    roots = connected_components(link_stats.select("node", "root"))
    counts_and_roots = link_stats.drop("root").unionByName(
        roots, allowMissingColumns=True
    )
    nodes = counts_and_roots.groupBy("node").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    )
    return skew_join_totals(members, nodes, ["node"], "left").select(
        "id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the minimum id in its component.

    Large-star and small-star steps alternate until the graph is a set of stars (Kiveris et al., 2014),
    which takes a logarithmic number of steps even for a chain. Adjacency lists are never built.
    """
    edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("root")
    )
    is_large_star = True
    materialized = None
    unconverged = None
    while True:
        edges = materialized = replace_step(
            materialized, edges.where(F.col("node") != F.col("root")).distinct()
        )
        release_step(unconverged)
        aggs = (
            F.min("root").alias("least"),
            F.count("root").alias("n_roots"),
            F.count("*").alias("n_ends"),
        )
        node_stats = (
            edges.union(edges.select("root", F.lit(None))).groupBy("node").agg(*aggs)
        )
        # In a star, a node has either no root, or one root and no other edges.
        unconverged = materialize_step(
            node_stats.where((F.col("n_roots") > 0) & (F.col("n_ends") > 1)).select(
                "node", "least"
            )
        )
        if unconverged.count() == 0:
            return edges
        if is_large_star:
            joined = edges.join(
                unconverged.withColumnRenamed("node", "root"), "root", "left"
            )
            edges = joined.select("node", F.coalesce("least", "root").alias("root"))
        else:
            endpoints = F.explode(F.array("node", "root")).alias("node")
            edges = edges.join(unconverged, "node", "left").select(
                endpoints, F.coalesce("least", "root").alias("root")
            )
        is_large_star = not is_large_star


def _find_oversized_groups(
    resident_entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize the nodes in groups too large for one tile side, each with its largest group (of size ``crowd``)."""
    size_aggs = F.count("*").alias("crowd"), F.ceil(F.sum("load")).alias("lanes")
    oversized = skew_join_totals(
        resident_entries,
        resident_entries.groupBy(*keys).agg(*size_aggs).where(F.col("lanes") > 1),
        keys,
    )
    largest = oversized.groupBy("node").agg(
        F.max(F.struct("crowd", "lanes", *keys)).alias("of")
    )
    return materialize_step(largest.select("node", "of.*"))


def _find_dense_cores(
    oversized: DataFrame, keys: Sequence[str], payloads: DataFrame, is_central: Callable
) -> DataFrame:
    """Return the nodes near the centre of their largest group, which form that group's core.

    ``root`` is the core's minimum node and ``n_links`` counts links within the core. Each group is
    processed in hash buckets (``lane``), with its reference sample replicated to every bucket.
    """
    hash_bucket = F.pmod(F.xxhash64("node"), "lanes")
    in_sample = F.pmod(F.xxhash64("node", "lanes"), "crowd") < _REFERENCE_SAMPLE_SIZE
    bucket = F.explode(
        F.when(in_sample, F.sequence(F.lit(0), F.col("lanes") - 1)).otherwise(
            F.array(hash_bucket)
        )
    )
    bucketed = oversized.select(
        *keys,
        "node",
        hash_bucket.alias("own"),
        in_sample.alias("on_panel"),
        bucket.alias("lane"),
    )

    def select_core_nodes(group: Group) -> Iterator[Columns]:
        sample = group.where(group["on_panel"])
        members = group.where(group["own"] == group["lane"])
        if len(sample) and len(members):
            in_core = is_central(sample, members)
            yield {
                "node": members["node"][in_core],
                "copies": members["copies"][in_core],
            }

    core_nodes = apply_per_group(
        bucketed.join(payloads, "node"),
        [*keys, "lane"],
        "node",
        select_core_nodes,
        "node bigint, copies bigint",
    )
    core_nodes = materialize_step(core_nodes)
    totals = core_nodes.groupBy(*keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return skew_join_totals(core_nodes, totals, keys).select(
        "node", "root", (F.col("total") - F.col("copies")).alias("n_links")
    )


def _tiles(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign each entry to a hash bucket (``lane``) and replicate it to every tile that needs it.

    A tile is a pair of buckets, ``low`` and ``high``. A group's entries are split into four kinds by their
    ``resident`` flag and whether they belong to its largest core. Each kind gets as many buckets as its
    load requires. Bucket ``i`` of a kind has id ``4 * i + kind``.
    """
    is_resident = F.col("resident")
    load = F.col("load")
    resident_load, guest_load = (
        F.sum(F.when(condition, load).otherwise(0))
        for condition in (is_resident, ~is_resident)
    )
    by_core = entries.groupBy(*keys, "core").agg(
        resident_load.alias("home"), guest_load.alias("away"), F.count("*").alias("n")
    )
    total_load = F.col("home") + F.col("away")
    largest_core = F.max(
        F.when(
            F.col("core").isNotNull() & (total_load > 1),
            F.struct(total_load, "core", "home", "away"),
        )
    )
    core_loads = [
        F.coalesce(largest_core[name], F.lit(0.0)) for name in ("home", "away")
    ]
    load_by_kind = F.array(
        F.sum("home") - core_loads[0],
        core_loads[0],
        F.sum("away") - core_loads[1],
        core_loads[1],
    )
    groups = by_core.groupBy(*keys).agg(
        largest_core["core"].alias("largest"),
        F.transform(load_by_kind, lambda total: F.ceil(total)).alias("lanes"),
        ((F.sum("n") > 1) & (F.sum("home") > 0)).alias("has_pairs"),
    )

    def get_bucket_ids(kind: Column) -> Column:
        return F.transform(
            F.array_repeat(kind, F.col("lanes")[kind].cast("int")),
            lambda _, i: 4 * i + kind,
        )

    in_core = F.coalesce(F.col("core") == F.col("largest"), F.lit(False))
    kind = F.when(is_resident, _RESIDENT).otherwise(_GUEST) + in_core.cast("int")
    comparable_kinds = F.array(*(F.lit(list(kinds)) for kinds in _COMPARABLE_KINDS))[
        kind
    ]
    replicated = skew_join_totals(entries, groups.where("has_pairs"), keys).select(
        *keys,
        "node",
        F.coalesce("core", "node").alias("core"),
        (4 * F.pmod(F.xxhash64("node"), F.col("lanes")[kind]) + kind).alias("lane"),
        F.explode(F.flatten(F.transform(comparable_kinds, get_bucket_ids))).alias(
            "other"
        ),
    )
    return replicated.withColumns(
        {"low": F.least("lane", "other"), "high": F.greatest("lane", "other")}
    ).drop("other")


def _union_components(
    parents: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Merge edges ``(one[i], other[i])`` into union-find ``parents`` and return each node's minimum reachable index."""
    one, other = parents[one], parents[other]
    while len(one):
        np.minimum.at(parents, np.maximum(one, other), np.minimum(one, other))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        unmerged = parents[one] != parents[other]
        one = parents[one[unmerged]]
        other = parents[other[unmerged]]
    return parents
