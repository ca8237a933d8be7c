"""Near-duplicate vector detection with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a unit vector is quantized with its own codebook, which defines a grid of cells. A vector
is assigned to its nearest cell and probes other cells in order of distance, up to the search radius
needed for the target recall. Probing vectors are then verified against the vectors assigned to each
cell by exact cosine similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.llm.links import (
    Similarity,
    group_by_fingerprint,
    compare_groups,
    summarize_links,
    select_representatives,
)
from tickfold.llm.sampling import bounded_sample
from tickfold.operators.grouped import Group, arrow_to_matrix
from tickfold.runtime import materialize_step

_BLOCKING_KEYS = ("label", "width")
_VECTORS_PER_BATCH = 1024
_ELEMENTS_PER_TILE_SIDE = 2**20
_KMEANS_ITERATIONS = 10
_SAMPLES_PER_CENTROID = 8
_CALIBRATION_PAIRS = 8192


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index with one codebook per vector half.

    ``reach`` is the search radius: how far a probed cell's squared distance may exceed that of the nearest cell.
    """

    front: np.ndarray
    back: np.ndarray
    reach: float = 0.0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_centroids: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> MultiIndex:
        """Train the codebooks on unit vectors and calibrate ``reach`` to achieve ``recall`` on worst-case pairs.

        Worst-case pairs have a similarity of exactly ``threshold``. They are generated by rotating sampled
        vectors towards other samples, so they differ along the directions in which the data varies.
        """
        rng = np.random.default_rng(seed)
        halves, max_sq_distance = np.array_split(sample, 2, axis=1), 2 * (1 - threshold)
        index = cls(
            *(
                _fit_centroids(half, n_centroids, max_sq_distance, rng)
                for half in halves
            )
        )
        required_radii = []
        for _ in range(_CALIBRATION_PAIRS // _VECTORS_PER_BATCH):
            vectors, targets = sample[
                rng.integers(len(sample), size=(2, _VECTORS_PER_BATCH))
            ]
            orthogonal = targets + rng.normal(0, 1e-6, targets.shape)
            orthogonal = normalize_vectors(
                orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
            )
            rotated = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
            halves = zip(index.distances(vectors), index.distances(rotated))
            required_radii.append(
                sum(
                    dists[np.arange(len(dists)), rotated_dists.argmin(axis=1)]
                    for dists, rotated_dists in halves
                )
            )
        return replace(
            index, reach=float(np.quantile(required_radii, recall, method="higher"))
        )

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to every centroid minus that to the nearest centroid."""
        front_dim = self.front.shape[1]
        total_dim = self.front.shape[1] + self.back.shape[1]
        resized = np.pad(
            vectors[:, :total_dim], ((0, 0), (0, max(total_dim - vectors.shape[1], 0)))
        )
        halves = (
            _offset_distances(resized[:, :front_dim], self.front),
            _offset_distances(resized[:, front_dim:], self.back),
        )
        return [half - half.min(axis=1, keepdims=True) for half in halves]

    def traverse(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of rows with another cell within ``reach``, and the id of that cell, nearest first.

        This is the multi-sequence algorithm, vectorized over all rows. With both halves' centroids sorted
        by distance, the next nearest cell is always on the frontier of the cells visited so far.
        """
        front_dists, back_dists = self.distances(vectors)
        front_order = np.argsort(front_dists, kind="stable")
        back_order = np.argsort(back_dists, kind="stable")
        front_dists = np.sort(front_dists)
        back_dists = np.pad(
            np.sort(back_dists), ((0, 0), (0, 1)), constant_values=np.inf
        )
        frontier = np.zeros(front_dists.shape, np.intp)
        rows = np.arange(len(vectors))
        for step in range(1, len(self.front) * len(self.back) + 1):
            frontier_dists = (
                front_dists[rows, :step]
                + back_dists[rows[:, None], frontier[rows, :step]]
            )
            in_radius = frontier_dists.min(axis=1) <= self.reach
            rows = rows[in_radius]
            front_rank = frontier_dists.argmin(axis=1)[in_radius]
            if not len(rows):
                return
            yield rows, front_order[rows, front_rank] * len(self.back) + back_order[
                rows, frontier[rows, front_rank]
            ]
            frontier[rows, front_rank] += 1


def find_near_duplicate_vectors(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    recall: float = 0.99,
    rows_per_cell: int = 256,
    sample_rows: int = 16_384,
    tile_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's ``vec_id``, ``n_links``, ``component_id`` (min id in its connected component) and ``kept``.

    The input has ``vec_id``, ``embedding`` and ``label``. Two rows are linked if their labels and dimensions
    match and their double-precision cosine similarity is at least ``threshold``. A pair exactly at the
    threshold is found with probability ``recall`` and closer pairs with higher probability; there are no
    false positives. The codebooks are trained on at most ``sample_rows`` vectors, sized for ``rows_per_cell``,
    and used to index every row. Oversized cells are split into tiles of about ``tile_rows`` by ``tile_rows``
    vectors, or fewer for high-dimensional vectors. Exact duplicates are compared only once.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    component, are never linked. Rows with the same id count once, rows with a null id are dropped,
    and other columns are ignored. Empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("the threshold and the recall must lie in (0, 1]")
    members, nodes = _deduplicate_vectors(vectors)
    sample = _select_modal_dimension_vectors(
        bounded_sample(nodes, "node", sample_rows, seed)
    )
    n_centroids = max(math.ceil(math.sqrt(nodes.count() / rows_per_cell)), 4)
    index = MultiIndex.fit(
        sample,
        min(n_centroids, len(sample) // _SAMPLES_PER_CENTROID + 1),
        threshold,
        recall,
        seed,
    )

    load = F.greatest(F.col("width") / _ELEMENTS_PER_TILE_SIDE, F.lit(1 / tile_rows))
    entries = materialize_step(_assign_probe_cells(nodes, index)).withColumn(
        "load", load
    )
    link_results = compare_groups(
        entries,
        [*_BLOCKING_KEYS, "cell"],
        nodes.drop(*_BLOCKING_KEYS),
        _make_cosine_similarity(threshold),
    )
    summary = summarize_links(members, link_results).toDF(
        "vec_id", "n_links", "component_id"
    )
    return summary.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def measure_recall(
    vectors: DataFrame, result: DataFrame, *, threshold: float = 0.98, every: int = 100
) -> float:
    """Return the fraction of true links found in ``result``, for query vectors whose id is divisible by ``every``.

    Ground truth comes from a tiled brute-force comparison of each query with all vectors of its label.
    The recall is 1 if there are no true links.
    """
    members, nodes = _deduplicate_vectors(vectors)
    queries = members.where(F.col("id") % every == 0)
    query_nodes = queries.select("node", F.lit(True).alias("resident")).distinct()
    entries = (
        nodes.select("node", *_BLOCKING_KEYS)
        .join(query_nodes, "node", "left")
        .fillna({"resident": False})
    )
    entries = materialize_step(entries).withColumn(
        "load", F.lit(1 / _VECTORS_PER_BATCH)
    )
    link_results = compare_groups(
        entries,
        _BLOCKING_KEYS,
        nodes.drop(*_BLOCKING_KEYS),
        _make_cosine_similarity(threshold),
    )
    (n_true,) = summarize_links(queries, link_results).agg(F.sum("n_links")).first()
    (n_found,) = (
        result.where(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()
    )
    return n_found / n_true if n_true else 1.0


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, avoiding overflow. Zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the id-to-node mapping, and the valid nodes with their ``label``, ``width`` and ``embedding``."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    # Concatenate two differently seeded hashes for a 128-bit fingerprint.
    fingerprint = F.concat(
        *(
            F.xxhash64(F.lit(seed), "label", "embedding").cast("string")
            for seed in (1, 2)
        )
    )
    fingerprinted = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
        "label",
        F.size("embedding").alias("width"),
        "embedding",
    )
    members = group_by_fingerprint(fingerprinted)
    return members, select_representatives(fingerprinted, members).drop(
        "id", "fingerprint"
    )


def _make_cosine_similarity(threshold: float) -> Similarity:
    def make_verifier(right: Group) -> Callable[[Group, np.ndarray], np.ndarray]:
        right_unit_vectors = normalize_vectors(right["embedding"]).T
        return lambda left, pair_mask: pair_mask & (
            normalize_vectors(left["embedding"]) @ right_unit_vectors >= threshold
        )

    def is_near_centre(sample: Group, members: Group) -> np.ndarray:
        # By the triangle inequality, two vectors within half the threshold angle of the centre must be linked.
        (centre,) = normalize_vectors(
            np.median(normalize_vectors(sample["embedding"]), axis=0, keepdims=True)
        )
        return (
            normalize_vectors(members["embedding"]) @ centre
            > math.sqrt((1 + threshold) / 2) + 1e-12
        )

    return Similarity(make_verifier, is_near_centre)


def _select_modal_dimension_vectors(sample: DataFrame) -> np.ndarray:
    """Collect and normalize the sampled vectors of the most common dimension. An empty sample gives a placeholder."""
    table = sample.select("node", "width", "embedding").toArrow().sort_by("node")
    if not len(table):
        return np.ones((1, 1))
    has_modal_dim = pc.equal(table["width"], pc.mode(table["width"])[0]["mode"])
    return normalize_vectors(arrow_to_matrix(table["embedding"].filter(has_modal_dim)))


def _offset_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_centroids(
    points: np.ndarray,
    max_centroids: int,
    min_sq_distance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit up to ``max_centroids`` k-means centroids, from seeds whose squared distances exceed ``min_sq_distance``.

    Cells closer than the match distance would all have to probe each other, so a dense cluster of
    near-duplicates gets a single centroid.
    """
    seeds, sq_distances = [], np.ones(len(points))
    while len(seeds) < max_centroids and sq_distances.sum() > 0:
        seeds.append(
            points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(sq_distances, ((points - seeds[-1]) ** 2).sum(axis=1))
        sq_distances[sq_distances <= min_sq_distance] = 0
    centroids = np.array(seeds)
    batches = np.array_split(points, math.ceil(len(points) / _VECTORS_PER_BATCH))
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_offset_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _assign_probe_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Emit each node's nearest cell and the higher-numbered cells within ``reach``, so no pair is compared twice."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in Group(batch).slices(_VECTORS_PER_BATCH)
        ):
            for dim in np.unique(chunk["width"]):
                dim_group = chunk.where(chunk["width"] == dim)
                rows, cells = map(
                    np.concatenate,
                    zip(*index.traverse(normalize_vectors(dim_group["embedding"]))),
                )
                nearest_cells = cells[rows]
                should_probe = cells >= nearest_cells
                probes = dim_group.table.drop_columns("embedding").take(
                    rows[should_probe]
                )
                probes = probes.append_column("cell", pa.array(cells[should_probe]))
                yield probes.append_column(
                    "resident", pa.array((cells == nearest_cells)[should_probe])
                )

    nodes = nodes.select("node", "label", "width", "embedding")
    return nodes.mapInArrow(
        probe,
        nodes.drop("embedding").schema.add("cell", "long").add("resident", "boolean"),
    )
