"""K-means over embeddings, using exact integer arithmetic so results do not depend on partitioning.

Each iteration builds and broadcasts a vantage-point tree over the centroids. Tasks use it to assign
their vectors and emit one partial sum per cluster and component. Vectors are shuffled only to
repartition an input that is too small to give every core a task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import literal, aggregate_by
from pairomics.functions.numeric import is_present
from pairomics.llm.arrays import make_struct_array
from pairomics.llm.vantage_tree import VantageTree, build_tree, find_nearest_centroids
from pairomics.session import ensure_parallelism
from pairomics.settings import InvalidInput
from pairomics.workspace import materialize

MAX_CENTROID_COMPONENTS = 2**23
"""Maximum total number of components across all centroids (64 MB)."""


class Clustering(NamedTuple):
    """K-means result. ``members`` has each ``vec_id``, its ``cluster`` and its squared ``distance``.
    ``clusters`` has each ``centroid``, ``size`` and ``inertia`` (summed distance), even if empty.
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding``, quantizing each component x to floor(scale * x).

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    of the ``rounds`` updates every non-empty cluster's centroid to the mean of its members, rounded
    down. Ties go to the lowest cluster id.

    A vector is dropped if it is null, does not have exactly ``dimensions`` components, or has a null
    or non-finite component. Rows with null or duplicate ids are clustered normally, but null ids are
    chosen last as initial centroids. Fewer than ``k`` vectors yield one cluster per vector, and empty
    input yields none. Other columns are ignored. 64-bit overflow raises an error instead of wrapping.
    """
    _validate_centroid_size(k, dimensions)
    points = materialize(_quantize_vectors(vectors, dimensions, scale))
    sample_order = F.expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last()
    initial_points = points.orderBy(sample_order, "point").limit(k).toArrow()
    centroids = _to_matrix(initial_points["point"].combine_chunks(), dimensions)
    for _ in range(rounds):
        previous_centroids = centroids
        centroids = _update_centroids(points, centroids)
        if np.array_equal(previous_centroids, centroids):
            break
    members = materialize(_assign_clusters(points, centroids))
    return Clustering(members, materialize(_summarize_clusters(members, centroids)))


def assign_vectors(
    vectors: DataFrame, clusters: DataFrame, scale: int = 64
) -> DataFrame:
    """Assign new vectors to existing ``clusters`` that were fitted with the same ``scale``.

    Centroids are not updated. Invalid vectors and ids are handled as in :func:`cluster_vectors`.
    """
    k, dimensions = clusters.selectExpr(
        "count(*)", "nvl(max(size(centroid)), 0)"
    ).first()
    _validate_centroid_size(k, dimensions)
    centroids = (
        clusters.select("cluster", "centroid").toArrow().sort_by("cluster")["centroid"]
    )
    points = _quantize_vectors(vectors, dimensions, scale)
    return _assign_clusters(points, _to_matrix(centroids.combine_chunks(), dimensions))


def _validate_centroid_size(k: int, dimensions: int) -> None:
    if min(k, dimensions) < 1 or k * dimensions > MAX_CENTROID_COMPONENTS:
        raise InvalidInput(
            f"centroids need 1 to {MAX_CENTROID_COMPONENTS} components in all"
        )


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> {is_present('double(x)')})"
    valid_vectors = ensure_parallelism(
        vectors.select("vec_id", "embedding"), "vec_id"
    ).filter(is_valid)
    scaled = f"{literal(float(scale))} * double(x)"
    quantized = f"IF(abs({scaled}) < pow(2, 63), floor({scaled}), raise_error('component too large'))"
    return valid_vectors.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantized}) AS point"
    )


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return np.asarray(points.flatten()).reshape(-1, dimensions)


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    broadcast_tree = points.sparkSession.sparkContext.broadcast(
        tuple(build_tree(centroids))
    )
    k, dimensions = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Sum the upper and lower 32 bits separately to avoid overflow within a task.
        upper, lower = np.zeros((2, k, dimensions), np.int64)
        cluster_sizes = np.zeros(k, np.int64)
        for batch in batches:
            matrix = _to_matrix(batch["point"], dimensions)
            cluster_ids = find_nearest_centroids(
                VantageTree(*broadcast_tree.value), matrix
            ).cluster
            np.add.at(upper, cluster_ids, matrix >> 32)
            np.add.at(lower, cluster_ids, matrix & (2**32 - 1))
            cluster_sizes += np.bincount(cluster_ids, minlength=k)
        counts = cluster_sizes.repeat(dimensions)
        columns = {
            "cell": np.arange(counts.size),
            "upper": upper.ravel(),
            "lower": lower.ravel(),
            "n": counts,
        }
        yield pa.record_batch(columns).filter(counts > 0)

    partial_sums = points.select("point").mapInArrow(
        compute_partial_sums, "cell long, upper long, lower long, n long"
    )
    total = f"sum(CAST(upper AS DECIMAL(20)) * {2**32} + lower)"
    floor_mean = f"({total} - pmod({total}, sum(n))) DIV sum(n)"
    means = aggregate_by(partial_sums, ["cell"], mean=floor_mean).toArrow()
    broadcast_tree.destroy()
    updated_centroids = centroids.copy()
    updated_centroids.flat[np.asarray(means["cell"])] = np.asarray(means["mean"])
    return updated_centroids


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    broadcast_tree = points.sparkSession.sparkContext.broadcast(
        tuple(build_tree(centroids))
    )
    dimensions = centroids.shape[1]

    @F.arrow_udf("struct<cluster: int, distance: bigint>")
    def assign(batch: pa.Array) -> pa.Array:
        nearest = find_nearest_centroids(
            VantageTree(*broadcast_tree.value), _to_matrix(batch, dimensions)
        )
        return make_struct_array(
            cluster=nearest.cluster, distance=nearest.distance.astype(np.int64)
        )

    return points.select("vec_id", assign("point").alias("found")).select(
        "vec_id", "found.*"
    )


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    indices = np.arange(len(centroids) + 1, dtype=np.int32)
    centroid_array = pa.ListArray.from_arrays(
        indices * centroids.shape[1], centroids.ravel()
    )
    centroid_table = pa.table({"cluster": indices[:-1], "centroid": centroid_array})
    cluster_stats = aggregate_by(
        members, ["cluster"], size="count(*)", inertia="sum(distance)"
    )
    return (
        members.sparkSession.createDataFrame(centroid_table)
        .join(cluster_stats, "cluster", "left")
        .fillna(0)
    )
