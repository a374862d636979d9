"""K-means clusters of whole-number vectors, skipping comparisons that geometry rules out.

Every vector keeps its cluster and a lower bound on its distance to all other centroids. When centroids
move, the bound is loosened and the distance to the own centroid measured anew; only if that reaches
the bound is the vector compared with all centroids, exactly, in whole numbers.

The loosening is less than the full drift of a centroid. A cluster's vectors lie in a sphere around its
old centroid. Seen from the middle of a centroid's path, a vector comes closer by at most the drift
times the cosine of the angle between the path and the vector, so the least angle to the sphere, found in
the plane through the path and the sphere's centre, bounds what any of its vectors can lose.

Components are scaled and rounded down to whole numbers, as are the means, so clusters do not depend
on how rows are dealt. Left out are vectors that are null, have another length, or hold a null, a
component that is not finite or one of 2^27 or more after scaling. Rows with null or repeated ids count as
vectors of their own. With fewer vectors than clusters, each starts one; an empty table has none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.corpus import read_table, saved

#: Least magnitude of a component that could take a squared distance out of 64 bits.
TOO_LARGE = 1 << 27
#: Share of a distance by which bounds are widened, far above the rounding of their arithmetic.
MARGIN = 1e-6
#: Vectors compared with all centroids at once.
ROWS = 4096

STATE = "id long, vector array<int>, cluster int, distance long, bound double"


def whole_vectors(table: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """`id` and whole-number `vector` of every usable row."""
    scaled = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE, F.lit(False)))
    return table.filter(usable).select(F.col(key).cast("long").alias("id"), scaled.cast("array<int>").alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the least digests of seed and id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    chosen = vectors.orderBy(digest, "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in chosen], dtype=np.int64)


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances between rows, exact."""
    apart = vectors - centroids
    return np.einsum("...i,...i->...", apart, apart)


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """Per cluster: the most by which any other centroid can have come closer to one of its vectors.

    `radius` holds each cluster's largest distance from its old centroid.
    """
    a, b = old.astype(float), new.astype(float)
    middle, path = (a + b) / 2, b - a
    drift = np.linalg.norm(path, axis=1)
    out = a[:, None] - middle[None]
    away = np.linalg.norm(out, axis=2)
    along = np.einsum("ijk,jk->ij", out, path)
    size = away * drift
    towards = np.clip(np.divide(along, size, out=np.ones_like(size), where=size > 0), -1, 1)
    outside = away > radius[:, None]
    reach = np.divide(radius[:, None], away, out=np.ones_like(away), where=outside)
    inside = np.sqrt(1 - reach**2)
    # The cosine of the angle to the sphere's centre less the sphere's own, or 1 if the path points into it or starts there.
    nearest = np.where(~outside | (towards >= inside), 1.0, towards * inside + np.sqrt(1 - towards**2) * reach)
    closer = drift * np.clip(nearest + MARGIN, 0, 1)
    np.fill_diagonal(closer, 0)
    return closer.max(axis=1)


def assign(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cluster, squared distance and distance to the second nearest centroid of each vector."""
    distances = np.stack([squared(vectors, c) for c in centroids], axis=1)
    cluster = distances.argmin(axis=1)
    own = distances[np.arange(len(vectors)), cluster]
    distances[np.arange(len(vectors)), cluster] = np.iinfo(np.int64).max
    return cluster, own, np.sqrt(distances.min(axis=1).astype(float))


def reassigned(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None = None) -> DataFrame:
    """Give every vector to its nearest centroid, the one with the least number if several are.

    `loosened` holds per cluster what its vectors' bounds lose; without it, all vectors are compared with all centroids.
    """

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = np.asarray(batch["vector"].flatten()).reshape(batch.num_rows, -1).astype(np.int64)
                if loosened is None:
                    cluster, distance, bound = assign(vectors, centroids)
                else:
                    cluster = np.array(batch["cluster"])
                    distance, bound = squared(vectors, centroids[cluster]), np.asarray(batch["bound"]) - loosened[cluster]
                    open_ = np.flatnonzero(np.sqrt(distance.astype(float)) * (1 + MARGIN) >= bound * (1 - MARGIN))
                    if len(open_):
                        distance, bound = distance.copy(), bound.copy()
                        cluster[open_], distance[open_], bound[open_] = assign(vectors[open_], centroids)
                columns = [batch["id"], batch["vector"], pa.array(cluster, pa.int32()), pa.array(distance), pa.array(bound)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "cluster", "distance", "bound"])

    return state.mapInArrow(move, STATE)


def moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each cluster's mean, rounded down, and its radius around the old centroid. Clusters without vectors stay."""
    sums = [F.sum(F.col("vector")[k].cast("long")).alias(f"s{k}") for k in range(centroids.shape[1])]
    new, radius = centroids.copy(), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"), *sums).collect():
        new[row["cluster"]] = [row[f"s{k}"] // row["n"] for k in range(centroids.shape[1])]
        radius[row["cluster"]] = np.sqrt(float(row["far"])) * (1 + MARGIN)
    return new, radius


def clustered(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """Clusters of `vectors` (id, vector): each with its `cluster` and squared `distance`, and the centroids.

    Each round's assignment is written to the shared checkpoint folder, so a lost executor repeats one round at most.
    """
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return vectors.withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")}), centroids
    state = saved(reassigned(vectors, centroids), "clusters")
    for _ in range(rounds):
        new, radius = moved(state, centroids)
        state = saved(reassigned(state, new, loosening(centroids, new, radius)), "clusters")
        centroids = new
    return state, centroids


def digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def of_cluster(values: list) -> Column:
    """The value at the place that a row's cluster names."""
    return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)


def clustered_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Clusters of all embeddings, with each cluster's inertia (sum of squared distances) and the digest of its centroid."""
    vectors = whole_vectors(read_table(spark, tables, "embeddings"), "vec_id", "embedding", 64, 64)
    state, centroids = clustered(vectors)
    inertia = [0] * max(1, len(centroids))
    for row in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect():
        inertia[row["cluster"]] = row["inertia"]
    return state.select(
        F.col("id").alias("vec_id"), "cluster", "distance", of_cluster(inertia).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"), of_cluster([digest(c) for c in centroids] or [""]).alias("centroid_sha256"),
    )
