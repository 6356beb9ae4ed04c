"""Clusters of embedding vectors around centroids, in whole numbers.

Each component x becomes the integer floor(scale * x), so that sums, means and distances are exact and
don't depend on how rows are dealt to tasks. A round assigns every vector to its nearest centroid and
moves each centroid to the floored mean of its vectors.

The nearest centroid is found by an equal-average equal-variance search. Centroids are looked at
outward from the vector's own mean. For vectors x and c of k components with sums S and deviations
V = sqrt(sum((x_i - mean)^2)), the squared distance is at least (Sx - Sc)^2 / k + (Vx - Vc)^2. So a
vector is done once the first term alone exceeds its best distance, and a centroid is passed over if both
do. Only the others' distances are computed, in integers.

Only centroids (``clusters`` rows) reach the driver; sums are formed per task and then by Spark.

Results for odd input: null vectors, and those of another length or with a null, NaN or infinite
component, are left out. Repeated rows count each time. With fewer vectors than clusters each vector is a
centroid at the start; without any, the result is empty. A component whose integer exceeds ``MAX_COMPONENT``
is an error, as squared distances would not fit into 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloop.llm.tables import stored
from ledgerloop.sources.tables import read_table

MAX_COMPONENT = 2**26


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``x``, the integer components, of the vectors that are complete."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is greater than infinity
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.filter((F.size("embedding") == size) & finite).select("vec_id", steps.alias("x"))
    fits = F.forall("x", lambda x: F.abs(x) <= MAX_COMPONENT)
    return kept.select("vec_id", F.when(fits, F.col("x")).otherwise(F.raise_error(F.lit("a component is too large for exact distances"))).cast("array<int>").alias("x"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded id hashes are smallest, in the order of the hashes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["x"] for r in vectors.orderBy(order, "x").select("x").limit(clusters).collect()], np.int64)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; of equally near ones, the smaller number."""
    size = x.shape[1]
    sums, centroid_sums = x.sum(1), centroids.sum(1)
    spread, centroid_spread = (np.sqrt(np.square(v - s[:, None] / size).sum(1)) for v, s in ((x, sums), (centroids, centroid_sums)))
    by_mean = np.square((sums[:, None] - centroid_sums).astype(float)) / size
    outward = np.argsort(by_mean, axis=1, kind="stable")
    best, number = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
    open_rows = np.arange(len(x))
    for step in range(len(centroids)):
        tried = outward[open_rows, step]
        bound = by_mean[open_rows, tried]
        # The bounds are rounded; the margin keeps a centroid that is exactly as near as the best one.
        limit = best[open_rows] * (1 + 1e-9) + 1e-3
        going = bound <= limit
        open_rows, tried, bound, limit = open_rows[going], tried[going], bound[going], limit[going]
        if not len(open_rows):
            break
        near = bound + np.square(spread[open_rows] - centroid_spread[tried]) <= limit
        rows, tried = open_rows[near], tried[near]
        distance = np.square(x[rows] - centroids[tried]).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (tried < number[rows]))
        best[rows[closer]], number[rows[closer]] = distance[closer], tried[closer]
    return number, best


def _components(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays where it is."""
    clusters, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            x = _components(batch, size)
            number, _ = nearest(x, centroids)
            np.add.at(total, number, x)
            count += np.bincount(number, minlength=clusters)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": used.astype(np.int32), "n": count[used], "total": list(total[used])})

    parts = vectors.select("x").mapInArrow(sums, "cluster int, n long, total array<long>")
    whole = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
    new = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), *whole).collect():
        new[row["cluster"]] = [int(row[f"s{i}"]) // row["n"] for i in range(size)]
    return new


def cluster(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every complete vector, and the final centroids."""
    whole = stored(whole_vectors(vectors, size, scale), "vectors")
    centroids = first_centroids(whole, clusters, seed).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(whole, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_components(batch, size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    id_type = whole.schema["vec_id"].dataType.simpleString()
    return whole.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), centroids


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of the embeddings table, with its cluster's and the whole table's sum of distances."""
    found, centroids = cluster(read_table(spark, tables_dir, "embeddings"))
    found = stored(found, "clusters")
    sums = {r["cluster"]: r["s"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = [(i, sums[i], sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids.tolist()) if i in sums]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
