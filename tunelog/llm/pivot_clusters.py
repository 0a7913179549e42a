"""Centroid clustering on integer vectors with a table of distances to fixed pivots.

A few of the vectors serve as pivots, and every vector's distances to them are
computed once and stored with it. For a centroid, the difference between its and a
vector's distance to any pivot is a lower bound of the distance between the two. So in each round
most centroids are ruled out by the stored numbers; exact integer distances are
computed only for those that may still be nearest. All results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelog import session
from tunelog.llm.support import bounded

SCALE = 64
#: Components are integers below this size, so that squared distances and their sums over 64 components fit in 64 bits.
LARGEST = 1 << 27
ROWS = 8192  # vectors that a task compares at a time


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(``id_col``, vector): vectors with ``dimensions`` finite components, each component x as floor(scale * x).

    The vector is NULL where a component is too large for exact 64-bit distances.
    """
    x = F.transform(F.col(vector_col).cast("array<double>"), lambda c: F.floor(c * F.lit(float(scale))))
    finite = F.forall(vector_col, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    small = F.forall(F.col(vector_col).cast("array<double>"), lambda c: F.abs(c * F.lit(float(scale))) < F.lit(float(LARGEST)))
    complete = (F.size(vector_col) == dimensions) & finite
    return vectors.where(complete).select(F.col(id_col), F.when(small, x).cast("array<int>").alias("vector"))


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances from every vector to every point, rounded as doubles are."""
    return np.sqrt(np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1).astype(np.float64))


def spread_out(candidates: np.ndarray, number: int) -> np.ndarray:
    """Pivots: the first candidate, then always the one whose distances to the chosen ones add up to the most."""
    chosen = [0]
    total = np.zeros(len(candidates))
    while len(chosen) < min(number, len(candidates)):
        total += distances(candidates, candidates[chosen[-1:]])[:, 0]
        total[chosen] = -1
        chosen.append(int(total.argmax()))
    return candidates[chosen]


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (of equally near ones the first) and the squared distance.

    ``to_pivots`` has the vectors' stored distances to ``pivots``.
    """
    centroid_to_pivots = distances(centroids, pivots)
    bound = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, [p]] - centroid_to_pivots[:, p]), out=bound)
    # Roots are rounded, so a bound counts a little less than it says.
    bound = np.maximum(bound * (1 - 1e-6) - 1e-6, 0) ** 2
    every = np.arange(len(vectors))
    cluster = bound.argmin(axis=1)
    best = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    first = cluster.copy()
    for c in range(len(centroids)):
        rows = every[(bound[:, c] <= best) & (first != c)]
        found = ((vectors[rows] - centroids[c]) ** 2).sum(axis=1)
        better = (found < best[rows]) | ((found == best[rows]) & (c < cluster[rows]))
        cluster[rows[better]], best[rows[better]] = c, found[better]
    return cluster, best


def digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    pivots: int = 12,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dimensions: int = 64,
    scale: int = SCALE,
) -> DataFrame:
    """Cluster the complete vectors around ``clusters`` centroids, which move ``rounds`` times.

    Returns ``id_col``, cluster, distance (squared), cluster_inertia and inertia (distances summed over the cluster
    and over all) and centroid_sha256. The first centroids are the vectors with the smallest hashes of seed and id
    (of rows that share an id, the smaller vector first); fewer vectors give fewer centroids. A centroid moves to the mean of
    its vectors, rounded down; one without vectors stays.

    Vectors that are NULL or have another number of components, a NULL one or one that is not finite are left out.
    One with a component beyond 2**27 / ``scale`` has no exact distance in 64 bits: it is returned with NULL
    results. Repeated rows count each time; an empty table gives no rows. Sums that do not fit are NULL.
    Per round only the sums of each centroid reach Spark's driver.
    """
    spark = vectors.sparkSession
    whole = whole_numbers(vectors, id_col, vector_col, dimensions, scale)
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    # A few vectors, whatever the table's size: the first centroids, and more to choose pivots from.
    first = whole.where("vector IS NOT NULL").orderBy(name, "vector").limit(max(clusters, 4 * pivots)).toArrow()
    if not first.num_rows:
        first_vectors = np.zeros((1, dimensions), np.int64)
    else:
        first_vectors = matrix(first.column("vector").combine_chunks(), np.int64)
    centroids = first_vectors[:clusters]
    fixed = spread_out(first_vectors, pivots)
    id_type = whole.schema[id_col].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pc.is_valid(batch.column("vector"))
            usable = batch.filter(known)
            far = distances(matrix(usable.column("vector"), np.int64), fixed) if len(usable) else np.zeros((0, len(fixed)))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(far.ravel()), len(fixed)).cast(pa.list_(pa.float64()))
            places = pa.array(np.where(known, np.cumsum(known) - 1, 0), pa.int64(), mask=~known.to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists.take(places)], [*batch.schema.names, "to_pivots"])

    measured = bounded(whole).mapInArrow(measure, f"`{id_col}` {id_type}, vector array<int>, to_pivots array<double>")
    table = session.materialise(measured, "pivot-table")
    usable = table.where("vector IS NOT NULL").select("vector", "to_pivots")

    def assign(batch: pa.RecordBatch, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = matrix(batch.column("vector"), np.int64)
        return own, *nearest(own, matrix(batch.column("to_pivots"), np.float64), around, fixed)

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (batch.slice(at, ROWS) for at in range(0, len(batch), ROWS))

    def sums_around(around: np.ndarray):
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(around), dimensions), np.int64)
            count = np.zeros(len(around), np.int64)
            for part in (p for batch in batches for p in parts(batch)):
                own, cluster, _ = assign(part, around)
                np.add.at(total, cluster, own)
                count += np.bincount(cluster, minlength=len(around))
            axis = np.arange(dimensions)
            rows = [(c, int(i), int(total[c, i]), int(count[c])) for c in np.flatnonzero(count) for i in axis]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in columns], ["cluster", "axis", "total", "n"])

        return add_up

    for _ in range(rounds):
        found = usable.mapInArrow(sums_around(centroids), "cluster long, axis long, total long, n long")
        # Sums over very many vectors are kept whole as decimals; there is one row per centroid and component.
        sums = found.groupBy("cluster", "axis").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total"), F.sum("n").alias("n"))
        centroids = centroids.copy()
        for r in sums.collect():
            centroids[r["cluster"], r["axis"]] = int(r["total"]) // r["n"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in parts(b)):
            known = pc.is_valid(batch.column("vector")).to_numpy(zero_copy_only=False)
            cluster, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            if known.any():
                _, cluster[known], distance[known] = assign(batch.filter(pa.array(known)), centroids)
            results = [pa.array(cluster, mask=~known), pa.array(distance, mask=~known)]
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *results], [id_col, "cluster", "distance"])

    labelled = session.materialise(table.mapInArrow(label, f"`{id_col}` {id_type}, cluster int, distance long"), "clustered")
    inertia = labelled.where("cluster IS NOT NULL").groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    digests = spark.createDataFrame([(i, digest(c)) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    total = inertia.agg(F.try_sum("cluster_inertia").alias("inertia"))
    # One row per centroid.
    facts = F.broadcast(digests.join(inertia, "cluster", "left").crossJoin(total))
    return labelled.join(facts, "cluster", "left").select(
        id_col, "cluster", "distance", "cluster_inertia", F.when(F.col("cluster").isNotNull(), F.col("inertia")).alias("inertia"), "centroid_sha256"
    )
