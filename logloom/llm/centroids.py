"""Cluster vectors around centroids, comparing few of them with each vector.

The vectors are laid out once along a Hilbert curve and cut into blocks, each
stored with the smallest and largest value of every component.  In each round
that box tells which centroids can be nearest to any vector of the block; only
those are compared with its vectors, exactly and all at once."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.arrow import table
from logloom.runtime import stored

#: Components are compared as whole numbers of 1/SCALE.
SCALE = 64
BLOCK_VECTORS = 1024
#: Components that the curve runs through, and bits it tells apart in each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
_LONG_MAX = (1 << 63) - 1


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of whole numbers below 2**bits) on a
    Hilbert curve through all such points; near places are near points."""
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level & 1).astype(bool)
            # An upper half turns the first axis around; a lower one swaps both.
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    axes ^= turn
    places = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            places = places << 1 | (axis >> level & 1)
    return places


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest to a vector between low and high.

    A centroid is out when every such vector is nearer to the one next to the
    box's middle.  The difference of both squared distances is linear in the
    vector, so its largest value lies in a corner of the box."""
    middle = centroids[np.square(2 * centroids - low - high).astype(float).sum(axis=1).argmin()]
    apart = centroids - middle
    corner = np.where(apart > 0, high, low)
    most = np.square(middle).sum() - np.square(centroids).sum(axis=1) + 2 * (corner * apart).sum(axis=1)
    return np.flatnonzero(most >= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (the smallest number of equally
    near ones) and their squared distance."""
    numbers = candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
    rivals = centroids[numbers]
    largest = max(np.abs(vectors).max(), np.abs(rivals).max())
    # Floating point is faster, and exact while no sum passes 2**53.
    exact = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    v, r = vectors.astype(exact), rivals.astype(exact)
    distances = np.square(v).sum(axis=1)[:, None] - 2 * (v @ r.T) + np.square(r).sum(axis=1)
    best = distances.argmin(axis=1)
    return numbers[best], distances[np.arange(len(v)), best].astype(np.int64)


def _whole(values: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as whole numbers, held to a size whose squares still add up."""
    limit = math.isqrt((1 << 60) // dimensions)
    scaled = np.floor(values.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(scaled, -limit, limit).astype(np.int64).reshape(-1, dimensions)


def usable_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and embedding of the vectors with exactly that many components,
    none of them null, infinite or not a number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where((F.size("embedding") == dimensions) & finite).select("vec_id", "embedding")


def _blocks(vectors: DataFrame, dimensions: int, starts: np.ndarray) -> DataFrame:
    """The vectors in blocks along the curve: vec_ids and vectors (32-bit
    little-endian numbers, one vector after the other).

    The curve runs through the components in which the starting centroids
    differ most.  Equal vectors are dealt by their place in the table, so no
    task gets all copies of a very common one."""
    chosen = np.argsort(-starts.astype(float).var(axis=0), kind="stable")[:CURVE_DIMENSIONS]
    low, high = starts[:, chosen].min(axis=0), starts[:, chosen].max(axis=0)
    top = (1 << CURVE_BITS) - 1

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                whole = _whole(batch.column("embedding"), dimensions)
                cell = np.clip((whole[:, chosen] - low) * top // np.maximum(high - low, 1), 0, top)
                rows = [row.tobytes() for row in whole.astype("<i4")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(hilbert_places(cell, CURVE_BITS)), pa.array(rows, pa.binary())],
                    ["vec_id", "place", "vector"],
                )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                part = batch.slice(start, BLOCK_VECTORS)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column("vec_id")),
                        pa.array([b"".join(part.column("vector").to_pylist())], pa.binary()),
                    ],
                    ["vec_ids", "vectors"],
                )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = vectors.mapInArrow(place, f"vec_id {id_type}, place bigint, vector binary")
    ordered = placed.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(parts, "place", "row")
    cut_rows = ordered.sortWithinPartitions("place", "row").select("vec_id", "vector")
    return cut_rows.mapInArrow(cut, f"vec_ids array<{id_type}>, vectors binary")


def _block_vectors(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for k in range(len(batch)):
            data = np.frombuffer(batch.column("vectors")[k].as_py(), dtype="<i4")
            yield batch.column("vec_ids")[k].values, data.reshape(-1, dimensions).astype(np.int64)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """By cluster: the sum of its vectors by component, then their distances
    added up, and their number.  Each task adds up its own blocks first."""
    k, dimensions = centroids.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dimensions + 2), dtype=object)
        for _, vectors in _block_vectors(batches, dimensions):
            cluster, distance = nearest(vectors, centroids)
            for c in np.unique(cluster):
                own = cluster == c
                sums[c] += np.array([*vectors[own].sum(axis=0).tolist(), sum(distance[own].tolist()), int(own.sum())], dtype=object)
        used = np.flatnonzero(sums[:, -1])
        number, column = np.repeat(used, dimensions + 2), np.tile(np.arange(dimensions + 2), len(used))
        values = pa.array(map(Decimal, sums[used].ravel().tolist()), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(column, pa.int32()), values], ["cluster", "column", "value"])

    added = blocks.mapInArrow(add, "cluster int, column int, value decimal(38,0)").groupBy("cluster", "column").agg(F.sum("value"))
    totals: dict[int, list[int]] = {}
    for cluster, _, value in sorted(map(tuple, added.collect())):  # a row for each component of a centroid
        totals.setdefault(cluster, []).append(int(value))
    return totals


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of `clusters` centroids.

    vectors: vec_id and embedding (an array of numbers); other columns are
    left out, and so are the rows that usable_vectors leaves out.  Components
    become floor(64 * x); one beyond some two million is held to that size.

    The centroids start as the vectors whose ids hash lowest with the seed, null ids
    last.  In each round every centroid moves to its vectors' mean, rounded
    down; one without vectors stays.  Fewer vectors than clusters give as many
    clusters as vectors, and an empty table gives no rows.

    Returns vec_id, cluster, distance (squared, of the whole numbers),
    cluster_inertia and inertia (distances added up over the cluster and over
    all, at most the largest bigint), and centroid_sha256 (of the centroid's
    components, joined by commas)."""
    usable = usable_vectors(vectors, dimensions)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(by_hash.asc_nulls_last(), "embedding").limit(clusters).collect()
    centroids = np.zeros((0, dimensions), dtype=np.int64)
    if first:
        centroids = _whole(pa.array([r["embedding"] for r in first], pa.list_(pa.float64())), dimensions)
        blocks = stored(_blocks(usable, dimensions, centroids), "vector_blocks")
    else:
        blocks = vectors.sparkSession.createDataFrame([], f"vec_ids array<{vectors.schema['vec_id'].dataType.simpleString()}>, vectors binary")
    for _ in range(rounds if first else 0):
        centroids = centroids.copy()
        for c, (*sums, _, size) in _totals(blocks, centroids).items():
            centroids[c] = [x // size for x in sums]
    spread = {c: total[-2] for c, total in _totals(blocks, centroids).items()} if first else {}
    inertia = min(sum(spread.values()), _LONG_MAX)
    own_inertia = np.array([min(spread.get(c, 0), _LONG_MAX) for c in range(len(centroids))], dtype=np.int64)
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], dtype=object)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, own in _block_vectors(batches, dimensions):
            cluster, distance = nearest(own, centroids)
            yield pa.RecordBatch.from_arrays(
                [
                    vec_ids, pa.array(cluster, pa.int32()), pa.array(distance), pa.array(own_inertia[cluster]),
                    pa.array(np.full(len(own), inertia, dtype=np.int64)), pa.array(digests[cluster], pa.string()),
                ],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"],
            )

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return blocks.mapInArrow(
        assign,
        f"vec_id {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 16 clusters after three rounds."""
    return cluster_vectors(table(spark, folder, "embeddings"))
