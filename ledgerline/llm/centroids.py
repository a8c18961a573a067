"""Centroid clustering whose assignment step is Orchard's search.

Every centroid keeps a list of the others, nearest first. A vector starts at some centroid and walks along its
list. As soon as it meets a closer centroid, it goes on with that one's list. By the triangle inequality no
centroid farther from the current one than twice the vector's distance can be closer, so the walk ends there.
It ends strictly beyond that bound, so that equally near centroids are met and the smallest number wins.

Only the centroids leave the tasks: in a round every task adds up its own vectors per cluster, and Spark adds up
these sums. All numbers are whole, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrix, summed
from ledgerline.session import cut_lineage


class NeighbourLists:
    """Centroids with, for each, the others in order of distance. Memory grows with the square of their number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        count = len(centroids)
        apart = np.stack([((centroids - c) ** 2).sum(1) for c in centroids])
        np.fill_diagonal(apart, -1)
        self.order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
        self.apart = np.take_along_axis(apart, self.order, 1)
        # A list's end acts like a neighbour beyond every bound.
        self.order = np.hstack([self.order, np.zeros((count, 1), np.int64)])
        self.apart = np.hstack([self.apart, np.full((count, 1), np.iinfo(np.int64).max)])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each point's nearest centroid and the squared distance to it; all points walk in step."""
        count = len(points)
        best, place = np.zeros(count, np.int64), np.zeros(count, np.int64)
        distance = ((points - self.centroids[0]) ** 2).sum(1)
        seen = np.zeros((count, len(self.centroids)), bool)
        seen[:, 0] = True
        walking = np.arange(count)
        while walking.size:
            at = best[walking], place[walking]
            within = self.apart[at] <= 4 * distance[walking]
            walking, met = walking[within], self.order[at][within]
            place[walking] += 1
            new = ~seen[walking, met]
            point, met = walking[new], met[new]
            seen[point, met] = True
            found = ((points[point] - self.centroids[met]) ** 2).sum(1)
            closer = (found < distance[point]) | ((found == distance[point]) & (met < best[point]))
            point = point[closer]
            best[point], distance[point], place[point] = met[closer], found[closer], 0
        return best, distance


def hashed_start(vectors: DataFrame, count: int, salt: str = "1:") -> np.ndarray:
    """The ``count`` vectors (or all, if fewer) whose salted ids have the smallest SHA-256, in that order.

    Rows with equal ids are ordered by their vectors; a null id counts as empty text.
    """
    digest = F.sha2(F.concat(F.lit(salt), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.select(digest.alias("digest"), "x").orderBy("digest", "x").limit(count).collect()
    return np.array([row["x"] for row in first], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    count, size = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, totals = NeighbourLists(centroids), np.zeros((count, size + 1), np.int64)
        for batch in batches:
            points = matrix(batch.column(0), size)
            cluster, _ = lists.nearest(points)
            for number in np.unique(cluster):
                mine = points[cluster == number]
                totals[number] += [*mine.sum(0), len(mine)]
        used = np.flatnonzero(totals[:, size])
        sums = pa.array(totals[used].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used), sums], ["cluster", "sums"])

    partials = vectors.select("x").mapInArrow(run, "cluster long, sums array<long>")
    totals = np.zeros((count, size + 1), np.int64)
    for row in summed(partials, ["cluster"], "sums").collect():
        totals[row["cluster"], row["pos"]] = row["total"]
    members = totals[:, size:]
    return np.where(members > 0, totals[:, :size] // np.maximum(members, 1), centroids)


def _assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(vec_id, cluster, distance)`` for every row of ``vectors``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = NeighbourLists(centroids)
        for batch in batches:
            cluster, distance = lists.nearest(matrix(batch.column(1), centroids.shape[1]))
            columns = [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(run, f"vec_id {id_type}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, count: int = 16, rounds: int = 3) -> DataFrame:
    """The cluster of every row of ``vectors``, a table ``(vec_id, x)`` of whole-number vectors of one length.

    Returns ``vec_id``, ``cluster``, the squared ``distance`` to its centroid, ``cluster_inertia`` and ``inertia``
    (that distance summed over the cluster and over all rows) and ``centroid_sha256``, the hash of the centroid's
    components joined by commas. Repeated rows count as often as they occur. With fewer vectors than ``count``
    each is a centroid; an empty table gives an empty result.
    """
    vectors = cut_lineage(vectors.select("vec_id", "x"), "vectors")
    centroids = hashed_start(vectors, count)
    if not len(centroids):
        id_type = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, "
                                                        "cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    placed = cut_lineage(_assigned(vectors, centroids), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in
               placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(number, inertia[number], sum(inertia.values()), digests[number]) for number in sorted(inertia)]
    # One row per centroid.
    clusters = vectors.sparkSession.createDataFrame(
        facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
