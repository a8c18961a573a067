"""Clustering, exact copies and whitening against plain versions on small rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from ledgerline.llm import centroids, exact_copies, vectors, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, x string, cluster int"


def made_up_vectors(seed, count=150, size=6):
    """Vectors on a coarse grid, so that distances tie, with repeated rows and unusable ones."""
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-6, 6) / 8 for _ in range(size)]) for i in range(count)]
    rows += rows[:5] + [(None, rows[0][1]), (3, rows[9][1]), (900, rows[2][1])]
    odd = [(901, None), (902, []), (903, [0.5] * (size - 1)), (904, [0.5] * (size - 1) + [None]),
           (905, [math.nan] * size), (906, [0.1] * (size - 1) + [math.inf]), (907, [-0.0] * size)]
    return rows + odd


def usable(rows, scale, size=6):
    kept = [r for r in rows if r[1] and len(r[1]) == size and all(c is not None and math.isfinite(c) for c in r[1])]
    return [(i, tuple(math.floor(scale * float(np.float32(c))) for c in v)) for i, v in kept]


def table(spark, rows):
    return spark.createDataFrame([(*r, "taken", 1) for r in rows], EMBEDDINGS)


def slow_clusters(points, count, rounds):
    """Compare every vector with every centroid."""
    def digest(row):
        return hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(middle))
    middle = [x for _, x in sorted(points, key=digest)[:count]]
    for _ in range(rounds):
        mine = [nearest(x)[1] for _, x in points]
        for k in range(len(middle)):
            members = [x for (_, x), c in zip(points, mine) if c == k]
            if members:
                middle[k] = tuple(sum(column) // len(members) for column in zip(*members))
    placed = [(i, *reversed(nearest(x))) for i, x in points]
    total = {k: sum(d for _, c, d in placed if c == k) for k in range(len(middle))}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted(((i, c, d, total[c], sum(total.values()), hashes[c]) for i, c, d in placed), key=str)


@pytest.mark.parametrize("seed, count", [(1, 16), (2, 5), (3, 400)])
def test_clusters_match_comparison_with_every_centroid(spark, seed, count):
    rows = made_up_vectors(seed)
    found = centroids.cluster_vectors(vectors.scaled_vectors(table(spark, rows), 64, 6), count, 3)
    assert sorted(map(tuple, found.collect()), key=str) == slow_clusters(usable(rows, 64), count, 3)


def test_walk_along_neighbour_lists_skips_far_centroids():
    rng = np.random.default_rng(0)
    middle = rng.integers(-1000, 1000, (60, 3))
    points = middle[rng.integers(0, 60, 500)] + rng.integers(-3, 4, (500, 3))
    best, distance = centroids.NeighbourLists(middle).nearest(points)
    every = ((points[:, None] - middle[None]) ** 2).sum(2)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_vector_tables_without_usable_rows(spark):
    none = table(spark, [(1, None), (2, [math.nan] * 6)])
    assert centroids.cluster_vectors(vectors.scaled_vectors(none, 64, 6)).collect() == []
    scaled = vectors.scaled_vectors(none, 256)
    assert whitening.whiten(scaled, whitening.fit_whitening(scaled)).collect() == []


def made_up_texts():
    long = "a long text, é " * 30_000
    return ["same", "same", "emas", "", None, " ", "same\0", "é", long, long, long[:-1] + "!", "x" + long[1:], "amse", "b" * 131_072]


def copies_by_text(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    keep = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return sorted(((i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""]) for i, t in rows), key=str)


@pytest.mark.parametrize("weak", [False, True])
def test_copies_match_comparison_of_texts(spark, monkeypatch, weak):
    if weak:
        # With base 1 a fingerprint is the sum of the bytes, so texts of the same letters collide.
        strong = exact_copies.bases_of
        monkeypatch.setattr(exact_copies, "bases_of", lambda attempt: strong(attempt) if attempt else (1, 1))
    rows = list(enumerate(made_up_texts()))
    rows += [rows[0], rows[1], (None, "same"), (None, "alone"), (None, "alone"), (77, "é")]
    docs = spark.createDataFrame([(*r, 5, "taken") for r in rows], "doc_id long, text string, keep_id long, chunk string")
    found = exact_copies.copy_groups(docs).collect()
    assert sorted(map(tuple, found), key=str) == copies_by_text(rows)
    assert exact_copies.copy_groups(docs.where("doc_id < 0")).collect() == []


def test_chunk_fingerprints_add_up_to_the_polynomial_of_the_text():
    texts = [t.encode() for t in made_up_texts() if t is not None]
    ends = np.cumsum([0, *map(len, texts)])
    bases = exact_copies.bases_of(0)
    found = exact_copies.Fingerprints(bases).of_texts(np.frombuffer(b"".join(texts), np.uint8), ends)
    for text, value in zip(texts, found.tolist()):
        sums = [0, 0]
        for byte in reversed(text):
            sums = [(s * base + byte) % exact_copies.PRIME for s, base in zip(sums, bases)]
        assert value == sums[0] << 31 | sums[1]


def with_eigenvalues(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):
        turn = turn @ (3 * np.eye(len(values)) - turn.T @ turn) / 2
    return turn @ np.diag(np.array(values, np.longdouble)) @ turn.T, turn


@pytest.mark.parametrize("values", [
    [9, 7, 4, 2, 1], [5, 5 - 1e-9, 5 - 3e-9, 1, 1e-3], [3, 3, 3, 1, 0], [1, 1, 1, 1, 1], [0, 0, 0, 0, 0], [1e12, 1e12 - 1, 4, 1, 1e-6]])
def test_refined_eigenvectors_solve_the_matrix(values):
    matrix, turn = with_eigenvalues(values)
    found, axes = whitening.refined_eigenvectors(matrix)
    size = max(values) or 1
    assert np.abs(found - np.array(values, np.longdouble)).max() <= 1e-15 * size
    assert np.abs(axes.T @ axes - np.eye(5)).max() < 1e-15
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-15 * size
    if len(set(values)) == 5 and size < 100:
        assert np.abs(np.abs((turn * axes).sum(0)) - 1).max() < 1e-12


def test_whitened_embeddings_match_double_precision(spark):
    rows = made_up_vectors(4)
    points = usable(rows, 256)
    scaled = vectors.scaled_vectors(table(spark, rows), 256)
    found = whitening.whiten(scaled, whitening.fit_whitening(scaled)).collect()
    distinct = np.array(sorted({x for _, x in points}))
    n, sums = len(distinct), distinct.sum(0)
    covariance = np.cov(distinct.T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    assert len(found) == 4 * len(points)
    assert {(r["n"], r["identity_error"] < 1e-12) for r in found} == {(n, True)}
    want = sorted((str(i), k + 1, sum((n * a - s) ** 2 for a, s in zip(x, sums.tolist())),
                   round(abs((np.array(x) - sums / n) @ axes[:, -1 - k]) / values[-1 - k] ** 0.5, 8),
                   round(values[-1 - k] / values.sum(), 10)) for i, x in points for k in range(4))
    got = sorted((str(r["vec_id"]), r["component"], int(r["deviation"]), round(abs(r["whitened"]), 8),
                  round(r["explained"], 10)) for r in found)
    assert got == want
