"""Clusters of vectors and document fingerprints against plain versions of their definitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunledger.llm import centroids
from sunledger.llm.centroids import cluster_vectors, fit_grid, possible
from sunledger.llm.sketches import containment, distinct_shingles, merged_sketches, resemblance, sketch, sketch_text

WORDS = "the sun rises over a quiet field and warms every panel until evening falls again".split()


def plain_clusters(vectors, starts, rounds):
    found = np.array(starts)
    for _ in range(rounds):
        nearest = ((vectors[:, None] - found) ** 2).sum(axis=2).argmin(axis=1)
        for i in set(nearest.tolist()):
            found[i] = vectors[nearest == i].sum(axis=0) // (nearest == i).sum()
    distance = ((vectors[:, None] - found) ** 2).sum(axis=2)
    return distance.argmin(axis=1).tolist(), distance.min(axis=1).tolist(), found.tolist()


@pytest.mark.parametrize("dims", [1, 5])
def test_clusters_equal_plain_ones(spark, dims):
    """Ties, repeated rows and ids, null ids, a far outlier, and a start that nothing is near to."""
    rng = np.random.default_rng(dims)
    vectors = np.concatenate((rng.integers(-9, 9, (300, dims)), rng.integers(40, 44, (200, dims)), np.full((150, dims), 7), np.full((1, dims), 10**6)))
    ids = [None, *range(len(vectors) - 1)]
    ids[5] = 4
    starts = [[0] * dims, [0] * dims, [42] * dims, [-10**6] * dims]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in zip(ids, vectors.tolist())], "vec_id long, vector array<long>, cluster string")
    clusters, distances, ends = plain_clusters(vectors, starts, 3)
    found, moved = cluster_vectors(rows.repartition(5), starts, 3)
    assert moved == ends
    assert sorted(map(tuple, found.collect()), key=str) == sorted(zip(ids, clusters, distances), key=str)
    assert cluster_vectors(rows.limit(0), starts, 3)[0].count() == 0
    with pytest.raises(ValueError):
        cluster_vectors(spark.createDataFrame([(1, [1 << 40])], "vec_id long, vector array<long>"), [[0]], 1)


def test_cells_settle_most_vectors_of_clear_clusters(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(-400, 400, (8, 16))
    vectors = np.repeat(points, 100, axis=0) + rng.integers(-20, 20, (800, 16))
    grid = fit_grid(spark.createDataFrame([(v,) for v in vectors.tolist()], "vector array<long>"))
    open_ones = possible(grid.cells(vectors), *grid.bounds(points))
    nearest = ((vectors[:, None] - points) ** 2).sum(axis=2).argmin(axis=1)
    assert open_ones[np.arange(800), nearest].all()
    assert (open_ones.sum(axis=1) == 1).mean() > 0.95


def test_only_needed_stretches_of_a_vector_file_are_read(tmp_path, monkeypatch):
    np.arange(2 * 10_000, dtype="<i4").tofile(tmp_path / "v")
    read = []
    real = centroids.located

    class Counted:
        def __init__(self, file):
            self.file = file

        def __enter__(self):
            return self

        def __exit__(self, *error):
            self.file.close()

        def seek(self, at):
            self.file.seek(at)

        def read(self, n):
            read.append(n)
            return self.file.read(n)

    class Files:
        def open_input_file(self, path):
            return Counted(real(path)[0].open_input_file(path))

    monkeypatch.setattr(centroids, "located", lambda path: (Files(), path))
    at = np.array([9000, 3, 5, 3])
    found = centroids.fetch(centroids.pa.array([str(tmp_path / "v")] * 4), at, 2)
    assert found.tolist() == [[2 * i, 2 * i + 1] for i in at]
    assert sum(read) == (3 + 1) * 8


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_estimate_shared_shingles(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in WORDS for b in WORDS]
    base = rng.choices(words, k=3000)
    texts = [None, "", " \n", "One two", "one  TWO", " ".join(base), " ".join(base[:1500]), " ".join(base[1000:] + rng.choices(words, k=1000)),
             " ".join(base[:60]), " ".join(base[30:90]), "sun " * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("sketch", sketch(F.col("text")))
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, F.col("a.doc_id") <= F.col("b.doc_id")).select(
        "a.doc_id", "b.doc_id", resemblance(F.col("a.sketch"), F.col("b.sketch")), containment(F.col("a.sketch"), F.col("b.sketch"))).collect()
    assert len(pairs) == len(texts) * (len(texts) + 1) // 2
    for i, j, alike, within in pairs:
        x, y = shingles(texts[i]), shingles(texts[j])
        error = 0 if max(len(x), len(y)) < 128 else 0.15
        assert abs(alike - (len(x & y) / len(x | y) if x | y else 1)) <= error
        if within is None:
            assert len(x) < 5 and len(y) > 128
            continue
        assert abs(within - (len(x & y) / len(x) if x else 1)) <= error
    sizes = dict(map(tuple, rows.select("doc_id", distinct_shingles(F.col("sketch"))).collect()))
    for i, n in sizes.items():
        assert abs(n - len(shingles(texts[i]))) <= (0 if n < 128 else 0.3 * n)
    marks = {r.doc_id: r.mark for r in rows.select("doc_id", sketch_text(F.col("sketch")).alias("mark")).collect()}
    assert marks[0] == marks[1] == marks[2] == "" and marks[3] == marks[4] != marks[10] and len(marks[5]) == 12 * 128


def test_merged_sketches_are_those_of_all_parts(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, "a", "b"]), [rng.randrange(5000) for _ in range(rng.randint(0, 90))]) for _ in range(200)] + [("none", []), ("none", None)]
    parts = spark.createDataFrame(rows, "host string, sketch array<long>")
    found = dict(map(tuple, merged_sketches(parts, ["host"], k=100).collect()))
    assert found == {h: sorted({x for k, s in rows if k == h for x in s or []})[:100] for h in {h for h, _ in rows}}
    assert merged_sketches(parts.limit(0), ["host"]).count() == 0
