"""Nearest vectors found through graphs, against comparing everything."""

import os

import numpy as np
import pytest

from data_folders import data_root
from streamland.llm import small_worlds as W
from streamland.sources.tables import read_table


def usable(vector):
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector) and any(vector)


def plain_neighbours(rows, queries, count):
    """``{query: [(distance, id), ...]}`` over all other vectors of the usual length."""
    rows = [(i, np.array(v, float)) for i, v in rows if usable(v)]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    found = {}
    for query, vector in rows:
        if queries(query):
            distances = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
            order = [at for at in np.lexsort((ids, distances)) if ids[at] != query][:count]
            found[query] = [(distances[at], ids[at]) for at in order]
    return found


def by_query(table):
    found = {}
    for row in table.orderBy("query_id", "rank").collect():
        answers = found.setdefault(row[0], [])
        answers.append((row[3], row[2]))
        assert row[1] == len(answers)
    return found


def recall(got, want):
    hits = sum(len({i for _, i in got.get(query, [])} & {i for _, i in near}) for query, near in want.items())
    return hits / sum(map(len, want.values()))


@pytest.mark.parametrize("shard", [64, 1 << 14])
@pytest.mark.parametrize("which", ["sf0.01", "sf0.1", "odd"])
def test_embedding_neighbours_are_nearly_all_found(spark, which, shard, monkeypatch):
    monkeypatch.setattr(W, "SHARD", shard)
    folder = os.path.join(data_root(), which)
    rows = [tuple(r) for r in read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect()]
    want, got = plain_neighbours(rows, lambda i: i % 100 == 0, 10), by_query(W.embedding_neighbours(spark, folder))
    assert got.keys() == want.keys()
    assert recall(got, want) >= 0.98
    exact = {i: np.array(v, float) for i, v in rows if usable(v)}
    for query, near in got.items():
        assert len(near) == 10 and near == sorted(near)
        assert np.allclose([d for d, _ in near], [np.linalg.norm(exact[query] - exact[i]) for _, i in near], rtol=1e-12)


@pytest.mark.parametrize("count", [3_000, 12_000])
def test_recall_holds_as_shards_grow(count):
    # Made-up vectors without any structure, the hardest case.
    vectors = np.random.default_rng(count).normal(size=(count, 32)).astype(np.float32)
    found = W.search_graph(vectors, W.build_graph(vectors), vectors[:200])
    distances = ((vectors[:200, None] - vectors[None]) ** 2).sum(axis=2)
    true = np.argsort(distances, axis=1)[:, :10]
    assert np.mean([np.isin(a, b).mean() for a, b in zip(true, found)]) >= 0.95


def test_odd_vectors(spark, work):
    # Made-up vectors: many copies of one, ties, and every kind that takes no part.
    near = [[1.0, 0.0]] * 30 + [[0.0, 1.0], [0.0, -1.0], [3.0, 4.0], [-2.5, 1e-3]]
    unusable = [None, [], [0.0, 0.0], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = list(enumerate(near + unusable))
    table = spark.createDataFrame([(i, v, 0, None) for i, v in rows] + [(99, [1.0, 2.0, 3.0], 0, None)],
                                  "id long, vector array<double>, shard int, members string").repartition(3)
    for count in (3, 50):
        assert by_query(W.nearest_vectors(table, table, work, count)) == plain_neighbours(rows, lambda i: True, count)
    assert W.nearest_vectors(table, table.limit(0), work).count() == 0
    assert W.nearest_vectors(table.where("id = 0"), table.where("id = 0"), work).count() == 0
