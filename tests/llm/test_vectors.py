"""Vector operators against brute force, with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamland.llm import near_vectors, top_matches

ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, float("inf")] * 4]


def test_top_matches_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    rows = draw.integers(-3, 4, (400, 8)) * (draw.random((400, 8)) < 0.5)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rows)], "id long, vector array<long>")
    got = sorted(map(tuple, top_matches.top_matches(table.where("id % 50 = 0"), table).collect()))
    want = []
    for i in range(0, 400, 50):
        scores = rows @ rows[i]
        best = [j for j in np.lexsort((np.arange(400), -scores)) if j != i][:5]
        want += [(i, rank, int(j), int(scores[j])) for rank, j in enumerate(best, 1)]
    assert got == want
    # A made-up longer and a shorter vector take no part.
    odd = table.union(spark.createDataFrame([(1000, [9] * 9), (1001, [9] * 3)], table.schema))
    assert sorted(map(tuple, top_matches.top_matches(odd.where("id % 50 = 0"), odd).collect())) == got
    assert top_matches.top_matches(table.limit(0), table).count() == 0
    assert top_matches.top_matches(table, table.limit(0)).count() == 0


@pytest.mark.parametrize("most, rows_at_once", [(3, 7), (30_000, 7), (2**28, 50), (3, 1000)])
def test_block_matches_of_any_size_are_exact(most, rows_at_once, monkeypatch):
    monkeypatch.setattr(top_matches, "ROWS_AT_ONCE", rows_at_once)
    draw = np.random.default_rng(2)
    rows = draw.integers(-most, most + 1, (90, 4)) * (draw.random((90, 4)) < [1, 0.5, 0.1, 0.05])
    ids = draw.permutation(90)
    got = list(zip(*top_matches.block_matches(ids[:20], rows[:20], ids, rows, 5)))
    want = []
    for query, row in zip(ids[:20], rows):
        scores = rows @ row
        want += [(query, ids[j], scores[j]) for j in [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:5]]
    assert got == want


def test_queries_reach_few_large_blocks(spark, monkeypatch):
    # Every block gets a copy of all queries, so there are no more blocks than four cores can use.
    monkeypatch.setattr(top_matches, "LEAST_ROWS_PER_BLOCK", 10)
    table = spark.range(20_000).select("id", F.array(F.col("id") % 7, F.col("id") % 5).alias("vector"))
    plan = top_matches.top_matches(table.where("id % 50 = 0"), table)._jdf.queryExecution().analyzed().toString()
    assert "array<smallint>" in plan and "sequence(0, 15" in plan


@pytest.mark.parametrize("per_cell", [near_vectors.PER_CELL, 1])
def test_links_reach_recall_and_hold_no_false_ones(spark, work, per_cell, monkeypatch):
    # Smaller cells give as many centres as a table of millions has.
    monkeypatch.setattr(near_vectors, "PER_CELL", per_cell)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(60, 8))
    rows = np.repeat(centres, 10, axis=0) + 0.25 * draw.normal(size=(600, 8))
    rows[5] = rows[4]
    labels = draw.integers(0, 2, 600)
    table = [(i, int(labels[i]), row.tolist()) for i, row in enumerate(rows)] + [(600 + i, 0, x) for i, x in enumerate(ODD)]
    table.append((700, None, rows[0].tolist()))
    vectors = spark.createDataFrame(table, "id long, label int, vector array<double>")
    got = {r.id: r for r in near_vectors.linked_vectors(vectors, work).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(600, dtype=bool)
    found = np.array([got[i].n_links for i in range(600)])
    assert (found <= close.sum(axis=1)).all() and found.sum() >= 0.9 * close.sum() > 500
    assert all(got[i].n_links == 0 and got[i].component_id == i for i in [*range(600, 606), 700])


@pytest.mark.parametrize("vectors, centres", [(10, 16), (51_282, 16), (1_000_000, 62), (10**9, 256)])
def test_centres_grow_with_the_table(vectors, centres):
    assert near_vectors.centres_for(vectors) == centres


@pytest.mark.parametrize("rows", [[], [(1, 0, None)]])
def test_no_usable_vector(spark, work, rows):
    table = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    assert [tuple(r) for r in near_vectors.linked_vectors(table, work).collect()] == [(1, 0, 1)] * len(rows)
