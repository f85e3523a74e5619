"""Near-duplicate vectors by an inverted multi-index.

Two codebooks, one for each half of the vector, make a grid of cells.  Every
vector lies in one cell and visits the cells nearest to it, in the order of its
summed distance to their centres.  How many it visits follows from a sample:
enough that a vector exactly at the similarity threshold is met in the target
share of cases.  Whatever meets in a cell is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.components import connected_components
from streamland.llm.vector_blocks import array_at, in_blocks, usable
from streamland.llm.working import WorkingTables
from streamland.sources.tables import read_table

SAMPLE = 4096  # vectors that the codebooks are fitted on, at most
CENTRES = (16, 256)  # of each half, at least and at most
PER_CELL = 256  # vectors, on average over all cells; more vectors get more centres
BLOCK = 256
ROWS_AT_ONCE = 256  # whose distances to all cells are held together


def centres_for(vectors: int) -> int:
    """How many centres each half needs for cells that stay small."""
    return min(max(math.isqrt(vectors // PER_CELL), CENTRES[0]), CENTRES[1])


def nearest_centres(points: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centres of the points by Lloyd's method."""
    draw = np.random.default_rng(0)
    centres = points[draw.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        owner = ((centres * centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.array([points[owner == i].mean(axis=0) if (owner == i).any() else centres[i]
                            for i in range(len(centres))])
    return centres


@dataclass
class MultiIndex:
    """Codebooks for the two halves, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """From each vector to all cells."""
        middle = vectors.shape[1] // 2
        near, far = ((book * book).sum(axis=1) - 2 * half @ book.T for half, book in
                     ((vectors[:, :middle], self.first), (vectors[:, middle:], self.second)))
        return (near[:, :, None] + far[:, None, :]).reshape(len(vectors), -1)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells that each vector visits, nearest first."""
        return np.concatenate([np.argsort(self.distances(vectors[at:at + ROWS_AT_ONCE]), axis=1, kind="stable")[:, :self.visits]
                               for at in range(0, len(vectors), ROWS_AT_ONCE)])

    def turn(self, vectors: np.ndarray, homes: np.ndarray) -> np.ndarray:
        """How many cells each vector visits until it comes to its given one."""
        turns = []
        for at in range(0, len(vectors), ROWS_AT_ONCE):
            far = self.distances(vectors[at:at + ROWS_AT_ONCE])
            home = np.take_along_axis(far, homes[at:at + ROWS_AT_ONCE, None], 1)
            turns.append((far < home).sum(axis=1) + 1)
        return np.concatenate(turns)


def fit_multi_index(sample: np.ndarray, threshold: float, vectors: int, recall: float = 0.98) -> MultiIndex:
    """Fit on a sample of unit ``vectors``, and find the visits that ``recall`` takes at similarity ``threshold``."""
    middle, centres = sample.shape[1] // 2, centres_for(vectors)
    index = MultiIndex(nearest_centres(sample[:, :middle], centres), nearest_centres(sample[:, middle:], centres))
    aside = np.random.default_rng(1).normal(size=sample.shape)
    aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    moved = threshold * sample + np.sqrt(1 - threshold**2) * aside
    needed = np.minimum(index.turn(sample, index.cells(moved)[:, 0]), index.turn(moved, index.cells(sample)[:, 0]))
    index.visits = int(np.sort(needed)[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])
    return index


def group_within(close: np.ndarray, ids: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows and columns of a link matrix, the smallest id reachable inside it."""
    far = np.iinfo(np.int64).max
    while True:
        to_others = np.minimum(others, np.where(close, ids[:, None], far).min(axis=0, initial=far))
        to_ids = np.minimum(ids, np.where(close, to_others, far).min(axis=1, initial=far))
        if (to_others == others).all() and (to_ids == ids).all():
            return ids, others
        ids, others = to_ids, to_others


def compare(visitors: tuple, members: tuple, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``id, links, to`` of what a block of visitors finds among a block of a cell's members.

    Both have ids, homes, visited cells, copies and vectors.  A member that
    visits the visitor's cell too will count the link itself.
    """
    (ids, homes, _, copies, rows), (others, _, visited, other_copies, columns) = visitors, members
    close = (rows @ columns.T >= threshold) & (ids[:, None] != others)
    mutual = (visited[None, :, :] == homes[:, None, None]).any(axis=2)
    links = (close * other_copies).sum(axis=1)
    back = ((close & ~mutual) * copies[:, None]).sum(axis=0)
    to_ids, to_others = group_within(close, ids, others)
    found = np.concatenate([ids, others]), np.concatenate([links, back]), np.concatenate([to_ids, to_others])
    used = (found[1] > 0) | (found[0] != found[2])
    return found[0][used], found[1][used], found[2][used]


def linked_vectors(vectors: DataFrame, work: WorkingTables, threshold: float = 0.93) -> DataFrame:
    """``id, n_links, component_id`` for ``vectors(id, label, vector)``.

    Vectors with equal, non-null labels are linked if their cosine is at least
    ``threshold``, as far as the index meets them.  ``n_links`` counts the
    linked vectors, ``component_id`` is the smallest id reachable.  Vectors that
    are null, zero, of another length than most of their table, or hold a null
    or non-finite component are returned without links.  ``id`` must not be null.
    """
    numbers = F.transform("vector", lambda x: x.cast("double"))
    good = vectors.where(usable(F.col("vector")) & F.col("label").isNotNull()).select("id", "label", numbers.alias("vector"))
    lengths = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    # Dividing by the largest component first keeps squares from overflowing or vanishing.
    good = good.where((F.size("vector") == lengths["length"]) & F.exists("vector", lambda x: x != 0))
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = good.withColumn("largest", largest).withColumn("vector", F.transform("vector", lambda x: x / F.col("largest")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = scaled.withColumn("norm", norm).select("id", "label", F.transform("vector", lambda x: x / F.col("norm")).alias("unit"))
    unit = work.save(unit)
    # Copies are compared once and counted as often as they stand there.
    classes = work.save(unit.groupBy("label", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sample = classes.select("unit").orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    if sample.empty:
        return vectors.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    index = fit_multi_index(np.array(sample["unit"].tolist()), threshold, classes.count())

    @F.pandas_udf("array<int>")
    def visited_cells(units: pd.Series) -> pd.Series:
        return pd.Series(list(index.cells(np.array(units.tolist())).astype(np.int32)))

    placed = work.save(classes.withColumn("visited", visited_cells("unit")).select(
        "id", "label", "copies", F.element_at("visited", 1).alias("home"), "visited", F.col("unit").alias("vector")))
    keys, columns = ["label", "cell"], ("id", "home", "visited", "copies", "vector")
    members = in_blocks(placed.withColumn("cell", F.col("home")), keys, BLOCK, "member")
    visitors = in_blocks(placed.withColumn("cell", F.explode("visited")), keys, BLOCK, "visitor")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                sides = []
                for side in ("visitor", "member"):
                    ids, homes, visited, copies, units = (array_at(batch, f"{side}_{c}", at) for c in columns)
                    sides.append((ids, homes, visited.reshape(len(ids), -1), copies, units.reshape(len(ids), -1)))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in compare(*sides, threshold)],
                                                 ["id", "links", "to"])

    found = work.save(visitors.join(members, keys).drop(*keys).mapInArrow(verify, "id long, links long, to long"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")), work)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    results = (classes.select("id", "label", "unit", "copies").join(links, "id", "left")
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .select("label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    counted = unit.join(results, ["label", "unit"]).select("id", "n_links", "component_id")
    return vectors.select("id").join(counted, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels and a cosine of 0.93 or more."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    found = linked_vectors(vectors, WorkingTables(spark, "near-vectors"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
