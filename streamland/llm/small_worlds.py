"""Nearest vectors by hierarchical navigable small-world graphs, one for each shard.

A shard's vectors are numbered in random order.  Every layer links the first of
them: the top layer a handful, each lower one ``LINKS`` times as many, the
lowest all.  A vector is linked to near ones numbered before it, in different
directions, and they link back; so early vectors keep the long links and late
ones fill in the short ones.  The neighbour numbers of all layers follow each
other in one flat array.  A search walks down the layers and keeps the nearest
vectors it meets; the answers of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.llm.vector_blocks import array_at, in_blocks, usable
from streamland.llm.working import WorkingTables
from streamland.operators.windows import top_k_per_group
from streamland.sources.tables import read_table

SHARD = 1 << 14  # vectors of a graph, about
LINKS = 16  # of a vector in each layer; twice as many in the lowest
CANDIDATES = 48  # near vectors among which links are chosen
WIDTH = 96  # vectors that a search keeps in the lowest layer
QUERIES_PER_BLOCK = 512
ROWS_AT_ONCE = 256


def layers(count: int) -> list[tuple[int, int]]:
    """How many vectors each layer links and how many links each has, from the top layer down."""
    sizes = [(count, 2 * LINKS)]
    while sizes[-1][0] > LINKS:
        sizes.append((-(-sizes[-1][0] // LINKS), LINKS))
    return sizes[::-1]


def spread_out(vectors: np.ndarray, near: np.ndarray, distances: np.ndarray, count: int) -> np.ndarray:
    """Of each row's ``near`` vectors, nearest first, up to ``count``; -1 fills up.

    Those come first that are nearer to the row than to any chosen before them,
    so that links lead in different directions.
    """
    met = vectors[near]
    norms = np.einsum("bcd,bcd->bc", met, met)
    between = norms[:, :, None] + norms[:, None, :] - 2 * met @ met.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    for place in range(near.shape[1]):
        hidden = (chosen & (between[:, place] < distances[:, place, None])).any(axis=1)
        chosen[:, place] = ~hidden
    order = np.argsort(~chosen | np.isinf(distances), axis=1, kind="stable")[:, :count]
    return np.where(np.isinf(np.take_along_axis(distances, order, 1)), -1, np.take_along_axis(near, order, 1))


def nearest_first(numbers: np.ndarray, distances: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    if numbers.shape[1] > count:
        best = np.argpartition(distances, count, axis=1)[:, :count]
        numbers, distances = np.take_along_axis(numbers, best, 1), np.take_along_axis(distances, best, 1)
    order = np.argsort(distances, axis=1)
    return np.take_along_axis(numbers, order, 1), np.take_along_axis(distances, order, 1)


def link_layer(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour numbers of each vector, ``links`` at most."""
    count, norms = len(vectors), np.einsum("nd,nd->n", vectors, vectors)
    earlier, lengths = np.full((count, LINKS), -1), np.full((count, LINKS), np.inf, np.float32)
    for first in range(0, count, ROWS_AT_ONCE):
        rows = np.arange(first, min(first + ROWS_AT_ONCE, count))
        before = np.arange(rows[-1] + 1)
        distances = np.maximum(norms[rows, None] + norms[before] - 2 * vectors[rows] @ vectors[before].T, 0)
        distances[before >= rows[:, None]] = np.inf
        near, distances = nearest_first(np.broadcast_to(before, distances.shape), distances, CANDIDATES)
        chosen = spread_out(vectors, near, distances, LINKS)
        earlier[rows, :chosen.shape[1]] = chosen
        at = (near[:, None, :] == chosen[:, :, None]).argmax(axis=2)
        lengths[rows, :chosen.shape[1]] = np.where(chosen < 0, np.inf, np.take_along_axis(distances, at, 1))
    # The links back: for each vector the nearest of those that chose it.
    later, place = np.nonzero(earlier >= 0)
    target, length = earlier[later, place], lengths[later, place]
    order = np.lexsort((length, target))
    target, later, length = target[order], later[order], length[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    few = rank < CANDIDATES
    back, back_lengths = np.full((count, CANDIDATES), -1), np.full((count, CANDIDATES), np.inf, np.float32)
    back[target[few], rank[few]], back_lengths[target[few], rank[few]] = later[few], length[few]
    table = np.full((count, links), -1, np.int32)
    for first in range(0, count, ROWS_AT_ONCE):
        rows = slice(first, first + ROWS_AT_ONCE)
        near, distances = nearest_first(np.hstack([earlier[rows], back[rows]]), np.hstack([lengths[rows], back_lengths[rows]]),
                                        LINKS + CANDIDATES)
        table[rows] = spread_out(vectors, near, distances, links)
    return table


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """Follow links to ever nearer vectors, and return the ``width`` nearest met by each query; -1 fills up."""
    norms = np.einsum("nd,nd->n", vectors, vectors)

    def distances(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        products = (vectors[numbers] @ queries[rows, :, None])[..., 0]
        return np.where(numbers < 0, np.inf, norms[numbers] - 2 * products)

    met = np.full((len(queries), width), -1)
    met[:, :start.shape[1]] = start[:, :width]
    far, followed, rows = distances(np.arange(len(queries)), met), met < 0, np.arange(len(queries))
    while True:
        nearest = np.where(followed[rows], np.inf, far[rows]).argmin(axis=1)
        going = ~followed[rows, nearest]
        rows, nearest = rows[going], nearest[going]
        if not len(rows):
            return met
        followed[rows, nearest] = True
        new = links[met[rows, nearest]]
        new = np.where((new[:, :, None] == met[rows, None, :]).any(axis=2), -1, new)
        length = distances(rows, new)
        # Only nearer ones get in, so the walk ends.
        length[length >= far[rows].max(axis=1, keepdims=True)] = np.inf
        useful = np.isfinite(length).any(axis=1)
        new, length, at = new[useful], length[useful], rows[useful]
        if len(at):
            every = np.hstack([far[at], length])
            kept = np.argpartition(every, width - 1, axis=1)[:, :width]
            pick = lambda old, added: np.take_along_axis(np.hstack([old, added]), kept, 1)
            met[at], followed[at] = pick(met[at], new), pick(followed[at], np.isinf(length))
            far[at] = np.take_along_axis(every, kept, 1)


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """The flat neighbour array of a shard."""
    return np.concatenate([link_layer(vectors[:size], links).ravel() for size, links in layers(len(vectors))])


def search_graph(vectors: np.ndarray, flat: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The numbers of the nearest vectors found for each query; -1 fills up."""
    found, first = np.zeros((len(queries), 1), int), 0
    for size, links in layers(len(vectors)):
        table = flat[first:first + size * links].reshape(size, links)
        found = walk(vectors[:size], table, queries, found, WIDTH if size == len(vectors) else LINKS)
        first += size * links
    return found


def shard_graphs(shards: DataFrame) -> DataFrame:
    """``shard, ids, vectors, scale, links`` for blocks ``shard, row_id, row_vector``, in random order."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids = array_at(batch, "row_id", at)
                order = np.random.default_rng(0).permutation(np.argsort(ids))
                vectors = array_at(batch, "row_vector", at).reshape(len(ids), -1)[order]
                scale = np.abs(vectors).max()
                links = build_graph((vectors / scale).astype(np.float32))
                yield pa.RecordBatch.from_pydict({"shard": batch["shard"].slice(at, 1), "ids": [ids[order]],
                                                  "vectors": [vectors.ravel()], "scale": [scale], "links": [links]})

    return shards.select("shard", "row_id", "row_vector").mapInArrow(
        build, "shard int, ids array<long>, vectors array<double>, scale double, links array<int>")


def search_shards(met: DataFrame, count: int) -> DataFrame:
    """``query_id, id, distance``: the ``count`` nearest vectors of its shard for every query of a block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                query_ids, ids = array_at(batch, "query_id", at), array_at(batch, "ids", at)
                asked, vectors = (array_at(batch, name, at).reshape(len(owners), -1)
                                  for name, owners in (("query_vector", query_ids), ("vectors", ids)))
                scale = batch["scale"][at].as_py()
                found = search_graph((vectors / scale).astype(np.float32), array_at(batch, "links", at),
                                     np.clip(asked / scale, -1e9, 1e9).astype(np.float32))
                distances = np.sqrt(((asked[:, None, :] - vectors[found]) ** 2).sum(axis=2))
                distances[found < 0] = np.inf
                order = np.lexsort((ids[found], distances))[:, :count]
                row = np.repeat(np.arange(len(order)), order.shape[1])
                best, lengths = (np.take_along_axis(x, order, 1).ravel() for x in (found, distances))
                used = best >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[row[used]]), pa.array(ids[best[used]]), pa.array(lengths[used])],
                    ["query_id", "id", "distance"])

    return met.select("query_id", "query_vector", "ids", "vectors", "scale", "links").mapInArrow(
        search, "query_id long, id long, distance double")


def nearest_vectors(queries: DataFrame, vectors: DataFrame, work: WorkingTables, count: int = 10) -> DataFrame:
    """``query_id, rank, id, distance``: about the ``count`` nearest ``vectors`` for each of the ``queries``.

    Both tables have ``id`` and ``vector``; other columns are ignored.  A
    candidate with the query's own id is passed over.  Distances are Euclidean,
    in double precision, and ties go to the smaller id.  A query with fewer
    candidates gets them all; one with none is not returned.  Vectors that are
    null, zero, of another length than most candidates, or hold a null or
    non-finite component take no part.  ``id`` must not be null or repeated
    within a table.  Equal vectors are indexed once.
    """
    numbers = F.transform("vector", lambda x: x.cast("double")).alias("vector")
    good = lambda table: table.where(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select("id", numbers)
    usual = good(vectors).groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    asked, offered = (good(table).where(F.size("vector") == (usual["length"] if usual else 0)) for table in (queries, vectors))
    # Of equal vectors no query needs more than its own count and one in place of itself.
    equal = top_k_per_group(offered, ["vector"], [F.col("id")], count + 1, spread_col=F.col("id"))
    classes = work.save(equal.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
                        .withColumn("id", F.col("members")[0]))
    shards = max(-(-classes.count() // SHARD), 1)
    placed = classes.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"))
    graphs = work.save(shard_graphs(in_blocks(placed, ["shard"], 2 * SHARD, "row")))
    blocks = in_blocks(asked.withColumn("all", F.lit(0)), ["all"], QUERIES_PER_BLOCK, "query")
    met = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(graphs, "shard")
    found = search_shards(met, count + 1).join(classes.select("id", "members"), "id")
    each = found.select("query_id", F.explode("members").alias("id"), "distance").where("id <> query_id")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "id", "distance")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors.where("id % 100 = 0"), vectors, WorkingTables(spark, "small-worlds"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
