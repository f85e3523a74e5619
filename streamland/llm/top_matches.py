"""Exact best matches of query vectors by inner product, term at a time.

Candidates are cut into blocks, and each block keeps its postings by term: the
rows where a component is not zero, with their weights.  A few queries at a
time add every term's postings to their scores of some rows, and keep the best
few.  Each block returns its best few, and the best of those are the answer.

Every block meets all queries, so blocks are as large as memory allows and
components travel in as few bytes as hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.llm.vector_blocks import array_at, in_blocks, usable
from streamland.sources.tables import read_table

QUERIES_PER_BLOCK = 1024
COMPONENTS_PER_BLOCK = 4 << 20
LEAST_ROWS_PER_BLOCK = 4096  # smaller blocks only spread the work over more cores
# Whose scores fit the processor's cache.
QUERIES_AT_ONCE = 8
ROWS_AT_ONCE = 16384
SPARSE = 8  # adding to single rows pays where at most one in so many has a term


def postings(rows: np.ndarray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """For every term the rows that have it and their weights; all rows where many have it."""
    terms = []
    for weights in np.ascontiguousarray(rows.T):
        used = np.flatnonzero(weights)
        terms.append((used, weights[used]) if len(used) * SPARSE <= len(rows) else (slice(None), weights))
    return terms


def scatter_scores(queries: np.ndarray, terms: list[tuple[np.ndarray | slice, np.ndarray]], rows: int) -> np.ndarray:
    """The scores (queries x rows) that the postings of ``rows`` rows add up to."""
    scores = np.zeros((len(queries), rows), queries.dtype)
    for asked, (used, weights) in zip(queries.T, terms):
        if len(weights) and asked.any():
            scores[:, used] += asked[:, None] * weights
    return scores


def best_of(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties to the smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def block_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, id and score of each query's ``count`` best rows of a block, its own id left out."""
    highest = lambda vectors: max(int(vectors.max()), -int(vectors.min()))
    narrow = highest(queries) * highest(rows) * rows.shape[1] < 2**31
    queries, rows = (vectors.astype(np.int32 if narrow else np.int64) for vectors in (queries, rows))
    parts = [(ids[at:at + ROWS_AT_ONCE], postings(rows[at:at + ROWS_AT_ONCE])) for at in range(0, len(rows), ROWS_AT_ONCE)]
    found = []
    for first in range(0, len(queries), QUERIES_AT_ONCE):
        few = slice(first, first + QUERIES_AT_ONCE)
        best = [(ids[:0], np.zeros(0, np.int64)) for _ in query_ids[few]]
        for part_ids, terms in parts:
            for at, line in enumerate(scatter_scores(queries[few], terms, len(part_ids))):
                held_ids, held = best[at]
                rising = np.flatnonzero(line >= held[-1]) if len(held) == count else np.arange(len(line))
                rising = rising[part_ids[rising] != query_ids[first + at]]
                if len(rising):
                    both_ids, both = np.append(held_ids, part_ids[rising]), np.append(held, line[rising])
                    places = best_of(both, both_ids, count)
                    best[at] = both_ids[places], both[places]
        found += [(np.full(len(some), query), some, scores) for query, (some, scores) in zip(query_ids[few], best)]
    return tuple(np.concatenate(column) for column in zip(*found))


def narrowest(*tables: DataFrame) -> str:
    """The smallest integer type that holds all components of the tables' vectors."""
    spans = [table.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first() for table in tables]
    values = [value for span in spans for value in span if value is not None]
    return next(name for name, bits in (("smallint", 15), ("int", 31), ("bigint", 63))
                if all(-2**bits <= value < 2**bits for value in values))


def top_matches(queries: DataFrame, candidates: DataFrame, count: int = 5) -> DataFrame:
    """``query_id, rank, id, score``: the ``count`` candidates with the highest inner product.

    Both tables have ``id`` and ``vector`` (whole numbers, no nulls); a candidate
    with the query's own id is passed over.  Vectors of another length than most
    candidates take no part.  Ties go to the smaller id, which must not repeat
    within a table.  Scores must fit 64 bits.  A query with fewer candidates
    gets them all; one with none is not returned.
    """
    lengths = candidates.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usual, size = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    queries, candidates = (table.where(F.size("vector") == usual) for table in (queries, candidates))
    vector = F.col("vector").cast(f"array<{narrowest(queries, candidates)}>").alias("vector")
    asked = in_blocks(queries.select("id", vector, F.lit(0).alias("part")), ["part"], QUERIES_PER_BLOCK, "query")
    rows_per_block = max(COMPONENTS_PER_BLOCK // max(usual, 1), 1)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    number = max(-(-size // rows_per_block), min(-(-size // LEAST_ROWS_PER_BLOCK), 4 * cores), 1)
    parted = candidates.select("id", vector, F.pmod(F.xxhash64("id"), F.lit(number)).cast("int").alias("part"))
    offered = in_blocks(parted, ["part"], 2 * rows_per_block, "row")
    every = F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    # Blocks are small and their scores much work, so each part keeps a task instead of being gathered by size.
    met = asked.drop("part").withColumn("part", every).repartition(number, "part").join(offered.repartition(number, "part"), "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                query_ids, ids = array_at(batch, "query_id", at), array_at(batch, "row_id", at)
                found = block_matches(query_ids, array_at(batch, "query_vector", at).reshape(len(query_ids), -1),
                                      ids, array_at(batch, "row_vector", at).reshape(len(ids), -1), count)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["query_id", "id", "score"])

    best = met.select("query_id", "query_vector", "row_id", "row_vector").mapInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        "query_id", "rank", "id", "score")


def embedding_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one, on components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = (read_table(spark, data_dir, "embeddings").where(usable(F.col("embedding")))
               .select(F.col("vec_id").alias("id"), steps.alias("vector")))
    found = top_matches(vectors.where("id % 50 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
