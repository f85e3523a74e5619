"""Connected components of a link table, by repeated random contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamland.llm.working import WorkingTables


def connected_components(links: DataFrame, work: WorkingTables) -> DataFrame:
    """Return ``node, component`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Each round every node moves
    to whichever of itself and its neighbours has the smallest hash under that
    round's seed; links between nodes that moved together vanish.  The hash
    changes per round, so the nodes left shrink by a constant factor whatever
    the shape of the graph (chains included), and nothing but the number of
    links left reaches the driver.  Rows with a null end, self-links and
    repeated links change nothing; an empty table gives an empty result.
    """
    links = work.save(links.where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    moves: list[DataFrame] = []
    while not links.isEmpty():
        seed = F.lit(len(moves))
        rank = lambda c: F.struct(F.xxhash64(F.col(c), seed).alias("rank"), F.col(c).alias("node"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = work.save(both.groupBy("a").agg(F.min(rank("b")).alias("near"))
                         .select(F.col("a").alias("node"), F.least("near", rank("a"))["node"].alias("to")))
        for end in ("a", "b"):
            links = links.join(move.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")), end)
        links = work.save(links.where("a_to <> b_to")
                          .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                          .distinct())
        moves.append(move)
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def follow(so_far: DataFrame, move: DataFrame) -> DataFrame:
        step = move.select(F.col("node").alias("to"), F.col("to").alias("next"))
        return so_far.join(step, "to", "left").select("node", F.coalesce("next", "to").alias("to"))

    ended = work.save(reduce(follow, moves))
    smallest = ended.groupBy("to").agg(F.min("node").alias("least_node"))
    return ended.join(smallest, "to").select("node", F.least("least_node", "to").alias("component"))
