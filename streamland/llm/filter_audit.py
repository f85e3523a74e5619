"""What each filter of a chain removes, for every order the filters could run in.

Every document gets a mask of the filters it fails.  For each part of the
collection the masks and their counts form a decision diagram: one level per
filter, one branch for documents that fail it and one for those that pass.
Swapping two neighbouring levels turns the diagram of one order into that of
the next, and the path of documents that passed everything so far shows what
each filter still removes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.working import WorkingTables
from streamland.sources.tables import read_table

WORD_END = r"[ \t-\r]+"
COUNTS = ["documents", "good", "toxic"]

# A diagram is a pair (diagram of those that fail the first filter, of those that pass it), or counts at the end.
Diagram = tuple


def neighbour_swaps(count: int) -> Iterator[int]:
    """Places whose swap with the next one leads from an order of ``count`` things through all others."""
    if count < 2:
        return
    down, inner = True, neighbour_swaps(count - 1)
    while True:
        yield from range(count - 2, -1, -1) if down else range(count - 1)
        swap = next(inner, None)
        if swap is None:
            return
        # The largest thing stands at one end; the others' places begin after it if that is the front.
        yield swap + down
        down = not down


@cache
def swapped(diagram: Diagram, level: int) -> Diagram:
    """The diagram with a level and the next one exchanged; equal parts are shared and swapped once."""
    fail, keep = diagram
    if level:
        return swapped(fail, level - 1), swapped(keep, level - 1)
    return (fail[0], keep[0]), (fail[1], keep[1])


@cache
def weight(diagram: Diagram, depth: int) -> tuple[int, ...]:
    """The counts of all documents in a diagram of so many levels."""
    return diagram if not depth else tuple(map(sum, zip(*(weight(branch, depth - 1) for branch in diagram))))


def diagram_of(masks: dict[tuple[bool, ...], tuple[int, ...]], depth: int, failed: tuple[bool, ...] = ()) -> Diagram:
    """The diagram of counts by mask, with the filters in their given order."""
    if len(failed) == depth:
        return masks.get(failed, (0,) * len(COUNTS))
    return tuple(diagram_of(masks, depth, (*failed, fails)) for fails in (True, False))


def audit_part(filters: str, masks: dict[tuple[bool, ...], tuple[int, ...]]) -> pd.DataFrame:
    """One row for each order and step, from the counts of documents by the filters they fail."""
    depth, diagram, order, rows = len(filters), diagram_of(masks, len(filters)), list(filters), []
    fails = {name: sum(counts[0] for mask, counts in masks.items() if mask[at]) for at, name in enumerate(filters)}
    alone = {name: masks.get(tuple(other == name for other in filters), (0,))[0] for name in filters}
    swaps = neighbour_swaps(depth)
    while True:
        rest = diagram
        for step, name in enumerate(order, 1):
            removed, good, toxic = weight(rest[0], depth - step)
            rest = rest[1]
            rows.append(("".join(order), step, name, weight(rest, depth - step)[0], removed, fails[name] - removed,
                         alone[name], good, toxic))
        swap = next(swaps, None)
        if swap is None:
            break
        diagram = swapped(diagram, swap)
        order[swap:swap + 2] = order[swap + 1], order[swap]
    swapped.cache_clear()
    weight.cache_clear()
    table = pd.DataFrame(rows, columns=["filter_order", "step", "filter", "kept", "removed", "redundant",
                                        "unique_fails", "good_lost", "toxic_lost"])
    return table.assign(shapley=table.groupby("filter")["removed"].transform("sum"))


AUDIT_SCHEMA = ("part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def filter_audit(counts: DataFrame, filters: str) -> DataFrame:
    """Audit ``counts(part, mask, documents, good, toxic)`` for every order of the filters.

    ``filters`` names each filter by a letter; bit i of ``mask`` says that the
    filter at place i fails.  Equal masks of a part may stand in several rows.
    ``shapley`` adds up what a filter removes over all orders.  A part has at
    most 2^filters masks, so one task handles it whatever its documents.  An
    empty table gives an empty result.
    """
    combined = counts.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])

    def audit(part: pd.DataFrame) -> pd.DataFrame:
        masks = {tuple(bool(row.mask >> at & 1) for at in range(len(filters))): tuple(int(getattr(row, c)) for c in COUNTS)
                 for row in part.itertuples()}
        found = audit_part(filters, masks)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return combined.groupBy("part").applyInPandas(audit, AUDIT_SCHEMA)


def text_filters(documents: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``documents`` with what the filters look at, and what fails: too few words; too many repeated words; too
    many capitals; characters of code or markup."""
    table = documents.withColumn("words", F.array_remove(F.split("text", WORD_END), "")).withColumns({
        "n_words": F.size("words").cast("long"), "n_distinct": F.size(F.array_distinct("words")).cast("long"),
        "n_chars": F.length("text").cast("long")})
    capitals = F.col("n_chars") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return table, [F.col("n_words") < 100, 100 * F.col("n_distinct") < 80 * F.col("n_words"),
                   100 * capitals > 10 * F.col("n_chars"), F.col("text").rlike("[#$%&*|]")]


def failed_filters(documents: DataFrame, labels: DataFrame, work: WorkingTables) -> DataFrame:
    """``part, mask, documents, good, toxic`` of ``documents(doc_id, text, lang)``.

    Bits 0 to 3 are those of :func:`text_filters`; bit 4 marks a text that a
    smaller ``doc_id`` has too, in any part.  ``labels(doc_id, quality, toxic)``
    covers any number of documents; of several rows for one, each value counts
    if any has it.  A null text counts as empty, a null ``lang`` as the part ''.
    ``doc_id`` must not be null or repeated.  Other columns are ignored.
    """
    texts, tests = text_filters(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                                                 F.coalesce("text", F.lit("")).alias("text")))
    fails = reduce(Column.bitwiseOR, [F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)])
    masks = texts.select("doc_id", "part", fails.alias("mask"), F.sha2("text", 256).alias("text_hash"))
    judged = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = work.save(masks.join(judged, "doc_id", "left").fillna(0, ["good", "toxic"]))
    # Copies have equal masks, so it is enough to count all documents as copies and then put the first ones right.
    counts = [F.count("*").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")]
    copy = F.lit(1 << 4)
    every = marked.groupBy("part", F.col("mask").bitwiseOR(copy).alias("mask")).agg(*counts)
    firsts = marked.groupBy("text_hash").agg(F.min(F.struct("doc_id", "part", "mask", "good", "toxic")).alias("first"))
    first = firsts.select("first.*").groupBy("part", "mask").agg(*counts)
    taken = first.select("part", F.col("mask").bitwiseOR(copy).alias("mask"), *[(-F.col(c)).alias(c) for c in COUNTS])
    return every.unionByName(first).unionByName(taken)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, by language."""
    counts = failed_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"),
                            WorkingTables(spark, "filter-audit"))
    return filter_audit(counts, "ABCDE").drop("filter")
