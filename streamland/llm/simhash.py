"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A document's fingerprint has a bit set where more than half of its shingles'
64-bit hashes have it.  Fingerprints that differ in at most two bits are
linked, and linked documents form groups.

Links are found without comparing all pairs.  A fingerprint is cut into
segments of 23, 23 and 18 bits.  Of two linked fingerprints at least one
segment is equal, and any other differs by at most two bits, so its Golay
codewords overlap: the equal segment with one of the other's codewords is a key
that both have.  Keys with few fingerprints are compared pair by pair.  For the
rest, every fingerprint meets its neighbours at the words one bit away from it,
which costs 65 rows a fingerprint however large the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from streamland.llm.components import connected_components
from streamland.llm.golay import near_codewords
from streamland.llm.working import WorkingTables, boxed, unboxed
from streamland.sources.tables import read_table

SEED = 42
SMALL_KEY = 32  # fingerprints of one key that are compared pair by pair
# For each byte value, its eight bits in the eight bytes of one word.
LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 if it has no word.

    ASCII letters are lower-cased and words are parted by ASCII white space.
    Repeated shingles count each time; a text shorter than a shingle is one.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [line]
    else:
        ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
        starts = [0, *(end + 1 for end in ends[:-shingle_words])]
        shingles = [line[a:b] for a, b in zip(starts, ends[shingle_words - 1:])]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    # Eight one-byte counters a word hold up to 255 hashes, so sums stay exact in blocks of that many.
    lanes = LANES[hashes.astype("<u8").view(np.uint8).reshape(-1, 8)]
    blocks = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = blocks.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``node`` and ``fingerprint`` of every document's whole text (null: no words)."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return documents.select(F.col("doc_id").alias("node"), fingerprints("text").alias("fingerprint"))


@F.pandas_udf(ArrayType(LongType()))
def golay_keys(fingerprints: pd.Series) -> pd.Series:
    """Keys of which two fingerprints at most two bits apart share at least one."""
    words = fingerprints.to_numpy(np.int64).view(np.uint64)
    segments = [(words >> np.uint64(shift) & np.uint64(mask)).astype(np.int64)
                for shift, mask in ((0, 0x7FFFFF), (23, 0x7FFFFF), (46, 0x3FFFF))]
    near = [near_codewords(segment) for segment in segments[:2]]
    keys = np.hstack([(np.int64(number) << 35 | segments[number] << 12)[:, None] | near[other]
                      for number, other in ((0, 1), (1, 0), (2, 0))])
    return pd.Series([np.unique(row) for row in keys])


def close_fingerprints(fingerprints: DataFrame, work: WorkingTables, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_bits`` (up to 2) apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("Golay keys find fingerprints up to two bits apart")
    keyed = work.save(fingerprints.select("fingerprint", F.explode(golay_keys("fingerprint")).alias("key")))
    sizes = keyed.groupBy("key").count().where("count > 1")
    shared = work.save(keyed.join(sizes, "key"))
    few = shared.where(F.col("count") <= SMALL_KEY)
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (few.select("key", F.col("fingerprint").alias("a"))
             .join(few.select("key", F.col("fingerprint").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b"))
    if max_bits == 0:
        return pairs
    # Fingerprints that meet at a word are at most two bits apart; at most 65 can meet at one.
    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)])
    crowded = shared.where(F.col("count") > SMALL_KEY).select("fingerprint").distinct()
    meeting = (crowded.withColumn("flip", F.explode(flips))
               .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("word"))
               .agg(F.collect_set("fingerprint").alias("met")).where(F.size("met") > 1))
    # One bit apart are only those that meet at a fingerprint and that fingerprint itself.
    centre = F.array_min("met") if max_bits == 2 else F.when(F.array_contains("met", F.col("word")), F.col("word"))
    meeting = meeting.select(centre.alias("a"), F.explode("met").alias("b"))
    linked = apart <= max_bits
    return pairs.unionByName(meeting.where((F.col("a") < F.col("b")) & linked))


def simhash_groups(documents: DataFrame, work: WorkingTables, shingle_words: int = 3,
                   max_bits: int = 2) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits) and ``component_id`` to ``documents(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  Texts that are null or without words have
    fingerprint zero and are linked like any others.  Other columns are not
    returned.  ``doc_id`` must not be null; rows repeating one are all kept.
    """
    documents = work.save(with_fingerprints(documents, shingle_words))
    classes = work.save(documents.groupBy("fingerprint").agg(F.min("node").alias("first")))
    joined = connected_components(close_fingerprints(classes, work, max_bits), work)
    groups = (classes.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    by_fingerprint = work.save(groups.join(firsts, "component").select("fingerprint", "component_id"))
    return documents.join(by_fingerprint, "fingerprint").select(
        F.col("node").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def keep_first_of_each_group(documents: DataFrame, work: WorkingTables, shingle_words: int = 3,
                             max_bits: int = 2) -> DataFrame:
    """The documents left when each near-duplicate group keeps its smallest ``doc_id`` alone."""
    groups = simhash_groups(documents, work, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return unboxed(boxed(documents, key="doc_id").join(kept, "key", "left_semi"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two bits."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash_groups(documents, WorkingTables(spark, "simhash"))
