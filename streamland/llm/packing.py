"""Pack tokenized documents into few sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.llm.packing_plan import packing_plan
from streamland.llm.subwords import encode_spaced, text_batches
from streamland.llm.working import WorkingTables, boxed, running_offsets, unboxed
from streamland.sources.tables import read_table

SEQUENCE_TOKENS = 2048
RANK_BUCKETS = 64


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level tokenizer in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS,
                 end_id: int = 0) -> DataFrame:
    """Every document's token ids followed by ``end_id``, in pieces of at most ``capacity``.

    Of a longer document the first piece holds what full pieces leave over.
    Returns ``doc_id, piece, start, length, ids`` (little-endian unsigned
    32-bit integers).  A null text counts as empty and is the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            done, keys = 0, rows["doc_id"]
            for texts in text_batches([text or "" for text in rows["text"].to_pylist()]):
                ids, ends = encode_spaced(texts, tokenizer_path)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                begins = np.concatenate([[0], ends[:-1]])
                pieces = -(-(ends - begins) // capacity)
                owner = np.repeat(np.arange(len(texts)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                after = ends[owner] - (pieces[owner] - 1 - number) * capacity
                start = np.maximum(after - capacity, begins[owner])
                yield pa.RecordBatch.from_arrays(
                    [keys.slice(done, len(texts)).take(pa.array(owner)), pa.array(number, pa.int32()),
                     pa.array(start - begins[owner]), pa.array(after - start),
                     pa.array([ids[a:b].tobytes() for a, b in zip(start, after)], pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])
                done += len(texts)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {key}, piece int, start long, length long, ids binary")


def best_fit_pack(pieces: DataFrame, work: WorkingTables, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces(doc_id, piece, length, ...)``.

    Pieces get a number among those of their length; the counts of the lengths
    alone decide which numbers go where.  Pieces in one sequence follow each
    other without gaps from offset 0.  ``length`` must lie between 1 and
    ``capacity``; other rows raise an error.  Equal rows are packed each by
    itself, and an empty table gives an empty result.
    """
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS))
    rows = work.save(boxed(pieces, length="length", bucket=bucket, doc_id="doc_id", piece="piece"))
    totals = work.save(running_offsets(rows.groupBy("length", "bucket").agg(F.count("*").alias("count")),
                                       ["bucket"], {"count": "before"}, ["length"]))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in totals.groupBy("length").agg(F.sum("count")).collect():  # a row a length
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"piece of {length} tokens; sequences hold 1 to {capacity}")
        counts[length] = count
    plan = packing_plan(counts, capacity)
    begins = plan[:, 0] << 40 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        entry = np.searchsorted(begins, length.to_numpy() << 40 | rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": plan[entry, 2] + rank.to_numpy() - plan[entry, 1],
                             "offset": plan[entry, 3]})

    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (rows.withColumn("inner", F.row_number().over(inside) - 1).join(totals, ["length", "bucket"])
              .withColumn("placed", place(F.col("length").cast("long"), F.col("before") + F.col("inner")))
              .select("row", "placed.*"))
    return unboxed(ranked, "sequence_id", "offset")


def training_sequences(documents: DataFrame, work: WorkingTables, tokenizer_path: str) -> DataFrame:
    """The token ids of all ``documents`` in pieces, each with its sequence and its offset there."""
    pieces = work.save(token_pieces(documents, tokenizer_path))
    placed = best_fit_pack(pieces.select("doc_id", "piece", "length"), work)
    return pieces.join(placed.drop("length"), ["doc_id", "piece"])


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir))
    return best_fit_pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                         WorkingTables(spark, "packing"))
