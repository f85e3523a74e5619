"""Encode whole documents into byte-pair tokens and decode them again."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.subwords import encode_words, load_tokenizer, text_batches
from streamland.sources.tables import read_table


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every ``documents(doc_id, text, ...)`` row.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers
    without special tokens added, ``decoded`` the text they decode to, special
    tokens included.  The tokenizer must drop white space and mark word ends.
    A null text counts as empty and has no ids.  Other columns are not returned.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for rows in batches:
            done = 0
            for texts in text_batches([text or "" for text in rows["text"].to_pylist()]):
                ids, ends = encode_words(texts, tokenizer_path)
                found = np.split(ids.astype("<u4"), ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].slice(done, len(texts)), pa.array([x.tobytes() for x in found], pa.binary()),
                     pa.array(tokenizer.decode_batch([x.tolist() for x in found], skip_special_tokens=False),
                              pa.string())], ["doc_id", "ids", "decoded"])
                done += len(texts)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(convert, f"doc_id {key}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_and_decode(read_table(spark, data_dir, "documents"), path)
    return encoded.select("doc_id", F.expr("CAST(octet_length(ids) div 4 AS BIGINT)").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
