"""How expected each document is, by an n-gram model of all other documents.

A word scores how often it follows the two words before it.  Where these three
stand together in no other document, it scores 0.4 times what it does after one
word, and where that pair is unknown too, 0.4 times how frequent it is at all
("stupid backoff").

The counts of all n-grams are one table, spread over tasks by hash.  Documents
are gathered in chunks, and a chunk joins that table once for each different
n-gram that it holds: its hashes go to their parts of the table, are added up
there with all other chunks' counts, and the totals come back.  So a frequent
word is counted once a chunk, and no task gathers its occurrences.  Hashes for
the same part travel in one row, so a chunk never sends more rows than it has
different n-grams, however large the corpus is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.sources.tables import read_table

BACKOFF = 0.4
ORDER = 3  # words in the longest n-grams
CHUNK_BYTES = 5 << 20
SAFE_BITS = 20  # about one n-gram in 2 to this power is taken for another
MIXER = np.uint64(0x9E3779B97F4A7C15)


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the number of the text it stands in.

    Words are parted by white space and lower-cased.
    """
    words = pc.utf8_split_whitespace(pc.utf8_lower(pa.array(texts, pa.string())))
    coded = words.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(word.encode()) for word in coded.dictionary.to_pylist()], np.uint64)
    filled = np.array([bool(length) for length in pc.binary_length(coded.dictionary).to_pylist()], bool)
    used, owner = coded.indices.to_numpy(), np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(words.offsets.to_numpy()))
    there = filled[used]
    return hashes[used][there], owner[there]


def hashed_grams(words: np.ndarray, lengths: np.ndarray, order: int, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``order`` words: the places where so many words of one text end, and their hashes of ``bits`` bits."""
    before = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    grams, last = [(np.arange(len(words)), words)], words
    for size in range(2, order + 1):
        ends = np.flatnonzero(before >= size - 1)
        mixed = (last[ends - 1] ^ (last[ends - 1] >> np.uint64(29))) * MIXER + words[ends]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIXER
        mixed ^= mixed >> np.uint64(32)
        grams.append((ends, mixed))
        last = np.zeros_like(words)
        last[ends] = mixed
    return [(ends, hashes >> np.uint64(64 - bits)) for ends, hashes in grams]


def hash_bits(corpus_words: int, order: int) -> int:
    """The length of hashes that tell the n-grams of so many words apart; longer ones only take more room."""
    return min(64, max(32, (corpus_words * order).bit_length() + SAFE_BITS))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def asked_counts(texts: list[str], parts: int, order: int, bits: int) -> pd.DataFrame:
    """A chunk's different n-grams with their counts, as one row for each part of the table that has any."""
    words, owner = hashed_words(texts)
    grams = hashed_grams(words, np.bincount(owner, minlength=len(texts)), order, bits)
    hashes, counts = np.unique(np.concatenate([x for _, x in grams]), return_counts=True)
    filled, starts = np.unique((hashes >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32), return_index=True)
    ends = np.append(starts[1:], len(hashes))
    return pd.DataFrame({
        "part": filled.astype(np.int32),
        "hashes": [packed(np.diff(hashes[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)] if len(hashes) else [],
        "counts": [packed(counts[a:b].astype(np.uint32)) for a, b in zip(starts, ends)] if len(hashes) else []})


def add_up(asked: pd.DataFrame) -> pd.DataFrame:
    """Total counts over all chunks for every hash that a chunk sent to this part."""
    hashes = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in asked["hashes"]]
    known, place = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.zeros(len(known), np.int64)
    np.add.at(totals, place, np.concatenate([unpacked(x, np.uint32) for x in asked["counts"]]).astype(np.int64))
    answers = np.split(totals[place], np.cumsum([len(x) for x in hashes])[:-1])
    return pd.DataFrame({"chunk": asked["chunk"], "part": asked["part"], "totals": [packed(x) for x in answers]})


def elsewhere(hashes: np.ndarray, owner: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """How often each n-gram stands in other texts than its own; ``totals`` are in the order of the hashes."""
    by_hash = np.argsort(hashes, kind="stable")  # texts stay in order among equal hashes
    hashes, owner = hashes[by_hash], owner[by_hash]
    new = np.append(True, hashes[1:] != hashes[:-1])
    begins = np.flatnonzero(new | np.append(True, owner[1:] != owner[:-1]))
    own = np.diff(begins, append=len(hashes))
    found = np.empty(len(hashes), np.int64)
    found[by_hash] = totals[np.cumsum(new) - 1] - np.repeat(own, own)
    return found


def score_texts(texts: list[str], totals: np.ndarray, corpus_words: int, order: int,
                bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of words and the summed logarithm of their scores for each text.

    ``totals`` has the corpus counts of the texts' different n-grams, in the
    order of their hashes.
    """
    words, owner = hashed_words(texts)
    lengths = np.bincount(owner, minlength=len(texts))
    if not len(words):
        return lengths, np.zeros(len(texts))
    grams = hashed_grams(words, lengths, order, bits)
    found = elsewhere(np.concatenate([x for _, x in grams]), np.concatenate([owner[ends] for ends, _ in grams]), totals)
    counts = np.split(found, np.cumsum([len(ends) for ends, _ in grams])[:-1])
    # A word that stands nowhere else counts as if one more step back had found it once.
    scores = np.where(counts[0] > 0, counts[0], BACKOFF) / np.maximum(corpus_words - lengths, 1)[owner]
    shorter = counts[0]
    for (ends, _), together in zip(grams[1:], counts[1:]):
        scores[ends] = np.where(together > 0, together / np.maximum(shorter[ends - 1], 1), BACKOFF * scores[ends])
        shorter = np.zeros(len(words), np.int64)
        shorter[ends] = together
    return lengths, np.bincount(owner, weights=np.log(scores), minlength=len(texts))


def backoff_scores(documents: DataFrame, order: int = ORDER) -> DataFrame:
    """``doc_id, n_words, log_score`` for ``documents(doc_id, text, ...)``, by n-grams of up to ``order`` words.

    ``log_score`` is the sum of the words' natural logarithms; divided by
    ``n_words`` it compares documents of any length, and copies of other
    documents score highest.  Texts that are null or without words have 0 of
    both.  ``doc_id`` must not be null; rows with the same one are documents of
    their own.  An empty table gives an empty result, and other columns are not
    returned.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text")).alias("bytes"),
                      F.sum(F.size(F.filter(F.split("text", r"(?U)\s+"), lambda word: word != ""))).alias("words")).first()
    parts = (total["bytes"] or 0) // CHUNK_BYTES + 1
    bits = hash_bits(total["words"] or 0, order)
    chunked = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))

    def ask(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return asked_counts(rows["text"].tolist(), parts, order, bits).assign(chunk=key[0])

    def score(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        totals = [unpacked(x, np.int64) for x in answers.sort_values("part")["totals"]]
        lengths, scores = score_texts(rows["text"].tolist(), np.concatenate([np.zeros(0, np.int64), *totals]),
                                      total["words"], order, bits)
        return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "n_words": lengths, "log_score": scores})

    by_chunk = chunked.groupBy("chunk")
    asked = by_chunk.applyInPandas(ask, "part int, hashes binary, counts binary, chunk int")
    answers = asked.groupBy("part").applyInPandas(add_up, "chunk int, part int, totals binary")
    key = documents.schema["doc_id"].dataType.simpleString()
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInPandas(
        score, f"doc_id {key}, n_words long, log_score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document against all others, in total and for each word."""
    scored = backoff_scores(read_table(spark, data_dir, "documents"))
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
