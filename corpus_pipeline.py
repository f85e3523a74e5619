"""From raw documents to training sequences, in stages that each read what the one before wrote.

Documents without an identifiable language go; runs of lines that stood
earlier are cut out; one document of each near-duplicate group stays; personal
data is replaced by its kind; and what is left is packed into sequences of
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamland.llm.language import keep_identified
from streamland.llm.packing import tokenizer_file, training_sequences
from streamland.llm.personal_data import redact
from streamland.llm.repeated_lines import drop_repeated_lines
from streamland.llm.simhash import keep_first_of_each_group
from streamland.llm.working import WorkingTables
from streamland.sources.tables import read_table


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with an identifiable language and set ``lang`` to it."""
    return keep_identified(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document, or the same one earlier, has too."""
    cut = drop_repeated_lines(docs, WorkingTables(spark, "repeated-lines")).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return keep_first_of_each_group(docs, WorkingTables(spark, "simhash"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs, WorkingTables(spark, "personal-data")).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return training_sequences(docs, WorkingTables(spark, "packing"), tokenizer_file())


STAGES = [
    ("language ID", language_id),
    ("line dedup", line_dedup),
    ("near-duplicate documents", near_dedup),
    ("personal data", remove_personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    work, docs = WorkingTables(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = work.save(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
