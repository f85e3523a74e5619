"""Questions about files, answered by the file system that a path belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = _located(spark, path)
    return fs.exists(found)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, found = _located(spark, path)
    return fs.exists(found) and fs.getFileStatus(found).isDirectory()


def input_bytes(rows: DataFrame) -> int:
    """Size of the files that ``rows`` is read from; 0 if it doesn't come from files."""
    jvm, total = rows.sparkSession.sparkContext._jvm, 0
    for file in rows.inputFiles():
        found = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        fs = found.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration())
        total += fs.getFileStatus(found).getLen()
    return total


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself made in this run."""
    fs, found = _located(spark, path)
    fs.delete(found, True)
