"""Working tables: intermediate results written once to the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamland.session import run_folder


class WorkingTables:
    """A fresh folder below the session's checkpoint folder for one run's tables.

    Writing cuts the lineage, so later steps reread files that every executor
    can reach instead of recomputing, also after executors were lost.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self.saved = spark, run_folder(spark, job), 0

    def save(self, table: DataFrame) -> DataFrame:
        """Write ``table`` as Parquet and return it as read back."""
        self.saved += 1
        path = f"{self.folder}/{self.saved}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def drop(self, table: DataFrame) -> None:
        """Remove the files of a table that this run saved and needs no longer."""
        jvm = self.spark.sparkContext._jvm
        for folder in {file.rsplit("/", 1)[0] for file in table.inputFiles()}:
            if self.folder.removeprefix("file://") in folder:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def release_shuffles(self) -> None:
        """Free the disk that shuffles of finished steps take, which Spark does once their plans are collected."""
        self.spark.sparkContext._jvm.System.gc()


def running_offsets(totals: DataFrame, order: list[str], measures: dict[str, str],
                    within: list[str] | None = None) -> DataFrame:
    """Add to small per-part totals what all earlier parts sum to.

    ``measures`` maps a total's column to the name of its running offset;
    ``within`` restarts the sums for each of its values.
    """
    earlier = Window.partitionBy(*(within or [F.lit(0)])).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return totals.withColumns({name: F.coalesce(F.sum(total).over(earlier), F.lit(0))
                               for total, name in measures.items()})


def boxed(rows: DataFrame, **named: Column | str) -> DataFrame:
    """Put each row into one struct column ``row`` beside the ``named`` columns an operator works on.

    Whatever columns the input has besides, they cannot clash with the operator's own.
    """
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                       *[(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in named.items()])


def unboxed(table: DataFrame, *added: str) -> DataFrame:
    """The input's columns again, with the ``added`` ones in place of any of the same name."""
    kept = [c for c in table.schema["row"].dataType.names if c not in added]
    return table.select(*[F.col("row").getField(c).alias(c) for c in kept], *added)
