"""Batch-id keyed writes that make ``foreachBatch`` sinks exactly-once.

Outputs are Parquet tables partitioned by ``day`` (or another pruning
column) and ``batch_id``. A batch writes only its own ``batch_id``
partitions with dynamic partition overwrite, and looks up earlier output
only in partitions with a smaller batch id and in the days it touches, so
the lookup stays proportional to the days a batch touches, not to the
table's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import folder_names


def folder(spark: SparkSession, path: str):
    """A path and its file system."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` and has rows: empty partitioned tables have no files."""
    return bool(folder_names(spark, path))


BOOKMARK = "run long, attempt long, cutoff timestamp"


def bookmarks(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """One row per committed run: its number, the attempt that succeeded and its cut-off."""
    path = f"{state_dir}/bookmark"
    return spark.read.schema(BOOKMARK).parquet(path) if exists(spark, path) else None


def claim(spark: SparkSession, path: str) -> int:
    """Take the next free number by making a folder of that name in ``path``."""
    number = max(map(int, folder_names(spark, path)), default=0) + 1
    p, fs = folder(spark, f"{path}/{number}")
    fs.mkdirs(p)
    return number


def new_attempt(spark: SparkSession, state_dir: str) -> int:
    """Claim the next batch id of a scheduled job; every attempt at a run writes under its own."""
    return claim(spark, f"{state_dir}/attempts")


def without_failed(rows: DataFrame, state_dir: str, current: int | None = None) -> DataFrame:
    """``rows`` without those of attempts that no bookmark names, apart from the ``current`` one.

    Streams claim no attempts: a replayed batch has the same rows and
    overwrites its own, so all their rows count.
    """
    attempts = {int(n) for n in folder_names(rows.sparkSession, f"{state_dir}/attempts")}
    if attempts:
        done = bookmarks(rows.sparkSession, state_dir)
        attempts -= {current, *(r.attempt for r in done.select("attempt").collect())} if done else {current}
    return rows.where(~F.col("batch_id").isin(sorted(attempts))) if attempts else rows


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (calendar days) for partition pruning."""
    return [r[0] for r in df.select(column).distinct().collect()]


def earlier_rows(spark: SparkSession, path: str, batch_id: int, days: list,
                 day_col: str = "day") -> DataFrame | None:
    """Rows committed by earlier batches in the given days, or None before the first batch."""
    if not exists(spark, path) or not days:
        return None
    return (spark.read.parquet(path)
            .where(F.col(day_col).isin(days) & (F.col("batch_id") < batch_id)))


def write_batch(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    """Write one batch's rows, by day or the columns ``by``, replacing any earlier attempt of the same batch."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(by or ["day"]), "batch_id").parquet(path))


def as_dates(values: list) -> list:
    return [v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v)) for v in values]
