"""Fixed-schema table scans and table writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.session import new_work_dir


# Packed bytes of a table for one partition of a shuffle. Adaptive execution merges those that turn out small.
SHUFFLE_BYTES = 8 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    reader = spark.read
    if name in schemas.TABLES:
        reader = reader.schema(schemas.TABLES[name])
    return reader.parquet(table_path(root, name))


def fit_shuffles(spark: SparkSession, *paths: str) -> None:
    """Let shuffles start with enough partitions for the tables at ``paths`` (or patterns of paths).

    With a fixed number of partitions, a task would sort more rows the larger
    the tables are. The number is only ever raised.
    """
    size = 0
    for path in map(spark._jvm.org.apache.hadoop.fs.Path, paths):
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        size += sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(path) or [])
    usual = int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if size > usual * SHUFFLE_BYTES:
        spark.conf.set(FIRST_PARTITIONS, str(-(-size // SHUFFLE_BYTES)))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files and folders in ``path``; none if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return [n for n in names if not n.startswith(("_", "."))]


def require_free(spark: SparkSession, path: str) -> None:
    """Refuse to write to a folder that holds something, since that might be anything."""
    if folder_names(spark, path):
        raise FileExistsError(f"{path} is not empty; name a new folder")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet to a new or empty folder, optionally partitioned (by day for the fact tables).

    Rows of a partition are brought together first, so that it gets a few
    files of a good size and not one from every task; large ones are split.
    Files are packed with zstd, which takes about a third off tables of scans.
    """
    require_free(df.sparkSession, path)
    if partition_by:
        df.hint("rebalance", *map(F.col, partition_by)).write.mode("append").partitionBy(*partition_by).parquet(path, compression="zstd")
    else:
        df.write.mode("append").parquet(path, compression="zstd")


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that a job wrote, as the columns of ``schema``.

    A job without rows to write may leave no file to take the schema from, or
    no folder at all; both are an empty table.
    """
    empty = spark.createDataFrame([], schema)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return empty
    return spark.read.schema(empty.schema).parquet(path).select(empty.columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and return it as read back.

    Besides cutting lineage, this lets adaptive execution split a hot key in a
    join to the table, which it can't where the join reuses the partitioning of
    the aggregation that made the table.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored``, for results that are written before the block ends; the table is removed then.

    Micro-batches use it for rows they need more than once. A cached table
    keeps the number of partitions of its shuffle, however large they are.
    """
    path = new_work_dir(df.sparkSession, name)
    try:
        write_table(df, f"{path}/table")
        yield df.sparkSession.read.schema(df.schema).parquet(f"{path}/table")
    finally:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
