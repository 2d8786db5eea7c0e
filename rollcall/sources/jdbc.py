"""Relational database source and sink for sites that still query the database.

Reads split a numeric column into ranges so executors fetch in parallel;
writes append through the executors in batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, split_column: str,
              lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``split_column``."""
    return spark.read.jdbc(url, table, column=split_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "append", batch_size: int = 10000) -> None:
    """Append rows of ``df`` to ``table``."""
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))
