"""Shared loading helpers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.session import use_site_zone
from rollcall.sources.tables import fit_shuffles, read_table, table_path

ATTENDANCE_TABLES = ["departments", "employees", "attendance_logs", "masters"]


def load(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read stored tables; jobs compute days on the site clock."""
    use_site_zone(spark)
    fit_shuffles(spark, *(table_path(root, n) for n in names))
    return [read_table(spark, root, n) for n in names]


def load_schema_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    use_site_zone(spark)
    return {n: read_table(spark, root, n) for n in ATTENDANCE_TABLES}
