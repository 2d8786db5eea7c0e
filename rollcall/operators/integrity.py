"""Checks of the declared schema rules that plain Parquet files do not enforce.

Keys, NOT NULL, maximum lengths and foreign keys of the attendance schema
become queries returning the violating rows. Text keys compare folded
(case and trailing spaces ignored), as the site database compares them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import fold

# First column of each table: the row key reported for a violation.
ROW_KEYS = {"departments": "code", "employees": "pf", "attendance_logs": "id", "masters": "id"}

# Declared primary and unique keys.
UNIQUE_KEYS = [
    ("departments", ["code"]),
    ("employees", ["pf"]),
    ("employees", ["id_number"]),
    ("attendance_logs", ["id"]),
    ("attendance_logs", ["pf", "date_only"]),
    ("masters", ["id"]),
    ("masters", ["username"]),
]

# Columns that may be null; every other column is NOT NULL.
NULLABLE = {("employees", "id_number"), ("employees", "department_code"),
            ("attendance_logs", "checkout_time")}

# Maximum length in characters.
MAX_LENGTH = {
    ("departments", "code"): 20, ("departments", "name"): 100,
    ("employees", "pf"): 20, ("employees", "id_number"): 20, ("employees", "name"): 100,
    ("employees", "department_code"): 20,
    ("attendance_logs", "pf"): 20,
    ("masters", "username"): 50, ("masters", "password"): 255,
}

CHECKS = ["unique", "not_null", "max_length", "orphan", "ambiguous_id"]
TABLE_ORDER = ["departments", "employees", "attendance_logs", "masters"]


def _key_text(df: DataFrame, column: str):
    dtype = dict(df.dtypes)[column]
    c = F.col(column)
    if dtype == "string":
        return fold(c)
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, for every declared key."""
    parts = []
    for table, columns in UNIQUE_KEYS:
        df = tables[table]
        keys = [_key_text(df, c) for c in columns]
        not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        parts.append(df.where(not_null)
                     .groupBy(F.concat_ws("|", *keys).alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("n_rows"))
                     .where(F.col("n_rows") > 1)
                     .select(F.lit(table).alias("table_name"),
                             F.lit(",".join(columns)).alias("key_columns"),
                             "key_value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def column_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NOT NULL and maximum length breaks, one row per broken rule and row key.

    Each table is scanned once: the labels of all its columns are built as one
    array per row and exploded.
    """
    parts = []
    for table in TABLE_ORDER:
        df = tables[table]
        labels = []
        for column in df.columns:
            if (table, column) not in NULLABLE:
                labels.append(F.when(F.col(column).isNull(),
                                     F.struct(F.lit(column).alias("column_name"),
                                              F.lit("not_null").alias("rule"))))
            limit = MAX_LENGTH.get((table, column))
            if limit:
                labels.append(F.when(F.length(column) > limit,
                                     F.struct(F.lit(column).alias("column_name"),
                                              F.lit("max_length").alias("rule"))))
        row_key = F.col(ROW_KEYS[table]).cast("string")
        parts.append(df.select(row_key.alias("row_key"),
                               F.explode(F.array_compact(F.array(*labels))).alias("_v"))
                     .select(F.lit(table).alias("table_name"), "row_key",
                             "_v.column_name", "_v.rule"))
    return reduce(DataFrame.unionByName, parts).distinct()


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
            table: str) -> DataFrame:
    """Non-null child keys without a folded match among parent keys."""
    keys = parent.select(fold(parent_col).alias("_k"))
    return (child.where(F.col(child_col).isNotNull())
            .withColumn("_k", fold(child_col))
            .join(keys, "_k", "left_anti")
            .select(F.lit(table).alias("table_name"),
                    F.col(ROW_KEYS[table]).cast("string").alias("row_key"),
                    F.lit(child_col).alias("column_name"),
                    F.col(child_col).alias("value"))
            .distinct())


def orphan_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Staff in unknown departments and attendance rows of unknown staff."""
    return orphans(tables["employees"], tables["departments"], "department_code", "code",
                   "employees").unionByName(
        orphans(tables["attendance_logs"], tables["employees"], "pf", "pf", "attendance_logs"))


def integrity_report(tables: dict[str, DataFrame], ambiguous: DataFrame) -> DataFrame:
    """Violation counts for every table and check, zeros included (twenty rows)."""
    spark = ambiguous.sparkSession
    grid = spark.createDataFrame([(t, c) for t in TABLE_ORDER for c in CHECKS],
                                 "table_name string, check_name string")
    counts = (unique_violations(tables).select("table_name", F.lit("unique").alias("check_name"))
              .unionByName(column_violations(tables).select("table_name",
                                                            F.col("rule").alias("check_name")))
              .unionByName(orphan_rows(tables).select("table_name",
                                                      F.lit("orphan").alias("check_name")))
              .unionByName(ambiguous.select(F.lit("employees").alias("table_name"),
                                            F.lit("ambiguous_id").alias("check_name")))
              .groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("_n")))
    return (grid.join(counts, ["table_name", "check_name"], "left")
            .select("table_name", "check_name",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_violations")))
