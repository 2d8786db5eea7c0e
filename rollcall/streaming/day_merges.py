"""Merge the many small batches of a day, without a moment at which readers see anything else.

Every batch adds files to the days it touches, so a live feed would fill a day
with thousands of them. Once a day holds more than a given number of batches,
its current rows are written anew under a merge number. A manifest then says
which merge holds which day. It is written last and counts only when complete:
a merge that was cut short is never read, and the next one takes another number.

Tables are partitioned by ``merge``, ``day`` and ``batch_id``. Days that were
never merged are in merge 0, merged rows have the batch id ``MERGED``. What a
merge replaces stays where it is, for readers that still use it; ``replaced``
lists those folders for a clean-up on a schedule of your own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import folder_names
from rollcall.streaming import exactly_once as X

MERGED = -1
MERGE_AFTER = 50


def day_places(spark: SparkSession, state_dir: str) -> dict[dt.date, int]:
    """The merge that holds each merged day, by the latest complete manifest."""
    path = f"{state_dir}/manifests"
    for number in sorted(map(int, folder_names(spark, path)), reverse=True):
        marker, fs = X.folder(spark, f"{path}/{number}/_SUCCESS")
        if fs.exists(marker):
            return {r.day: r.merge for r in spark.read.parquet(f"{path}/{number}").collect()}
    return {}


def _day_folders(spark: SparkSession, table: str) -> list[tuple[int, dt.date]]:
    """Merge and day of every folder of ``table``."""
    return [(int(merge.removeprefix("merge=")), dt.date.fromisoformat(day.removeprefix("day=")))
            for merge in folder_names(spark, table) for day in folder_names(spark, f"{table}/{merge}")]


def read_days(spark: SparkSession, table: str, places: dict[dt.date, int],
              days: list[dt.date] | None = None) -> DataFrame | None:
    """Rows of the given days, or of all, from where ``places`` has them; None if there are none."""
    if days is None:
        days = sorted({day for _, day in _day_folders(spark, table)})
    paths = [f"{table}/merge={places.get(day, 0)}/day={day}" for day in days]
    paths = [p for p in paths if X.exists(spark, p)]
    return spark.read.option("basePath", table).parquet(*paths).drop("merge") if paths else None


def write_days(df: DataFrame, table: str, places: dict[dt.date, int], batch_id: int) -> None:
    """Add the rows of a batch to where ``places`` has their days, replacing an earlier attempt of the batch."""
    merge = F.lit(0)
    for day, number in places.items():
        merge = F.when(F.col("day") == F.lit(day), number).otherwise(merge)
    X.write_batch(df.withColumn("merge", merge), table, batch_id, "merge", "day")


def latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of the last batch that wrote each key."""
    last = rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [*keys, "batch_id"], "left_semi")


def current(rows: DataFrame, keys: list[str], table: str) -> DataFrame:
    """``latest`` for all rows of ``table``, which a table of a single batch has as they are."""
    spark = rows.sparkSession
    batches = {batch for merge, day in _day_folders(spark, table)
               for batch in folder_names(spark, f"{table}/merge={merge}/day={day}")}
    return latest(rows, keys) if len(batches) > 1 else rows


def merge_days(spark: SparkSession, state_dir: str, tables: dict[str, list[str] | None], days: list[dt.date],
               batch_id: int, after: int | None = None) -> dict[dt.date, int]:
    """Merge those of ``days`` that hold more than ``after`` batches, and return where the given days are now.

    ``tables`` names the tables in ``state_dir``, first one that every batch
    adds to, and the keys of which only the latest row counts; without keys
    all rows do. Call it before batch
    ``batch_id`` writes: only what earlier batches committed is merged.
    """
    places = day_places(spark, state_dir)

    first = next(iter(tables))
    full = [day for day in days if len(folder_names(
        spark, f"{state_dir}/{first}/merge={places.get(day, 0)}/day={day}")) > (after or MERGE_AFTER)]
    if full:
        number = X.claim(spark, f"{state_dir}/merges")
        moved = places | dict.fromkeys(full, number)
        for name, keys in tables.items():
            rows = read_days(spark, f"{state_dir}/{name}", places, full)
            if rows is None:
                continue
            rows = X.without_failed(rows.where(F.col("batch_id") < batch_id), state_dir, batch_id)
            rows = latest(rows, keys) if keys else rows
            write_days(rows.drop("batch_id").hint("rebalance", F.col("day")), f"{state_dir}/{name}",
                       dict.fromkeys(full, number), MERGED)
        spark.createDataFrame(list(moved.items()), "day date, merge int").coalesce(1).write.parquet(
            f"{state_dir}/manifests/{number}")
        places = moved
    return {day: places[day] for day in days if day in places}


def replaced(spark: SparkSession, state_dir: str, tables: list[str]) -> list[str]:
    """Folders that later merges have replaced; nothing that starts to read now needs them."""
    places = day_places(spark, state_dir)
    return [f"{state_dir}/{name}/merge={merge}/day={day}" for name in tables
            for merge, day in _day_folders(spark, f"{state_dir}/{name}") if merge < places.get(day, 0)]
