"""Report sinks: one CSV file named by run time, and JSON records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from rollcall.sources.tables import require_free


def report_name(run_ts: dt.datetime, prefix: str = "attendance_report") -> str:
    """``attendance_report_<YYYY-MM-DD_HH-MM-SS>.csv`` for a run time."""
    return f"{prefix}_{run_ts.strftime('%Y-%m-%d_%H-%M-%S')}.csv"


# CSV dialect of the export: comma separated, quotes doubled inside quoted
# fields, fields quoted only when needed, empty field for null and for "".
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _fs(spark, path):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _csv_header(columns: list[str]) -> str:
    def field(name: str) -> str:
        if any(ch in name for ch in ',"\n\r'):
            return '"' + name.replace('"', '""') + '"'
        return name
    return ",".join(field(c) for c in columns) + "\n"


def write_csv_report(df: DataFrame, out_dir: str, run_ts: dt.datetime,
                     header: list[str] | None = None, single_file: bool = True) -> str:
    """Write ``df`` as CSV under ``out_dir`` and return the report path.

    Executors write ordered part files in parallel (row order of ``df`` is kept
    across parts because a sorted DataFrame is range partitioned). With
    ``single_file`` the parts are then joined into one named file: on file
    systems that support it (HDFS) this is a metadata-only concatenation,
    elsewhere the bytes are streamed once through the Spark driver with
    constant memory. The header row is always written, also for an empty
    report. An earlier report of the same name is not replaced.
    """
    spark = df.sparkSession
    name = report_name(run_ts)
    columns = header or df.columns
    parts_dir = f"{out_dir.rstrip('/')}/_parts_{name}"
    df.write.options(**CSV_OPTIONS).option("header", "false").csv(parts_dir)
    if not single_file:
        return parts_dir
    fs, parts_path = _fs(spark, parts_dir)
    statuses = sorted((s for s in fs.listStatus(parts_path)
                       if s.getPath().getName().startswith("part-")),
                      key=lambda s: s.getPath().getName())
    jvm = spark._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/{name}")
    header_bytes = bytearray(_csv_header(columns).encode("utf-8"))
    parts = [st.getPath() for st in statuses if st.getLen() > 0]
    _write_bytes(fs, target, header_bytes)
    if parts and not _concat(spark, fs, target, parts):
        out = fs.create(target, True)
        try:
            out.write(header_bytes)
            for part in parts:
                stream = fs.open(part)
                try:
                    jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
                finally:
                    stream.close()
        finally:
            out.close()
    fs.delete(parts_path, True)
    return f"{out_dir.rstrip('/')}/{name}"


def _write_bytes(fs, path, data: bytearray) -> None:
    out = fs.create(path, False)
    try:
        out.write(data)
    finally:
        out.close()


def _concat(spark, fs, target, parts) -> bool:
    """Join part files onto ``target`` without copying, where the file system can."""
    gateway = spark.sparkContext._gateway
    array = gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        array[i] = part
    try:
        fs.concat(target, array)
        return True
    except Exception:
        return False


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines records to a new or empty folder, keeping null fields."""
    require_free(df.sparkSession, path)
    df.write.mode("append").option("ignoreNullFields", "false").json(path)
