"""Empty tables, empty parameters and malformed links."""

import os

import pytest
from pyspark.sql import functions as F

from rollcall import schemas
from rollcall.functions.links import token_from_url
from rollcall.plans import gate, incremental, reports, schema_checks, streams


def site(spark, root, folder, **changes):
    """A folder with links to the tables in ``root``, apart from those given as functions of the stored table."""
    folder.mkdir()
    for name in schemas.TABLES:
        if name in changes:
            changes[name](spark.read.parquet(f"{root}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
        else:
            os.symlink(f"{root}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def none(table):
    return table.limit(0)


def test_empty_tables_are_read_back(spark, sf001, tmp_path):
    root = site(spark, sf001, tmp_path / "site", attendance_logs=none, scans=none)
    for job in (schema_checks.dedupe_attendance_logs, gate.scan_quarantine, gate.ingest_scans, gate.token_schedule,
                gate.qr_scan_urls, gate.weekly_timesheet, gate.attendance_logs_from_scans, gate.restate_attendance_dates,
                incremental.incremental_scan_batch, streams.stream_ingest_scans, streams.stream_admit_scans,
                streams.stream_daily_presence, streams.stream_gate_load, streams.stream_scan_outcomes,
                reports.daily_presence_counts):
        assert job(spark, root).collect() == [], job.__name__


def test_no_scan_has_a_readable_body(spark, sf001, tmp_path):
    root = site(spark, sf001, tmp_path / "site", scans=lambda t: t.limit(50).withColumn("body", F.lit("{cut")))
    assert streams.stream_ingest_scans(spark, root).count() == 0
    assert streams.stream_daily_presence(spark, root).count() == 0


@pytest.mark.parametrize("kept", ["false", "client_id IS NULL"])
def test_no_browser_is_active(spark, sf001, tmp_path, kept):
    root = site(spark, sf001, tmp_path / "site", admin_activity=lambda t: t.filter(kept))
    assert streams.stream_admin_sessions(spark, root).count() == 0
    assert (streams.stream_session_outcomes(spark, root).count() == 0) == (kept == "false")


def test_no_department_to_delete(spark, sf001):
    assert schema_checks.cascade_delete_department(spark, sf001, codes=[]).count() == 0


def test_token_beside_malformed_parts(spark):
    links = {"http://g/scan?token=123&n=a b": "123", "http://g/scan?a=%zz&token=1%32+": "12+",
             "http://g/scan?mytoken=1": None, "http://g/scan#?token=1": None, None: None}
    rows = spark.createDataFrame([(k,) for k in links], "url string")
    assert dict(map(tuple, rows.select("url", token_from_url(F.col("url"))).collect())) == links
