"""Readers and writers at the edges of every job."""

from rollcall.sources.tables import read_table, write_table
from rollcall.sources.sinks import write_csv_report, write_json_records, report_name

__all__ = ["read_table", "write_table", "write_csv_report", "write_json_records", "report_name"]
