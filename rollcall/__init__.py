"""rollcall: staff attendance analytics on Apache Spark.

Turns gate scans into daily attendance rows, checks rotating gate tokens,
resolves staff identifiers, and produces attendance reports, integrity
checks and administrator session analysis as DataFrame operators, batch
plans and Structured Streaming jobs.
"""

__version__ = "0.1.0"
