"""Structured Streaming jobs over the scan and administrator activity feeds.

All jobs use micro-batches written through ``foreachBatch`` with writes that
are keyed by the batch id, so a batch replayed after a failure or restart
overwrites its own earlier attempt instead of adding to it. Together with
the checkpoint of the source offsets this gives exactly-once output without
relying on how late rows may arrive.
"""
