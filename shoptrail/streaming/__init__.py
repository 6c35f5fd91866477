"""Structured Streaming jobs that incrementally update tables.

Each job returns a ``DataStreamWriter`` with its checkpoint configured, so the caller only sets a
trigger or passes it to ``run_available_now``. Results are independent of micro-batch boundaries,
arrival order and restarts. Late rows are dropped only if a job is given a maximum lateness.

Each table tracks its committed batch IDs, so it rejects any checkpoint other than its original one.
"""
