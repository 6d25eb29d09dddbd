"""Structured Streaming jobs that update published tables from incoming files and change events.

Each job takes a stream and a root directory and returns its running query. No job sets a watermark:
uploads can be weeks late and every change must still be processed exactly once. Where a limit on
lateness is acceptable, ``feeds.with_horizon`` bounds the deduplication state.
"""
