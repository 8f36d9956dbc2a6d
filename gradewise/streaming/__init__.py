"""Structured Streaming jobs that keep the batch results current as rows arrive.

Every job reads a streaming DataFrame, keeps its progress in a checkpoint folder and
writes either an append-only file sink (exactly-once through the sink's log) or, through
``foreachBatch``, a result table that each micro-batch brings up to date.  What a batch writes is
named by its number or computed anew, so a batch replayed after a failure changes nothing.
"""
