"""Structured Streaming jobs with restartable, exactly-once results.

Sinks are either Spark's file sink (exactly-once through its commit log) or
append-only ``foreachBatch`` writers: each attempt at a micro-batch writes
its own folders and then a commit marker, and readers use one committed
attempt per batch, so a batch replayed after a failure neither duplicates
nor removes anything.  Progress lives in each query's checkpoint folder.
"""
