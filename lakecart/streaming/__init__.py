"""Structured Streaming versions of the lake's ingestion jobs.

Streams reuse the batch transforms (scoring, event-time reading, rollups),
keep their progress in a checkpoint folder, and write through sinks that
are safe to retry: Spark's file sink commits each micro-batch exactly once,
and the update log writes every micro-batch to its own folder, replacing
it if the batch is retried.
"""
