"""Structured Streaming jobs.

Each job takes a streaming DataFrame (any source: files, Kafka, ...), a sink
location and a checkpoint location, and returns the started query. Progress
lives in the checkpoint; every sink write is idempotent, so a micro-batch
replayed after a failure, or a restart after a stop, writes nothing twice.
"""
