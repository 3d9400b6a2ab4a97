"""Structured Streaming ingest: landed files as they arrive, and incremental silver.

There is no watermark anywhere: old clinical events are never dropped as late.
Every micro-batch writes its own folder ``batch=<id>`` with overwrite, so a batch
replayed after a failure replaces exactly its own output, and the checkpoint keeps
restarts from losing or repeating batches. Readers merge on read.
"""
