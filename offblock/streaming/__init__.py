"""Structured Streaming jobs that apply the batch transformations to incoming files.

Flights can arrive weeks late and be resent months later, and all must be processed, so no stream
uses a watermark. State is kept in RocksDB and the checkpoint. The final tables match the batch
results regardless of arrival order, micro-batch boundaries or restarts.
"""
