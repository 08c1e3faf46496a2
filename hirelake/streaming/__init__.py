"""Streaming queries that update warehouse tables as data arrives.

No query uses a watermark: files and events can arrive days late and must not be dropped. The
final result is therefore independent of micro-batch boundaries, arrival order and restarts.
"""
