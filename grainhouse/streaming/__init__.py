"""Incremental updates to warehouse tables with Structured Streaming.

Late-arriving rows must never be dropped, so watermarks cannot be used to expire state. State is instead
stored in warehouse tables: each micro-batch reads the affected partitions and appends its changes.
"""
