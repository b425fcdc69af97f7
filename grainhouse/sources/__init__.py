"""Data sources and sinks: raw table definitions, the warehouse and scratch storage."""
