"""Analyst-facing data marts built on warehouse tables. Raw tables are read only to set up the predefined queries."""
