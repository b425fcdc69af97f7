"""Data quality checks for the raw inputs, and jobs that conform them to a shared schema."""
