"""Site metrics: monthly arrays of daily counts, daily tables, sketches and flexible event properties."""
