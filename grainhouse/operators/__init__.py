"""Data modelling patterns as DataFrame transformations, independent of any source's column names."""
