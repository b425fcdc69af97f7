"""Warehouse models, one package per subject area.

In each package, ``model`` declares tables and transformations, ``jobs`` loads them into a warehouse,
and ``queries`` provides predefined analyses that take ``(spark, source_dir)``. ``sql`` contains independent
DuckDB SQL reference implementations, which the tests compare the results against.
"""
