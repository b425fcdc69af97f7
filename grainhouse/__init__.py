"""Dimensional and fact data modelling on Spark."""

__version__ = "0.1.0"
