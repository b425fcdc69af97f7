"""Actors: a cumulative dimension of film credits and the SCD Type 2 history of its quality classes."""
