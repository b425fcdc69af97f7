"""The user profile change feed, modelled as slowly changing dimensions (SCD Types 0 to 3)."""
