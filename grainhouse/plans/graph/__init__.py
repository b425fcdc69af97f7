"""The property graph of players, teams and games."""
