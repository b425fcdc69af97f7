"""Graph analytics on the player and actor co-occurrence networks."""
