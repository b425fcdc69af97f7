"""Games: the deduplicated box-score fact table and the player histories and metrics derived from it."""
