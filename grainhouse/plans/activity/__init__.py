"""User activity: cumulative date lists, activity bitmaps and the engagement reports built on them."""
