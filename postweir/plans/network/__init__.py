"""Construction and analysis of the repost and mention graphs."""
