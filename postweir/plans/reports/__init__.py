"""Exact reports on activity, content, engagement and accounts."""
