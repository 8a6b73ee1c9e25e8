"""Iterative algorithms over edge tables with the columns ``src`` and ``dst``."""
