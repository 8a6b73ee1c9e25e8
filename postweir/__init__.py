"""Collect, store and analyse captured social-network posts on Spark."""

__version__ = "0.1.0"
