"""Test suite for postweir."""
