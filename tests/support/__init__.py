"""Test datasets, a row-by-row reference implementation and comparison helpers."""
