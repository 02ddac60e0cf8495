"""Compile rule conditions stored as SQL strings into Spark query plans."""
