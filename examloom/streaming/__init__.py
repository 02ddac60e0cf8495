"""Structured Streaming jobs that consume the profile edit and rule feeds."""
