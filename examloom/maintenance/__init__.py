"""Maintenance jobs that keep the state tables in sync with accounts, edits, the current date and the catalog."""
