"""Reusable DataFrame transformations. Mutations return the table's updated state."""
