"""Audits of the stored state, the catalog and the verdicts."""
