"""Batch jobs composed from the operators, and the named query catalog."""
