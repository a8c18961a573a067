"""Readers of the given tables and delivered extracts, and the warehouse storage layer."""
