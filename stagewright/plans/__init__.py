"""Procedures that modify stored tables, with steps ordered to be safe to interrupt at any point."""
