"""Stored tables that are updated incrementally from each batch instead of being rebuilt."""
