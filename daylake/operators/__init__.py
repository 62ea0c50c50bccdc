"""Reusable DataFrame transformations, independent of the feeds and the store."""
