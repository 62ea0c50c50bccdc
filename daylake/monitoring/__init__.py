"""Data quality checks for the feeds: volumes, late arrivals, missing lines, column quality and hot keys."""
