"""Forecasting and scoring models trained on the feeds."""
