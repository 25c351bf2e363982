"""Exploratory time series analysis jobs that inform model selection."""
