"""Forecasting models, fitted and applied with Spark. They never read input tables directly."""
