"""Seasonal ARIMA models, one per series.

`first_order` fits the common models, with at most one coefficient of each kind, by exact least
squares. `any_order` fits all other orders approximately. `projection` forecasts with either, starting
from the state saved during fitting or the state that `histories` computes for a different history.
"""
