"""Jobs that evaluate forecasts against observations."""
