"""Jobs that generate forecasts from saved models."""
