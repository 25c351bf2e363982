"""Jobs that ingest archives, station readings and the live feed into hourly tables."""
