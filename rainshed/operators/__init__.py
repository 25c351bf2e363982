"""DataFrame transformations that operate on many time series at once."""
