"""Jobs that build feature tables and samples for model training."""
