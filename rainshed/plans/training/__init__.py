"""Jobs that train, save and evaluate forecasters."""
