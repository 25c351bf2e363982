"""Jobs that detect, analyse and impute missing values."""
