"""Weather domain constants and defaults shared by all jobs."""

from collections.abc import Sequence
from datetime import datetime

# The measured variables, in model input order.
VARIABLES = ("wind_speed", "air_temperature", "wind_direction", "humidity", "rainfall")
RAINFALL = "rainfall"

HOURLY_MEAN_COL = "reading_value_hourly_mean"

# Start of the holdout period, in local time.
SPLIT_AT = datetime(2024, 1, 1)
# Many networks were offline for most of this year, so cleaning removes it.
INCOMPLETE_YEAR = 2016
# Number of history rows in a sequence model's input window.
LOOKBACK = 24
SEED = 1111


def choose_target(variables: Sequence[str], target: str | None) -> str:
    """Return `target`, defaulting to rainfall if it is in `variables` and to the first variable otherwise."""
    if target is None and variables:
        return RAINFALL if RAINFALL in variables else variables[0]
    if target not in variables:
        raise ValueError(f"the target {target!r} is not one of {variables}")
    return target
