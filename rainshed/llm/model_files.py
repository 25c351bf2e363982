"""Persist a fitted model as a single NumPy archive on any shared file system. Loading never executes code."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from rainshed.sources.storage import exists, read_bytes, write_bytes


def save_arrays(
    spark: SparkSession, path: str, kind: str, /, **arrays: ArrayLike
) -> None:
    """Save arrays to a new file. `kind` identifies the model and any settings it depends on, such as n-gram hashing."""
    if exists(spark, path):
        raise ValueError(f"{path} exists already")
    buffer = io.BytesIO()
    np.savez_compressed(buffer, kind=kind, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str, kind: str) -> dict[str, np.ndarray]:
    """Load the saved arrays, keyed by name. Raise ValueError if the saved model does not match `kind`."""
    arrays = dict(np.load(io.BytesIO(read_bytes(spark, path))))
    if (saved_kind := str(arrays.pop("kind", None))) != kind:
        raise ValueError(f"{path} holds a {saved_kind}, not a {kind}")
    return arrays
