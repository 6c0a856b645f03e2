"""Integer quantization of embeddings, and helpers for exact arithmetic at any magnitude."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantize(
    embeddings: DataFrame, scale: float = 256, *passthrough_cols: Column | str
) -> DataFrame:
    """Return `vec_id`, `passthrough_cols` and `vector`, which holds floor(scale * x) for each x in `embedding`.

    A row is dropped only if its embedding is null or has a null or non-finite component. A scaled component outside
    the bigint range fails the job. Extra columns are ignored.
    """
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string(
                "the component %s is too large for a bigint after scaling", x
            )
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )

    vector = F.transform("embedding", quantize_component).alias("vector")
    return embeddings.filter(is_finite).select(
        F.col("vec_id").cast("bigint"), *passthrough_cols, vector
    )


def as_matrix(lists: pa.ListArray, min_width: int = 0) -> np.ndarray:
    """Convert a list array to a zero-padded matrix with one row per list."""
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    mask = np.arange(lengths.max(initial=min_width)) < lengths[:, None]
    matrix = np.zeros(mask.shape, values.dtype)
    matrix[mask] = values
    return matrix


def select_exact_dtype(max_abs: float) -> type:
    """Return the fastest dtype that exactly represents every integer up to magnitude `max_abs`."""
    return (
        np.float32
        if max_abs < 2**24
        else np.float64 if max_abs < 2**52 else np.int64 if max_abs < 2**62 else object
    )


def as_bigints(values: np.ndarray, description: str) -> np.ndarray:
    """Cast integers of a `select_exact_dtype` dtype to int64. Raises `OverflowError` if one is too large."""
    try:
        return values.astype(np.int64)
    except OverflowError:
        raise OverflowError(
            f"{description} does not fit into a bigint; use a smaller scale"
        ) from None
